"""Read and write CSV files so that string values round-trip unchanged.

Quotes are doubled as in RFC 4180, backslashes are literal, and leading and trailing whitespace is
preserved. The one exception is that empty strings are read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    from_csv,
    inline,
    octet_length,
    when,
)
from pyspark.sql.types import StructType

from martwright.functions.parsing import DECIMAL_NUMBER_PATTERN, parse_strict_date
from martwright.operators.frames import create_literal_df

# Whitespace-only lines, which Spark's CSV reader skips by default but keeps in multiLine mode.
_BLANK_LINE_PATTERN = r"\A[\x00-\x20]+\z"
_CORRUPT_RECORD_COLUMN = "_misfit_record"


def write_csv(
    df: DataFrame, path: str, sep: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write CSV files with a header, partitioned by ``partition_by``. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).csv(
        path,
        mode="errorifexists",
        header=True,
        sep=sep,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    *,
    header: bool = True,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files. Without a schema, all columns are strings, named by the header or else ``_c0``, ``_c1``, ...

    A header mismatch between files raises an error instead of loading values into the wrong columns.

    Files are split across tasks unless ``multiline`` is set to allow line breaks within values. Both
    modes return the same records. Empty lines are skipped. A whitespace-only line is kept only when it
    can be a valid record, that is, with a tab separator or a single column.
    """
    csv_options = {"sep": sep, "escape": '"'}
    reader = spark.read.options(
        **csv_options, header=header, enforceSchema=False, multiLine=multiline
    )
    df = reader.csv(path, schema)
    keep_blank_lines = sep.isspace() or len(df.columns) == 1
    if keep_blank_lines and not multiline:
        blank_lines = spark.read.text(path).filter(
            col("value").rlike(_BLANK_LINE_PATTERN)
        )
        partition_columns = blank_lines.columns[1:]
        record = from_csv(
            "value", df.drop(*partition_columns).schema.toDDL(), csv_options
        )
        return df.unionByName(
            blank_lines.select(inline(array(record)), *partition_columns).to(df.schema)
        )
    if multiline and not keep_blank_lines:
        parsed_df = reader.csv(
            path,
            StructType([*df.schema]).add(_CORRUPT_RECORD_COLUMN, "string"),
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        is_blank = parsed_df[0].rlike(_BLANK_LINE_PATTERN) & col(
            _CORRUPT_RECORD_COLUMN
        ).rlike(_BLANK_LINE_PATTERN)
        return parsed_df.filter(~is_blank.eqNullSafe(True)).drop(_CORRUPT_RECORD_COLUMN)
    return df


def profile_columns(df: DataFrame) -> DataFrame:
    """Infer the type of each string column from all of its values in a single pass.

    ``kind`` is the first of ``integer``, ``number``, ``date`` and ``text`` that matches every non-empty
    value, ``data_type`` is the corresponding Spark type, and ``filled_rows`` is the non-empty value count.
    """
    # Append an all-null row so every column appears in the result even if the input is empty.
    padded_df = df.union(
        create_literal_df(
            df.sparkSession, [[None] * len(df.columns)], df.schema.toNullable()
        )
    )
    unpivoted_df = padded_df.unpivot([], None, "column_name", "value").replace(
        "", None, "value"
    )

    value = col("value")
    integer_bit = 1
    number_bit = 2
    date_bit = 4
    text_bit = 8
    type_mask = bit_or(
        when(value.rlike(r"\A[+-]?[0-9]+\z"), integer_bit)
        .when(value.rlike(rf"\A{DECIMAL_NUMBER_PATTERN}\z"), number_bit)
        .when(
            (octet_length(value) == 10) & parse_strict_date(value).isNotNull(), date_bit
        )
        .when(value.isNotNull(), text_bit)
    )
    kind = (
        when(type_mask == integer_bit, "integer")
        .when(type_mask.isin(number_bit, integer_bit | number_bit), "number")
        .when(type_mask == date_bit, "date")
        .otherwise("text")
    )
    max_length = F.max(octet_length(value))
    data_type = (
        when(
            (kind == "integer") & (count(value.try_cast("bigint")) == count(value)),
            "bigint",
        )
        .when((kind == "integer") & (max_length <= 38), "decimal(38,0)")
        .when(kind == "number", "double")
        .when(kind == "date", "date")
        .otherwise("string")
    )
    return unpivoted_df.groupBy("column_name").agg(
        kind.alias("kind"),
        data_type.alias("data_type"),
        count(value).alias("filled_rows"),
    )


def with_inferred_types(
    df: DataFrame, exclude_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast each string column not in ``exclude_columns`` to the type inferred by ``profile_columns``."""
    inferred_types = dict(
        profile_columns(df.drop(*exclude_columns))
        .select("column_name", "data_type")
        .collect()
    )
    cast_columns = (
        df[index].try_cast(inferred_types.get(name, "string")).alias(name)
        for index, name in enumerate(df.columns)
    )
    return df.select(*cast_columns)
