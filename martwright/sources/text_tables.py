r"""Catalog tables over tab-delimited text in Hive's format: no header, no quoting, ``\N`` for null.

Sessions with Hive support use ``HiveTextTable``, which stores types, comments and the delimiter in the table metadata.
Without Hive, Spark only offers its CSV reader, which skips blank lines and cannot distinguish empty strings from
nulls. In that case the files are registered as a raw text table, ``<name>_lines``, with ``<name>`` as a typed view over it.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    split,
    struct,
    to_csv,
    translate,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from martwright.operators.frames import create_literal_df
from martwright.sources import catalog, files
from martwright.sources.catalog import quote_identifier, quote_literal

_NULL_MARKER = r"\N"


@dataclass(frozen=True)
class TextTable:
    """A tab-delimited table that is queried by ``name`` and does not require Hive support."""

    spark: SparkSession
    name: str

    @property
    def lines(self) -> str:
        """The name of the table that holds the raw lines."""
        return f"{self.name}_lines"

    def create(self, schema: StructType) -> None:
        """Create an empty managed table."""
        self._declare(schema, placement="")

    def attach(self, schema: StructType, folder: str) -> None:
        """Create an external table over the files in ``folder``, replacing any external table of the same name.

        Fields map to columns by position. Missing or unparseable fields are null; extra fields are ignored.
        """
        if not files.exists(self.spark, folder):
            raise FileNotFoundError(folder)
        spark_catalog = self.spark.catalog
        lines_table = quote_identifier(self.lines)
        if (
            spark_catalog.tableExists(lines_table)
            and spark_catalog.getTable(lines_table).tableType == "EXTERNAL"
        ):
            self.drop()
        self._declare(
            schema,
            placement=f"LOCATION {quote_literal(files.qualify_path(self.spark, folder))}",
        )

    def read(self) -> DataFrame:
        """Read the table as a typed DataFrame."""
        return self.spark.table(quote_identifier(self.name))

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Tabs and line breaks in strings are replaced with spaces."""
        encoded_fields = [
            coalesce(_encode_field(field), lit(_NULL_MARKER))
            for field in self.read().schema
        ]
        catalog.append_rows(
            df.select(concat_ws("\t", *encoded_fields).alias("value")), self.lines
        )

    def append_values(self, values: Iterable[Sequence]) -> None:
        """Append literal rows, given in the table's column order."""
        self.append(create_literal_df(self.spark, values, self.read().schema))

    def columns(self) -> list[tuple[str, str, str | None]]:
        """Return the name, type and comment of each column."""
        return catalog.describe_columns(self.spark, self.name)

    def definition(self) -> str:
        """Return the DDL statements that recreate the table."""
        return ";\n".join(
            catalog.get_table_ddl(self.spark, name).strip()
            for name in (self.lines, self.name)
        )

    def drop(self) -> None:
        """Drop the table if it exists. Data files are deleted for managed tables and kept for external tables."""
        self.spark.sql(f"DROP VIEW IF EXISTS {quote_identifier(self.name)}")
        catalog.drop_table(self.spark, self.lines)

    def _declare(self, schema: StructType, placement: str) -> None:
        lines_table = quote_identifier(self.lines)
        columns_ddl = ", ".join(_column_ddl(field) for field in schema)
        select_list = ", ".join(starmap(_decode_field_sql, enumerate(schema)))
        options = r"lineSep '\n', recursiveFileLookup 'true'"
        self.spark.sql(
            f"CREATE TABLE {lines_table} (value STRING) USING TEXT OPTIONS ({options}) {placement}"
        )
        self.spark.sql(
            f"CREATE VIEW {quote_identifier(self.name)} ({columns_ddl}) AS SELECT {select_list} "
            rf"FROM (SELECT split(value, '\t') AS line_fields FROM {lines_table})"
        )


class HiveTextTable(TextTable):
    """A ``ROW FORMAT DELIMITED`` table that also supports ``INSERT INTO``. Hive's SerDe reads and writes its fields."""

    @property
    def lines(self) -> str:
        return self.name

    def append(self, df: DataFrame) -> None:
        string_columns = {
            field.name: _encode_field(field)
            for field in self.read().schema
            if isinstance(field.dataType, StringType)
        }
        catalog.append_rows(df.withColumns(string_columns), self.name)

    def definition(self) -> str:
        return self.spark.sql(
            f"SHOW CREATE TABLE {quote_identifier(self.name)} AS SERDE"
        ).first()[0]

    def drop(self) -> None:
        catalog.drop_table(self.spark, self.name)

    def _declare(self, schema: StructType, placement: str) -> None:
        self.spark.sql(
            f"CREATE {'EXTERNAL ' if placement else ''}TABLE {quote_identifier(self.name)} ({schema.toDDL()}) "
            rf"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t' STORED AS TEXTFILE {placement}"
        )


def get_text_table(spark: SparkSession, name: str) -> TextTable:
    """Return a ``HiveTextTable`` if the session has Hive support, otherwise a ``TextTable``."""
    has_hive = spark.conf.get("spark.sql.catalogImplementation") == "hive"
    return (HiveTextTable if has_hive else TextTable)(spark, name)


def decode_lines(df: DataFrame, line_col: str, schema: StructType) -> DataFrame:
    """Parse a column of tab-delimited lines into typed rows, using the same rules as ``TextTable``."""
    return df.select(split(line_col, "\t").alias("line_fields")).selectExpr(
        *starmap(_decode_field_sql, enumerate(schema))
    )


def _column_ddl(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return quote_identifier(field.name) + (
        f" COMMENT {quote_literal(comment)}" if comment else ""
    )


def _decode_field_sql(position: int, field: StructField) -> str:
    expr = f"nullif(get(line_fields, {position}), {quote_literal(_NULL_MARKER)})"
    if isinstance(field.dataType, IntegralType):
        expr = rf"CASE WHEN {expr} RLIKE '\\A[+-]?[0-9]+\\z' THEN {expr} END"
    elif isinstance(field.dataType, TimestampType):
        expr = f"{expr} || 'Z'"
    return f"try_cast({expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"


def _encode_field(field: StructField) -> Column:
    value = col(field.name).cast(field.dataType)
    if isinstance(field.dataType, StringType):
        return translate(value, "\t\r\n", "   ")
    if isinstance(field.dataType, TimestampType):
        value = to_csv(
            struct(value),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        return when(col(field.name).isNotNull(), value)
    return value.cast("string")
