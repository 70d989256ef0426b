"""Helpers for creating DataFrames from literal rows and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows.

    Converting through Arrow embeds the data in the query plan, so the optimizer knows its size and no
    Python worker is started to read it.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_list = list(rows)
    columns = {
        name: [row[position] for row in row_list]
        for position, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
