"""Raw input tables for the retail jobs."""

from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.raw import read_raw


@dataclass(frozen=True)
class RetailTables:
    """The sales fact table and its dimensions. Dimensions are SCD Type 2, with one row per member version."""

    retail_sales: DataFrame
    products: DataFrame
    product_groups: DataFrame
    promotions: DataFrame
    stores: DataFrame
    shoppers: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        """Read the retail tables from a raw data directory."""
        return cls.from_reader(partial(read_raw, spark, data_dir))

    @classmethod
    def from_reader(cls, read_table: Callable[[str], DataFrame]) -> "RetailTables":
        """Load each table by passing its name to ``read_table``, for example a catalog lookup."""
        return cls(*(read_table(field.name) for field in fields(cls)))
