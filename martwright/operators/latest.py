"""Select the maximum or latest rows per key.

Both operators use an aggregation instead of a ranking window. ``max`` is partially aggregated before
the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from martwright.operators.joins import skew_aware_join


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the maximum of ``columns``, compared left to right with nulls lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the rows with the maximum ``order_col`` per key, keeping ties and dropping rows where it is null."""
    latest_df = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return skew_aware_join(df, latest_df, [*keys, order_col], "left_semi").select(
        *df.columns
    )
