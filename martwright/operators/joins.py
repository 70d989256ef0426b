"""Skew-aware joins between a large table and lookup tables of any size."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    sequence,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from martwright.operators.layout import with_stable_row_id
from martwright.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys. Affects partitioning only, never the join result.
_PROFILE_FRACTION = 0.01
# Hot keys are split into salt buckets of about a quarter of a shuffle partition each.
_SALTS_PER_PARTITION = 4
# Growth factor between consecutive cells of the logarithmic grid used for range joins.
_GRID_CELL_RATIO = 1.1


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``keys`` and join type: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    ``condition`` is an optional additional join predicate.
    """

    rows: DataFrame
    keys: Sequence[str]
    how: str = "inner"
    condition: Column | None = None

    def __post_init__(self) -> None:
        if self.how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A lookup cannot be joined as '{self.how}'")


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join like ``rows.join(lookup_df, keys, how)``, salting hot keys to avoid skew. See ``star_join``."""
    return star_join(rows, [Lookup(lookup_df, keys, how, condition)], profile)


def star_join(
    fact_df: DataFrame, lookups: Sequence[Lookup], profile: DataFrame | None = None
) -> DataFrame:
    """Join ``fact_df`` to each lookup in order. All join keys must be columns of ``fact_df``.

    Lookups within the broadcast threshold are broadcast. Hot keys for all other lookups are detected
    in a single pass over the facts. Each hot key is salted across several tasks, and only the lookup
    rows for hot keys are replicated.

    Salting adds no cost for facts read directly from files. After a shuffle, hot-key rows must first
    be sorted by all their columns, so prune unused columns beforehand. ``profile`` is a cheaper
    DataFrame with the same key distribution, such as the facts before that shuffle.
    """
    profile = fact_df if profile is None else profile
    large_lookups = {
        index: lookup
        for index, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.rows)
    }
    hot_keys = (
        _frequent_keys(profile, large_lookups, fact_df.schema)
        if large_lookups and not fits_broadcast(profile)
        else {}
    )

    df = fact_df
    for index, hot_keys_df in hot_keys.items():
        df = _with_salt_counts(
            df,
            hot_keys_df,
            _hash_join_keys(large_lookups[index].keys, fact_df.schema),
            f"_slices_{index}",
        )
    if hot_keys:
        is_hot_key = greatest(lit(1), *(f"_slices_{index}" for index in hot_keys)) > 1
        row_id = col("_row_serial")
        salts = {
            f"_salt_{index}": (row_id % col(f"_slices_{index}")).cast("int")
            for index in hot_keys
        }
        df = (
            with_stable_row_id(df, "_row_serial", is_hot_key)
            .withColumns(salts)
            .select(*fact_df.columns, *salts)
        )

    for index, lookup in enumerate(lookups):
        if index in hot_keys:
            salt_col = f"_salt_{index}"
            salt_counts_df = _with_salt_counts(
                lookup.rows,
                hot_keys[index],
                _hash_join_keys(lookup.keys, fact_df.schema),
                salt_col,
            )
            replicated_df = salt_counts_df.withColumn(
                salt_col, explode(sequence(lit(0), col(salt_col) - 1))
            )
            df = _join(
                df,
                replicated_df,
                [*lookup.keys, salt_col],
                lookup.how,
                lookup.condition,
            ).drop(salt_col)
        else:
            lookup_df = (
                lookup.rows if index in large_lookups else broadcast(lookup.rows)
            )
            df = _join(df, lookup_df, lookup.keys, lookup.how, lookup.condition)
    return df


def range_join(
    rows: DataFrame, ranges_df: DataFrame, value: str, low: str, high: str
) -> DataFrame:
    """Left join ``rows`` to ``ranges_df`` where ``value`` is between ``low`` and ``high``, inclusive.

    With only a range predicate, Spark would use a broadcast nested loop join regardless of the size
    of ``ranges_df``. Binning both sides on a logarithmic grid provides an equi-join key, and even the
    widest range covers only a few hundred cells.
    """

    def grid_cell(name: str) -> Column:
        numeric_value = col(name).cast("double")
        return floor(
            signum(numeric_value)
            * log1p(F.abs(numeric_value))
            / math.log(_GRID_CELL_RATIO)
        )

    binned_df = rows.withColumn("_cell", grid_cell(value))
    binned_ranges_df = ranges_df.withColumn(
        "_cell", explode(sequence(grid_cell(low), grid_cell(high)))
    )
    in_range = col(value).between(col(low), col(high))
    return skew_aware_join(
        binned_df, binned_ranges_df, ["_cell"], "left", condition=in_range
    ).drop("_cell")


def _join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return rows.join(lookup_df, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())


def _frequent_keys(
    rows: DataFrame, lookups: Mapping[int, Lookup], types: StructType
) -> dict[int, DataFrame]:
    """Return the hashes and salt counts of the hot keys for each lookup that has any.

    A key is hot if it needs more than one salt bucket. The whole input fills ``total_salts`` buckets,
    so fewer keys than that are collected per lookup, regardless of input size.
    """
    spark = rows.sparkSession
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(spark)
    key_cols = dict.fromkeys(key for lookup in lookups.values() for key in lookup.keys)
    key_hashes = [
        struct(
            lit(index).alias("lookup"),
            _hash_join_keys(lookup.keys, types).alias("digest"),
        )
        for index, lookup in lookups.items()
    ]
    sample_df = (
        rows.select(*key_cols)
        .sample(_PROFILE_FRACTION, seed=1)
        .select(inline(array(*key_hashes)))
    )
    counts_df = sample_df.groupBy("lookup", "digest").count()
    salt_count = ceil(
        col("count")
        * total_salts
        * len(lookups)
        / counts_df.agg(F.sum("count")).scalar()
    )
    hot_keys_df = (
        counts_df.filter(col("count") > 1)
        .select("lookup", "digest", salt_count.alias("slices"))
        .filter("slices > 1")
    )

    values_by_lookup = defaultdict(list)
    for row in hot_keys_df.collect():
        values_by_lookup[row.lookup].append(f"({row.digest}L, {row.slices})")
    return {
        index: spark.sql(f"VALUES {', '.join(values)} AS t(_digest, _slices)")
        for index, values in values_by_lookup.items()
    }


def _hash_join_keys(keys: Sequence[str], types: StructType) -> Column:
    """Hash join keys so that matching keys hash equally across types. Colliding keys only share a salt count."""
    return xxhash64(
        *(col(key).try_cast(types.toNullable()[key].dataType) for key in keys)
    )


def _with_salt_counts(
    rows: DataFrame, hot_keys_df: DataFrame, digest: Column, name: str
) -> DataFrame:
    joined_df = rows.join(broadcast(hot_keys_df), digest == col("_digest"), "left")
    return joined_df.select(*rows.columns, coalesce("_slices", lit(1)).alias(name))
