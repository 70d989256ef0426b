"""Exact deduplication by merging sorted runs of digests up a binomial tree.

Every input partition becomes a run with one entry per digest, holding its smallest id and its count. Each
round merges ``fan_in`` adjacent runs into one, until a single run is left. Runs are hash-partitioned by
digest, into more slices as fewer runs remain, so even the final merge uses all tasks. A merge sees at most
``fan_in`` entries per text, however many duplicates that text has.

The tree merge takes two passes. The first shuffles only digests and rules out documents with a unique
digest. The second includes the text of the remaining candidates, so duplicates are verified byte by byte.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.corpus import (
    ID_KEY,
    KEY,
    document_key,
    null_safe_id_key,
    keep_one_per_group,
    dedup_sort_key,
    text_or_empty,
)
from martwright.operators.constraints import find_duplicate_keys
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions

# Matches any sequence of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"
_SLICES_PER_TASK = 8


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are identical after collapsing whitespace to single spaces.

    Returns one row per input row with ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept``
    flag that is true for one row per group, the ``digest`` of the normalised text, and ``document_key``.

    Null texts are treated as empty, and long texts are not truncated. The smallest id is kept; a null id
    is kept only if the group has no other. Identical rows count as duplicates, and only one is kept. Other
    columns are ignored, and an empty input gives an empty result.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs")
    texts = docs.select(document_key(), text_or_empty().alias("text"))
    normalized_text = regexp_replace("text", _IRREGULAR_WHITESPACE_PATTERN, " ")

    digests = _materialize_runs(
        texts.select(KEY, digest(normalized_text).alias("digest"))
    )
    duplicate_digests = _tree_merge_runs(digests, ["digest"], fan_in).filter(
        "group_size > 1"
    )
    id_key = null_safe_id_key(f"{KEY}.doc_id")
    candidate_ids = (
        _join_groups_to_entries(duplicate_digests, digests, ["digest"])
        .select(id_key)
        .distinct()
    )
    candidate_ids = materialize(
        candidate_ids.sortWithinPartitions(ID_KEY), "contested-ids"
    )
    unique_docs = skew_aware_join(
        digests.select("*", id_key), candidate_ids, [ID_KEY], "left_anti"
    )

    candidates = skew_aware_join(
        texts.select("*", id_key),
        candidate_ids,
        [ID_KEY],
        "left_semi",
        profile=digests.select(id_key),
    )
    candidates = _materialize_runs(
        candidates.select(KEY, normalized_text.alias("text")).withColumn(
            "digest", digest(col("text"))
        )
    )
    groups = materialize(
        _tree_merge_runs(candidates, ["digest", "text"], fan_in), "verified-groups"
    )
    # Unless there is a hash collision, the digest identifies a group, so the join avoids shuffling the texts again.
    join_keys = (
        ["digest"]
        if find_duplicate_keys(groups, ["digest"]).isEmpty()
        else ["digest", "text"]
    )
    verified = _join_groups_to_entries(groups, candidates, join_keys).drop("text")

    is_unique = col("group_size").isNull()
    return verified.unionByName(unique_docs, allowMissingColumns=True).select(
        f"{KEY}.doc_id",
        when(is_unique, col(f"{KEY}.doc_id"))
        .otherwise(col(f"keeper.rank.{KEY}.doc_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper.serial") == col("serial"))).alias("kept"),
        "digest",
        KEY,
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    return keep_one_per_group(docs, find_exact_duplicates(docs, fan_in))


def _materialize_runs(entries: DataFrame) -> DataFrame:
    """Assign run and row ids, and materialise them so that executor loss cannot change runs or tie-breaking."""
    with_ids = entries.withColumns(
        {"run": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    return materialize(with_ids, "digest-runs")


def _tree_merge_runs(entries: DataFrame, keys: Sequence[str], fan_in: int) -> DataFrame:
    """Merge all runs into one and return the ``keeper`` and ``group_size`` for each distinct value of ``keys``."""
    candidate = struct(dedup_sort_key().alias("rank"), "serial")
    merged = entries.groupBy("run", *keys).agg(
        F.min(candidate).alias("keeper"), count("*").alias("group_size")
    )
    num_runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    while num_runs > 1:
        num_runs = math.ceil(num_runs / fan_in)
        merged = _merge_round(merged, keys, fan_in, num_runs)
    return merged.drop("run")


def _join_groups_to_entries(
    groups: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join groups to their entries, salting the join key with ``run`` to split skewed groups by source partition."""
    groups_per_run = (
        entries.select("run", *keys)
        .distinct()
        .join(groups.select(*keys, "keeper", "group_size"), list(keys))
    )
    return entries.join(groups_per_run, ["run", *keys])


def _merge_round(
    runs: DataFrame, keys: Sequence[str], fan_in: int, num_output_runs: int
) -> DataFrame:
    num_slices = math.ceil(
        _SLICES_PER_TASK * get_shuffle_partitions(runs.sparkSession) / num_output_runs
    )
    with_partition_keys = runs.withColumns(
        {
            "run": floor(col("run") / fan_in),
            "slice": pmod(xxhash64("digest"), lit(num_slices)),
        }
    )
    return (
        with_partition_keys.repartition("run", "slice")
        .sortWithinPartitions("run", "slice", *keys)
        .groupBy("run", "slice", *keys)
        .agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
        .drop("slice")
    )
