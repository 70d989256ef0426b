"""Partition documents into shards of nearly equal size with few cut edges, using balanced label propagation.

Linked documents are first distributed evenly. Each round uses joins to find the shard that holds most
of each document's links. If two neighbours both propose a move, only one may proceed, so every move
reduces the edge cut. Quotas then accept the best moves that keep each shard within its capacity.
Finally, the unlinked documents are assigned to the remaining capacity.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.corpus import pack_documents, unpack_documents, text_or_empty
from martwright.llm.prefix_sums import with_prefix_sum
from martwright.operators.frames import create_literal_df
from martwright.operators.joins import Lookup, skew_aware_join, star_join
from martwright.scratch import materialize

# Documents above this fraction of a shard are too large for the final balancing step, so they are assigned first.
_COARSE_SHARE = 0.02
# Moves are accepted in buckets. This is the approximate bucket count per gain class, across all shard pairs.
_NUM_MOVE_BUCKETS = 4096
_NUM_GAIN_CLASSES = 8
_MOVE_BUCKET_KEYS = ("shard", "target", "gain_class", "lot")


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for its separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def build_links(docs: DataFrame, link_key: Column) -> DataFrame:
    """Link each document to the smallest id with the same ``link_key`` string. Null keys produce no links."""
    members = docs.select("doc_id", unhex(sha2(link_key, 256)).alias("group")).dropna()
    members = materialize(members, "link-groups")
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("other_id"), count("*").alias("members")
    )
    linked = skew_aware_join(
        members, materialize(hubs.filter("members > 1"), "link-hubs"), ["group"]
    )
    return linked.filter("doc_id != other_id").select("doc_id", "other_id")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: Column | None = None,
    slack: float = 0.03,
    max_rounds: int = 10,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous, zero-based ``slot`` within it, in shuffled order.

    ``links`` (``doc_id``, ``other_id``) are undirected, and duplicates increase the edge weight. ``size``
    defaults to ``stored_size``. No move grows a shard beyond the mean shard size, plus up to ``slack`` if
    there are too few unlinked documents to rebalance with, so a group larger than a shard is split.
    Quotas are computed from a few counters per shard pair, which scales to a few hundred shards.

    Every row is assigned regardless of length; a null text or size counts as 1. Links to null, unknown or
    duplicate ids are ignored. Ties go to the lowest shard. Existing columns with the output names are
    overwritten, and empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_size = (
        greatest(lit(1), stored_size() if size is None else size)
        .cast("bigint")
        .alias("size")
    )
    packed = materialize(
        pack_documents(
            docs, "doc_id", row_size, monotonically_increasing_id().alias("serial")
        ),
        "unsharded",
    )
    mean_shard_size = (packed.agg(F.sum("size")).first()[0] or 0) / num_shards

    edges = _symmetrize_edges(links)
    nodes = _build_nodes(packed.drop("document"), edges)
    is_linked_or_large = col("is_linked") | (
        col("size") > _COARSE_SHARE * mean_shard_size
    )
    initial_size = nodes.filter(is_linked_or_large).agg(F.sum("size")).first()[0] or 0
    assignments = materialize(
        _assign_by_capacity(
            nodes.filter(is_linked_or_large), [initial_size / num_shards] * num_shards
        ),
        "placed",
    )
    load_by_shard = dict(assignments.groupBy("shard").agg(F.sum("size")).collect())
    loads = [load_by_shard.get(shard, 0) for shard in range(num_shards)]

    capacity = max(mean_shard_size, initial_size / num_shards * (1 + slack))
    assignments, loads = _propagate_labels(
        assignments, edges, loads, capacity, max_rounds
    )

    target_load = min(
        (mean_shard_size * num_shards - initial_size + cum_load) / n
        for n, cum_load in enumerate(accumulate(sorted(loads)), 1)
    )
    remaining_assignments = _assign_by_capacity(
        nodes.filter(~is_linked_or_large),
        [max(0.0, target_load - load) for load in loads],
    )
    all_assignments = materialize(
        assignments.unionByName(remaining_assignments).select(
            "serial", "draw", "shard"
        ),
        "sharded",
    )
    slots = with_prefix_sum(all_assignments, lit(1), ["shard"], ["serial"])
    documents = packed.select("serial", "document").join(slots, "serial")
    return unpack_documents(documents, shard=col("shard"), slot=col("before"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    directions = [("doc_id", "other_id"), ("other_id", "doc_id")]
    directed_edges = array(
        *(
            struct(col(src).alias("node"), col(dst).alias("other"))
            for src, dst in directions
        )
    )
    edges = links.filter("doc_id != other_id").select(inline(directed_edges))
    return materialize(
        edges.groupBy("node", "other").agg(count("*").alias("weight")), "edges"
    )


def _build_nodes(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each row with ``node`` (its id, if unique), a pseudorandom sort key ``draw`` and an ``is_linked`` flag."""
    duplicate_ids = df.groupBy("doc_id").count().filter("count > 1")
    linked_ids = edges.select(
        col("node").alias("doc_id"), lit(True).alias("has_links")
    ).distinct()
    node = when(col("count").isNull(), col("doc_id"))
    nodes = star_join(
        df,
        [
            Lookup(duplicate_ids, ["doc_id"], "left"),
            Lookup(linked_ids, ["doc_id"], "left"),
        ],
    ).select(
        "serial",
        "size",
        node.alias("node"),
        when(node.isNotNull(), xxhash64(node))
        .otherwise(xxhash64("serial", "size"))
        .alias("draw"),
        (node.isNotNull() & col("has_links").isNotNull()).alias("is_linked"),
    )
    return materialize(nodes, "nodes")


def _assign_by_capacity(nodes: DataFrame, capacities: Sequence[float]) -> DataFrame:
    """Prefix-sum the row sizes in random order and assign each row to the shard whose range contains its midpoint."""
    upper_bounds = lit([*accumulate(capacities[:-1]), float("inf")])
    midpoint = col("before") + col("size") / 2
    with_offsets = with_prefix_sum(nodes, col("size"), ties=["serial"])
    return with_offsets.withColumn(
        "shard", F.size(F.filter(upper_bounds, lambda bound: bound <= midpoint))
    ).drop("before", "is_linked")


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: list[int],
    capacity: float,
    max_rounds: int,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the updated assignments and shard loads.

    A shard that rejects moves is excluded as a target for one round, so the rejected nodes' neighbours can move instead.
    """
    buckets_per_pair = max(1, _NUM_MOVE_BUCKETS // len(loads) ** 2)
    excluded_shards: set[int] = set()
    for _ in range(max_rounds):
        proposals = materialize(
            _propose_moves(assignments, edges, excluded_shards), "wishes"
        )
        if proposals.isEmpty():
            break
        gain_class = least(floor(log2("gain")), lit(_NUM_GAIN_CLASSES - 1))
        bucket_columns = {
            "gain_class": gain_class,
            "lot": pmod(xxhash64("node"), lit(buckets_per_pair)),
        }
        moves = materialize(
            _resolve_move_conflicts(proposals, edges).withColumns(bucket_columns),
            "moves",
        )

        move_buckets = (
            moves.groupBy(*_MOVE_BUCKET_KEYS).agg(F.sum("size").alias("size")).collect()
        )
        rejected, loads = _apply_quotas(move_buckets, loads, capacity)
        if excluded_shards and len(rejected) == len(move_buckets):
            break
        excluded_shards = {bucket.target for bucket in rejected}
        rejected_df = create_literal_df(
            assignments.sparkSession,
            rejected,
            "shard int, target int, gain_class bigint, lot bigint",
        )
        accepted_moves = moves.join(
            rejected_df, list(_MOVE_BUCKET_KEYS), "left_anti"
        ).select("serial", "target")
        reassigned = assignments.join(accepted_moves, "serial", "left").withColumn(
            "shard", coalesce("target", "shard")
        )
        assignments = materialize(reassigned.drop("target"), "placed")
    return assignments, loads


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, excluded_shards: set[int]
) -> DataFrame:
    """Return the nodes that would reduce the edge cut by ``gain`` by moving to the non-excluded shard ``target``."""
    nodes = assignments.filter(col("node").isNotNull())
    neighbour_shards = nodes.select(
        col("node").alias("other"), col("shard").alias("target")
    )
    shard_weights = (
        skew_aware_join(edges, neighbour_shards, ["other"])
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("pull"))
    )
    is_current_shard = col("target") == col("shard")
    candidate = when(
        ~is_current_shard & ~col("target").isin(list(excluded_shards)),
        struct("pull", (-col("target")).alias("rank")),
    )
    by_node = shard_weights.join(nodes, "node").groupBy(
        "node", "serial", "size", "shard"
    )
    return (
        by_node.agg(
            F.sum("pull").alias("degree"),
            (
                F.max(candidate)["pull"]
                - F.sum(when(is_current_shard, col("pull")).otherwise(0))
            ).alias("gain"),
            (-F.max(candidate)["rank"]).alias("target"),
        )
    ).filter("gain > 0")


def _resolve_move_conflicts(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """When two neighbours both propose a move, keep the one with the lower degree, breaking ties by larger id."""
    degrees = proposals.select("node", "degree")
    conflicts = star_join(
        edges,
        [
            Lookup(degrees, ["node"]),
            Lookup(degrees.toDF("other", "other_degree"), ["other"]),
        ],
    )
    deferred = conflicts.filter(
        "other_degree < degree OR other_degree = degree AND other > node"
    )
    return proposals.join(deferred.select("node").distinct(), "node", "left_anti")


def _apply_quotas(
    move_buckets: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[Row], list[int]]:
    """Return the rejected move buckets and the shard loads after applying the rest.

    All buckets are accepted initially, so full shards can still swap nodes. Each shard over capacity then
    rolls back its lowest-gain incoming buckets, which may in turn overload their source shards.
    """
    loads, incoming, rejected = list(loads), defaultdict(list), []
    for bucket in sorted(
        move_buckets, key=lambda bucket: (-bucket.gain_class, bucket.lot, bucket.shard)
    ):
        loads[bucket.shard] -= bucket.size
        loads[bucket.target] += bucket.size
        incoming[bucket.target].append(bucket)
    while overloaded := [
        shard for shard, load in enumerate(loads) if load > capacity and incoming[shard]
    ]:
        for shard in overloaded:
            rejected.append(bucket := incoming[shard].pop())
            loads[bucket.shard] += bucket.size
            loads[bucket.target] -= bucket.size
    return rejected, loads
