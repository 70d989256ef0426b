"""Hamming-distance self-join of 64-bit fingerprints, using the codewords of a covering code as join keys.

Every value is within the covering radius of some codeword, its home anchor. Any value at most ``t`` bits
away is then within radius plus ``t`` of that anchor. Each fingerprint is therefore indexed at its home
anchor (as a "resident") and probes every anchor within radius plus threshold (as a "visitor"), where it is
compared only with that anchor's residents.

A single code over all 64 bits would need thousands of probes. Instead, the bits are split into blocks, each
with its own Hamming code and threshold, such that any matching pair is within the threshold of at least one block.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import concat_ranges, slice_by_weight
from martwright.llm.components import contract_to_stars
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize
from martwright.session import get_shuffle_partitions

_ANCHOR_KEYS = ["block", "anchor"]
_COVERING_RADIUS = 1
# Shuffling a fingerprint to an anchor costs roughly as much as this many comparisons.
_COMPARISONS_PER_PROBE = 300
_COMPARISON_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class HammingBlock:
    """A contiguous bit range with its own distance ``threshold`` and Hamming code.

    Non-zero syndromes are assigned to the bits round-robin, so every value is at most one bit flip from a codeword.
    """

    first_bit: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def syndromes(self) -> dict[int, int]:
        """The syndrome of each bit, keyed by its bit mask."""
        return {
            1 << self.first_bit + bit: bit % (2**self.check_bits - 1) + 1
            for bit in range(self.width)
        }

    def flips(self) -> list[list[int]]:
        """For each syndrome, return the XOR masks that yield an anchor within the probe radius, nearest first."""
        syndromes = self.syndromes
        masks_by_syndrome = [[] for _ in range(2**self.check_bits)]
        for weight in range(_COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(syndromes, weight):
                masks_by_syndrome[reduce(xor, map(syndromes.get, bits), 0)].append(
                    sum(bits)
                )
        return masks_by_syndrome

    def syndrome_of(self, fingerprint: Column) -> Column:
        checks = (1 << position for position in range(self.check_bits))
        masks = {
            check: sum(
                bit for bit, syndrome in self.syndromes.items() if syndrome & check
            )
            for check in checks
        }
        parities = (
            bit_count(fingerprint.bitwiseAND(_to_signed_int64(mask))) % 2 * check
            for check, mask in masks.items()
        )
        return reduce(add, parities)

    def cost(self, fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, assuming a uniform distribution."""
        ball_size = _hamming_ball_size(self.width, _COVERING_RADIUS + self.threshold)
        residents_per_anchor = fingerprints / 2 ** (self.width - self.check_bits)
        return (
            ball_size
            / 2**self.check_bits
            * (_COMPARISONS_PER_PROBE + residents_per_anchor)
        )


def choose_blocks(max_distance: int, fingerprints: int) -> list[HammingBlock]:
    """Return the block layout with the lowest estimated cost.

    Fewer blocks mean more probes but fewer fingerprints per anchor. All layouts find the same matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be between 0 and 63 bits")

    def split_into_blocks(num_blocks: int) -> list[HammingBlock]:
        bit_ranges, budgets = (
            np.array_split(np.arange(total), num_blocks)
            for total in (64, max_distance + 1)
        )
        return [
            HammingBlock(int(bits[0]), len(bits), len(budget) - 1)
            for bits, budget in zip(bit_ranges, budgets)
        ]

    layouts = map(
        split_into_blocks, range(math.ceil((max_distance + 1) / 3), max_distance + 2)
    )
    # A zero-threshold block can only match exactly and gains nothing from a covering code, so allow it only last.
    valid_layouts = [
        blocks for blocks in layouts if all(block.threshold for block in blocks[:-1])
    ]
    return min(
        valid_layouts,
        key=lambda blocks: sum(block.cost(fingerprints) for block in blocks),
    )


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return edges with the same connected components as all ``fingerprint`` pairs within ``max_distance``.

    Matching pairs are contracted to star graphs within each task. A skewed anchor, with more than ``tile_size``
    residents or visitors, is split into tiles that together cover every resident-visitor pair. The tile count
    grows quadratically with anchor size, so the largest anchors use a linear-cost meet-in-the-middle search instead.
    """
    distinct_df = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    assignments_df = _assign_anchors(
        distinct_df, choose_blocks(max_distance, distinct_df.count())
    )
    tile_counts_df = assignments_df.groupBy(*_ANCHOR_KEYS).agg(
        ceil(count_if("is_resident") / tile_size).alias("rows"),
        ceil(count_if(~col("is_resident")) / tile_size).alias("columns"),
    )
    skewed_df = materialize(
        tile_counts_df.filter("rows > 1 OR columns > 1"), "crowded-anchors"
    )
    sized_df = (
        skew_aware_join(assignments_df, skewed_df, _ANCHOR_KEYS, "left")
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0")
    )

    is_oversized = col("rows") > _hamming_ball_size(64, math.ceil(max_distance / 2))
    edges_df = _find_tiled_edges(sized_df.filter(~is_oversized), max_distance)
    if skewed_df.filter(is_oversized).isEmpty():
        return edges_df
    return edges_df.union(
        _halfway_links(
            sized_df.filter(is_oversized).select("fingerprint").distinct(), max_distance
        )
    )


def _find_tiled_edges(sized_df: DataFrame, max_distance: int) -> DataFrame:
    is_resident = col("is_resident")
    row, column = (
        pmod(xxhash64("fingerprint"), col(name)) for name in ("rows", "columns")
    )
    grid_width = col("columns")
    row_tiles = sequence(row * grid_width, (row + 1) * grid_width - 1)
    column_tiles = sequence(column, col("rows") * grid_width - 1, grid_width)
    tiled_df = sized_df.withColumn(
        "tile", explode(when(is_resident, row_tiles).otherwise(column_tiles))
    )

    repartitioned_df = tiled_df.repartition(
        get_shuffle_partitions(sized_df.sparkSession), *_ANCHOR_KEYS, "tile"
    )
    buckets_df = repartitioned_df.groupBy(*_ANCHOR_KEYS, "tile").agg(
        collect_list(when(is_resident, col("fingerprint"))).alias("residents"),
        collect_list(when(~is_resident, col("fingerprint"))).alias("visitors"),
    )
    candidates_df = buckets_df.filter(
        array_min("residents") < array_max("visitors")
    ).select("residents", "visitors")
    edges_df = candidates_df.mapInArrow(
        partial(_compare_fingerprints, max_distance=max_distance),
        "node bigint, centre bigint",
    )
    return edges_df.filter("node != centre")


def _halfway_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a meet-in-the-middle search that treats every 64-bit value as an anchor.

    Matching fingerprints share an anchor halfway between them, so no pairwise comparison is needed.
    """
    weights = range(math.ceil(max_distance / 2) + 1)
    masks = [
        _to_signed_int64(sum(1 << bit for bit in bits))
        for weight in weights
        for bits in combinations(range(64), weight)
    ]
    repartitioned_df = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    probes_df = repartitioned_df.withColumn(
        "flip", explode(from_json(lit(str(masks)), "array<bigint>"))
    )
    resident = when(bit_count("flip") <= max_distance // 2, col("fingerprint"))
    centre = F.min(resident).over(Window.partitionBy(expr("fingerprint ^ flip")))
    return probes_df.select("fingerprint", centre.alias("centre")).filter(
        "fingerprint != centre"
    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, weight) for weight in range(radius + 1))


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _assign_anchors(fingerprints: DataFrame, blocks: list[HammingBlock]) -> DataFrame:
    """Per fingerprint and block, emit a resident row for the home anchor and a visitor row for each probed anchor."""
    fingerprint = col("fingerprint")
    flip_masks = []
    block_structs = []
    for block_index, block in enumerate(blocks):
        bits = fingerprint.bitwiseAND(_to_signed_int64(sum(block.syndromes)))
        lookup_index = block.syndrome_of(fingerprint) + len(flip_masks)
        block_structs.append(
            struct(
                lit(block_index).alias("block"),
                bits.alias("bits"),
                lookup_index.alias("entry"),
            )
        )
        flip_masks += [
            [*map(_to_signed_int64, [masks[0], *masks])] for masks in block.flips()
        ]
    mask_lookup = from_json(lit(str(flip_masks)), "array<array<bigint>>")
    return (
        fingerprints.select(fingerprint, inline(array(*block_structs)))
        .select(
            fingerprint,
            "block",
            "bits",
            posexplode(mask_lookup[col("entry")]).alias("place", "flip"),
        )
        .selectExpr(
            "fingerprint", "block", "bits ^ flip AS anchor", "place = 0 AS is_resident"
        )
    )


def _compare_fingerprints(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges for the resident-visitor pairs within ``max_distance``.

    A matching pair appears at both of its home anchors, so it is kept only where the resident is the smaller value.
    """
    for batch in batches:
        residents, visitors = (column.flatten().to_numpy() for column in batch.columns)
        num_residents, num_visitors = (
            column.value_lengths().to_numpy() for column in batch.columns
        )
        starts = np.repeat(np.cumsum(num_visitors) - num_visitors, num_residents)
        counts = np.repeat(num_visitors, num_residents)
        for chunk in slice_by_weight(counts, _COMPARISON_BATCH_SIZE):
            left = np.repeat(residents[chunk], counts[chunk])
            right = visitors[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left < right)
            if is_match.any():
                yield contract_to_stars(left[is_match], right[is_match]).drop_columns(
                    "rank"
                )
