"""Near-duplicate detection by transitively grouping texts whose SimHash fingerprints have a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit

from martwright.llm.anchor_covering import find_similarity_edges
from martwright.llm.components import connected_components
from martwright.llm.corpus import (
    KEY,
    document_key,
    keep_one_per_group,
    dedup_sort_key,
    text_or_empty,
)
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize

_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: Column, shingle_size: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_size`` words (or
    all words, if there are fewer) is joined with spaces and hashed with XXH64, seed 42. A bit is set if it is
    set in more than half of the hashes, so a text without words has fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_size) for text in texts],
            pa.int64(),
        )

    return arrow_udf(fingerprint_batch, "bigint")(text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest id),
    ``group_size``, ``kept`` (whether this is the document with that id) and its ``document_key``.

    Null and empty texts have fingerprint zero and are linked like any other. Long texts are not truncated.
    ``component_id`` is null only if all ids in the group are null, and duplicate rows get the same result.
    Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = docs.select(
        document_key(), simhash(text_or_empty(), shingle_size).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    components = connected_components(
        find_similarity_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")

    members = skew_aware_join(fingerprints, components, ["fingerprint"], "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint")), "members"
    )
    groups = members.groupBy("component").agg(
        F.min(dedup_sort_key())[KEY].alias("keeper"), count("*").alias("size")
    )
    canonical_key = coalesce("keeper", KEY)
    return skew_aware_join(
        members, materialize(groups.filter("size > 1"), "groups"), ["component"], "left"
    ).select(
        f"{KEY}.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (canonical_key == col(KEY)).alias("kept"),
        KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` group, preserving all columns."""
    return keep_one_per_group(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
