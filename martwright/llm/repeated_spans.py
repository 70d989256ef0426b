"""Remove long substrings that occur more than once in a corpus, using run-length Burrows-Wheeler indexes.

A corpus is too large for a single index, so it is partitioned such that identical windows are always co-located:

1. Each window of ``length`` bytes is assigned an anchor (minimizer): the minimum hash of its shorter substrings.
   Identical windows have the same anchor, and adjacent windows usually share one.
2. Windows whose anchor occurs only once cannot repeat. The rest are routed to a bucket determined only by the
   anchor: the bucket of one of the texts containing it, which keeps near duplicates contiguous, or a dedicated
   bucket if the anchor is a hot key.
3. Each bucket is a small, highly repetitive collection of passages. It is indexed, and windows whose
   matching statistic is at least ``length`` are marked as repeated.
4. A bucket too large for one index is indexed in slices. Each slice marks its own repeats and emits one
   occurrence of every window, so duplicates across slices are not missed. Only these occurrences are
   repartitioned, by longer anchors and finally by whole windows.

Hashes are only used to route windows. The index detects repeats by comparing the actual bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.arrays import (
    CHUNK_BYTES,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    hash_spans,
    chunk_texts,
)
from martwright.llm.corpus import pack_documents, unpack_documents, text_or_empty
from martwright.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from martwright.operators.joins import skew_aware_join
from martwright.operators.layout import with_stable_row_id
from martwright.scratch import materialize, materialize_bucketed
from martwright.session import get_shuffle_partitions

_WINDOWS_PER_CHUNK = 1 << 15
_HOT_ANCHOR_THRESHOLD = 32
# Small buckets share an index of about this size, which fits in the CPU cache.
_SHARED_INDEX_BYTES = 1 << 16
_MAX_INDEX_BYTES = MAX_SYMBOLS - _SHARED_INDEX_BYTES
_ANCHOR_SPANS_SCHEMA = "array<struct<anchor: bigint, start: int, end: int, uses: int>>"
_MATCHES_SCHEMA = "digest binary, start int, end int"


def remove_repeated_spans(
    docs: DataFrame, length: int = 400, index_bytes: int = 1_500_000
) -> DataFrame:
    """Add ``removed_spans``, the repeated spans of each row's text, and ``kept_bytes``, the text without them.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs at any other position,
    including an overlapping one in the same text. All occurrences are removed, including the first. Spans are the
    maximal runs of such bytes, sorted, with a ``start`` and an exclusive ``end``; they may split a character.
    ``index_bytes`` limits the memory used per task and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Long texts are searched in
    full. Ids are ignored, so duplicate rows count as repeats of each other. Existing columns with the output
    names are overwritten. Empty input yields empty output.
    """
    if not 0 < 2 * length < index_bytes <= _MAX_INDEX_BYTES:
        raise ValueError(
            "An index must hold two windows, and no more than about two million bytes"
        )
    # Bucket the texts so they are shuffled only once for two joins with small tables: the passage ranges, then the spans.
    bucketed_docs = materialize_bucketed(
        with_stable_row_id(pack_documents(docs), "key"), "texts", "key"
    )
    text = coalesce(col("document.text").cast("string"), lit("")).cast("binary")
    windows = _find_repeated_windows(
        bucketed_docs.select("key", text.alias("text")),
        length,
        length * 2 // 3,
        index_bytes,
    )
    spans = _merge_spans(windows.withColumn("end", col("end") + length - 1), ["key"])
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

    docs_with_spans = bucketed_docs.join(
        spans_by_doc.hint("shuffle_hash"), "key", "left"
    )
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(F.length(text)))
    kept_segments = zip_with(
        starts, ends, lambda start, end: _slice_bytes(text, start, end).cast("string")
    )
    return unpack_documents(
        docs_with_spans,
        removed_spans=coalesce("spans", array()),
        kept_bytes=coalesce(array_join(kept_segments, "").cast("binary"), text),
    )


def cut_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Strip the spans found by ``remove_repeated_spans`` from each row's ``text``, producing training-ready text.

    A character split by a span is removed entirely, so the text stays valid UTF-8. Null texts stay null, and fully
    repeated texts become empty. All other columns pass through. Empty input yields empty output.
    """
    docs_with_spans = remove_repeated_spans(pack_documents(docs, "text"), length)
    docs_with_spans = docs_with_spans.select(
        "document", "removed_spans", text_or_empty().cast("binary").alias("bytes")
    )
    text_bytes = col("bytes")

    def snap_to_char_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * distance for distance in range(4)]
        is_continuation = [
            _slice_bytes(text_bytes, pos, pos + 1).between(b"\x80", b"\xbf")
            for pos in candidates
        ]
        return coalesce(
            *(
                when(~is_mid_char & (pos >= 0), pos)
                for pos, is_mid_char in zip(candidates, is_continuation)
            ),
            offset,
        )

    starts = array_prepend(
        transform("removed_spans.end", lambda offset: snap_to_char_boundary(offset, 1)),
        0,
    )
    ends = array_append(
        transform(
            "removed_spans.start", lambda offset: snap_to_char_boundary(offset, -1)
        ),
        F.length(text_bytes),
    )
    kept_segments = zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes(text_bytes, start, end).cast("string"),
    )
    return unpack_documents(
        docs_with_spans,
        text=when(col("document.text").isNotNull(), array_join(kept_segments, "")),
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, leeway: int, index_bytes: int
) -> DataFrame:
    """Return, per ``key``, the ranges (``start``, ``end``) of positions at which a repeated window starts.

    Anchors are ``leeway`` bytes shorter than windows.
    """
    passages = _bucketed_passages(texts, length, leeway)
    # Two copies of a passage are enough for the index to detect a repeat.
    copies = least(count("*"), lit(2)).cast("int").alias("copies")
    deduplicated = passages.groupBy("bucket", "digest", "size").agg(
        first("text").alias("text"), copies
    )
    bucket_sizes = deduplicated.groupBy("bucket").agg(
        F.sum((col("size") + 1) * col("copies")).alias("load")
    )
    num_slices = ceil(col("load") / index_bytes).alias("slices")
    oversized_buckets = materialize(
        bucket_sizes.select("bucket", num_slices).filter("slices > 1"),
        "crowded-buckets",
    )

    if leeway == 0 or oversized_buckets.isEmpty():
        matches = _match_with_index(deduplicated, length)
    else:
        deduplicated = materialize(deduplicated, "distinct-passages")
        matches = _match_with_index(
            skew_aware_join(deduplicated, oversized_buckets, ["bucket"], "left_anti"),
            length,
        )
        overflow = skew_aware_join(deduplicated, oversized_buckets, ["bucket"])
        matches = matches.unionByName(
            _match_oversized_buckets(overflow, length, leeway, index_bytes)
        )
    matched_passages = skew_aware_join(
        passages.select("key", "offset", "digest"),
        materialize(matches, "matches"),
        ["digest"],
    )
    return matched_passages.selectExpr(
        "key", "offset + start AS start", "offset + end AS end"
    )


def _match_oversized_buckets(
    passages: DataFrame, length: int, leeway: int, index_bytes: int
) -> DataFrame:
    """Return, per ``digest``, the ranges of repeated windows in passages whose bucket needs multiple ``slices``."""
    sliced = passages.withColumn("slice", pmod(xxhash64("digest"), "slices"))
    by_slice = sliced.repartition(
        get_shuffle_partitions(passages.sparkSession), "bucket", "slice"
    )
    match_partition = partial(_match_slices, length=length, index_bytes=index_bytes)
    slice_results = by_slice.sortWithinPartitions("bucket").mapInArrow(
        match_partition, f"{_MATCHES_SCHEMA}, text binary"
    )
    slice_results = materialize(slice_results, "crowded-passages")

    representatives = slice_results.filter("text IS NOT NULL").select(
        struct("digest", "start").alias("key"), "text"
    )
    recursive_matches = _find_repeated_windows(
        representatives, length, leeway // 12, index_bytes
    )
    cross_slice_matches = recursive_matches.selectExpr(
        "key.digest", "key.start + start AS start", "key.start + end AS end"
    )
    return _merge_spans(
        slice_results.filter("text IS NULL")
        .drop("text")
        .unionByName(cross_slice_matches),
        ["digest"],
    )


def _bucketed_passages(texts: DataFrame, length: int, leeway: int) -> DataFrame:
    """Extract the passages that may repeat, as ``key``, ``offset``, ``bucket``, ``text``, ``size`` and ``digest``."""
    offset = col("offset")
    start = col("start")
    text = col("text")
    offsets = sequence(lit(0), F.length(text) - length, lit(_WINDOWS_PER_CHUNK))
    chunks = texts.filter(F.length(text) >= length).withColumn(
        "offset", explode(offsets)
    )
    chunks = chunks.withColumn(
        "text", _slice_bytes(text, offset, offset + _WINDOWS_PER_CHUNK + length - 1)
    )

    def compute_anchor_spans(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_anchor_spans(sub_batch, length, leeway)
                for sub_batch in chunk_texts(batch)
            ]
        )

    anchored = chunks.select(
        "key",
        offset,
        arrow_udf(compute_anchor_spans, _ANCHOR_SPANS_SCHEMA)(text).alias("stretches"),
    )
    anchor_spans = materialize(anchored, "anchors").select(
        "key", offset, inline("stretches")
    )

    has_own_bucket = (F.sum("uses") > _HOT_ANCHOR_THRESHOLD) | lit(leeway == 0)
    bucket = when(has_own_bucket, col("anchor")).otherwise(
        F.min(xxhash64("key", offset))
    )
    buckets = anchor_spans.groupBy("anchor").agg(
        bucket.alias("bucket"), F.sum("uses").alias("uses")
    )
    routed = skew_aware_join(
        anchor_spans,
        materialize(buckets.filter("uses > 1").drop("uses"), "buckets"),
        ["anchor"],
    )
    candidate_spans = _merge_spans(routed, ["key", "offset", "bucket"])

    passages = texts.join(candidate_spans.hint("shuffle_hash"), "key").select(
        "key",
        (offset + start).alias("offset"),
        "bucket",
        _slice_bytes(text, offset + start, offset + col("end") + length - 1).alias(
            "text"
        ),
    )
    return materialize(
        passages.withColumns(
            {"size": F.length(text), "digest": unhex(sha2(text, 256))}
        ),
        "passages",
    )


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return substr(text, start + 1, end - start)


def _merge_spans(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(window))
    return (
        numbered.groupBy(*group_cols, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _find_anchor_spans(chunks: pa.Array, length: int, leeway: int) -> pa.Array:
    """Return, per chunk, the runs of windows that share an anchor, with the anchor's occurrence count in each run."""
    data, offsets = flatten_to_bytes(chunks)
    hashes = hash_spans(
        data, slice(0, len(data) - length + leeway + 1), slice(length - leeway, None)
    )
    # Pack the position into the low bits, so a window's minimum hash also gives its location. The leftmost wins ties.
    position_mask = np.uint64(
        (1 << max(CHUNK_BYTES, _WINDOWS_PER_CHUNK + length).bit_length()) - 1
    )
    minimizers = hashes & ~position_mask
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    covered = 1
    while covered <= leeway:
        step = min(covered, leeway + 1 - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step

    is_new_anchor = np.ones(len(data), bool)
    np.not_equal(
        minimizers[1:], minimizers[:-1], out=is_new_anchor[1 : len(minimizers)]
    )
    is_new_anchor[
        concat_ranges(offsets[1:] - length + 1, np.full(len(chunks), length - 1))
    ] = False
    is_new_anchor[offsets[:-1]] = True
    starts = np.flatnonzero(is_new_anchor)
    anchors, chunk_ids = (
        hashes[minimizers[starts] & position_mask],
        np.searchsorted(offsets, starts, "right") - 1,
    )

    run_starts = np.flatnonzero(
        np.concatenate(
            [[True], (anchors[1:] != anchors[:-1]) | (chunk_ids[1:] != chunk_ids[:-1])]
        )
    )
    counts, starts, chunk_ids = (
        np.diff(run_starts, append=len(starts)),
        starts[run_starts],
        chunk_ids[run_starts],
    )
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[chunk_ids + 1] - length + 1
    )
    int_fields = (
        values.astype(np.int32)
        for values in (starts - offsets[chunk_ids], ends - offsets[chunk_ids], counts)
    )
    spans = pa.StructArray.from_arrays(
        [anchors[run_starts].view(np.int64), *int_fields],
        ["anchor", "start", "end", "uses"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _match_with_index(passages: DataFrame, length: int) -> DataFrame:
    entries = passages.select(
        "bucket", "digest", explode(array_repeat("text", col("copies"))).alias("text")
    )
    by_bucket = entries.repartition(
        get_shuffle_partitions(entries.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    return by_bucket.mapInArrow(partial(_match_buckets, length=length), _MATCHES_SCHEMA)


def _match_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Match repeats per bucket. Only single-window buckets can still overflow, so carrying over one passage suffices."""
    digests, passages, buffer_size, current_bucket = [], [], 0, None
    for batch in batches:
        for bucket, digest, text in zip(
            batch["bucket"].to_pylist(), batch["digest"].to_pylist(), batch["text"]
        ):
            passage = text.as_py()
            if buffer_size + len(passage) >= MAX_SYMBOLS or (
                bucket != current_bucket and buffer_size >= _SHARED_INDEX_BYTES
            ):
                yield _find_long_matches(digests, passages, length)
                digests, passages = (
                    (digests[-1:], passages[-1:])
                    if bucket == current_bucket
                    else ([], [])
                )
                buffer_size = sum(len(carryover) + 1 for carryover in passages)
            digests.append(digest)
            passages.append(passage)
            buffer_size = buffer_size + len(passage) + 1
            current_bucket = bucket
    if passages:
        yield _find_long_matches(digests, passages, length)


def _match_slices(
    batches: Iterable[pa.RecordBatch], length: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Match repeats per slice. Slice boundaries are arbitrary, provided a passage and its copy are in exactly one slice."""
    digests, passages, buffer_size = [], [], 0
    for batch in batches:
        for digest, copies, text in zip(
            batch["digest"].to_pylist(), batch["copies"].to_pylist(), batch["text"]
        ):
            passage = text.as_py()
            entry_size = (len(passage) + 1) * copies
            if passages and buffer_size + entry_size > index_bytes:
                yield from _match_within_slice(digests, passages, length)
                digests, passages, buffer_size = [], [], 0
            digests += [digest] * copies
            passages += [passage] * copies
            buffer_size += entry_size
    if passages:
        yield from _match_within_slice(digests, passages, length)


def _match_within_slice(
    digests: Sequence[bytes], passages: Sequence[bytes], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated window ranges with a null ``text``, then ranges with ``text`` that cover each distinct window once."""
    index = RunLengthIndex.build(passages)
    repeated = _mask_to_ranges(digests, passages, index.matching_statistics() >= length)
    yield repeated.append_column("text", pa.nulls(len(repeated), pa.binary()))

    is_representative = index.preceding_matches() < length
    ends = sizes_to_offsets([len(passage) + 1 for passage in passages])[1:]
    is_representative[concat_ranges(ends - length, np.full(len(passages), length))] = (
        False
    )
    representatives = _mask_to_ranges(digests, passages, is_representative)
    passage_by_digest = dict(zip(digests, passages))
    texts = [
        passage_by_digest[row["digest"]][row["start"] : row["end"] + length - 1]
        for row in representatives.to_pylist()
    ]
    yield representatives.append_column("text", pa.array(texts, pa.binary()))


def _find_long_matches(
    digests: Sequence[bytes], passages: Sequence[bytes], length: int
) -> pa.RecordBatch:
    return _mask_to_ranges(
        digests,
        passages,
        RunLengthIndex.build(passages).matching_statistics() >= length,
    )


def _mask_to_ranges(
    digests: Sequence[bytes], passages: Sequence[bytes], mask: np.ndarray
) -> pa.RecordBatch:
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    offsets = sizes_to_offsets([len(passage) + 1 for passage in passages])
    passage_ids = np.searchsorted(offsets, starts, "right") - 1
    start, end = (
        (positions - offsets[passage_ids]).astype(np.int32)
        for positions in (starts, ends)
    )
    return pa.record_batch(
        {
            "digest": pa.array(digests, pa.binary()).take(passage_ids),
            "start": start,
            "end": end,
        }
    )
