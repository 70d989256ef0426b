"""Find the documents that contain a benchmark item, verbatim or lightly edited.

Texts are compared word by word, ignoring case and punctuation; each Chinese or Japanese character counts
as a word. Sliding windows of an item's length are embedded with random walks and matched to the items by
bit-sampling LSH; see ``edit_search``. Every candidate is verified by exact edit distance, so there are no
false positives. Verbatim copies always collide, and enough walks are used to reach the target recall on
edited copies.

Benchmark items are sent to the executors in size-bounded blocks, so the search never shuffles documents.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    make_valid_utf8,
    octet_length,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructType

from martwright.llm.arrays import (
    flatten_to_bytes,
    find_true_runs,
    mix64,
    hash_spans,
    chunk_texts,
)
from martwright.llm.corpus import (
    KEY,
    document_key,
    pack_documents,
    unpack_documents,
    text_or_empty,
)
from martwright.llm.edit_search import ItemIndex, estimate_num_walks
from martwright.llm.prefix_sums import with_prefix_sum
from martwright.operators.frames import union_all
from martwright.operators.joins import skew_aware_join
from martwright.scratch import materialize

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SEARCH_CHUNK_BYTES = 1 << 20
# In UTF-8, kana and the common Han characters (U+3000 to U+9FFF) take three bytes, with a lead byte in this range.
_CJK_LEAD_BYTES = range(0xE3, 0xEA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_ratio: float = 0.2,
    target_recall: float = 0.99,
    min_words: int = 5,
    block_bytes: int = 16 << 20,
    part_words: int = 200,
) -> DataFrame:
    """Return one row per matching ``document_key`` and ``item_id``, with the minimum edit distance as ``edits``.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Up to ``max_edit_ratio`` of an item's words may be
    inserted, deleted or substituted, and ``target_recall`` applies at that limit. The corpus is scanned once
    per ``block_bytes`` of items. Items longer than ``part_words`` are split evenly, and a match on any part
    counts. Lower ``part_words`` to detect excerpts too: an excerpt of twice that length contains a whole part.

    Items shorter than ``min_words``, including null and empty ones, would match anything and are ignored.
    Null and empty documents never match, and long ones are not truncated. Ids may be null, and duplicate rows
    in either table count once. Other columns are ignored, and an empty input gives an empty result.
    """
    if not 0 <= max_edit_ratio <= 0.3 or min_words < 2:
        raise ValueError(
            "At most 30% of the words may be edited, and items need at least two words"
        )
    if part_words < 2 * min_words:
        raise ValueError(
            "Parts must be allowed twice the least number of words, or some would have too few"
        )
    text = make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select("item_id", text).distinct()
    texts = docs.select(document_key(), text)
    schema = (
        StructType([texts.schema[KEY], items.schema["item_id"]])
        .add("edits", IntegerType())
        .toNullable()
    )

    block_leaks, plans = [], {}
    for block in _iter_item_blocks(items, block_bytes):
        ids, hashed_items = _split_and_hash_items(block, min_words, part_words)
        for length in {len(item) for item in hashed_items} - plans.keys():
            max_edits = int(length * max_edit_ratio + 1e-9)
            plans[length] = max_edits, estimate_num_walks(
                length, max_edits, target_recall
            )
        # Materialise each result before fetching the next block, so no query plan holds more than one block.
        block_leaks.append(
            materialize(
                texts.mapInArrow(
                    partial(_search_batches, ids, hashed_items, plans), schema
                ),
                "leaks",
            )
        )
    return (
        union_all(block_leaks)
        .groupBy(KEY, "item_id")
        .agg(F.min("edits").alias("edits"))
    )


def build_leak_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, sorted ``item_ids`` and minimum distance ``least_edits``."""
    per_document = leaks.groupBy(KEY).agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("edits").alias("least_edits"),
    )
    return skew_aware_join(
        docs.select(document_key()), per_document, [KEY], "left"
    ).select(
        f"{KEY}.doc_id",
        col("least_edits").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "least_edits",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents that appear in ``leaks``, preserving all columns."""
    return unpack_documents(
        skew_aware_join(
            pack_documents(docs, document_key()), leaks.select(KEY), [KEY], "left_anti"
        )
    )


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the items to the driver one block at a time. A block may exceed ``block_bytes`` by less than one item."""
    item_bytes = octet_length("text").cast("bigint") + 8
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = with_prefix_sum(
        items.withColumn("draw", xxhash64("item_id", "text")),
        item_bytes,
        ties=["item_id", "text"],
    )
    with_block_ids = with_offsets.select(
        "item_id", "text", floor(col("before") / block_bytes).alias("block")
    )
    blocks = materialize(with_block_ids, "benchmark-blocks", partition_by=["block"])
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.filter(col("block") == block_id).drop("block").toArrow()


def _split_and_hash_items(
    block: pa.Table, min_words: int, part_words: int
) -> tuple[pa.Array, list[np.ndarray]]:
    """Split long items into parts and return the item id and word hashes of each part, skipping short items."""
    chunks = map(_hash_words, chunk_texts(block["text"].combine_chunks()))
    items = (item for words, bounds in chunks for item in np.split(words, bounds[1:-1]))
    parts = [
        (row, part)
        for row, item in enumerate(items)
        if len(item) >= min_words
        for part in np.array_split(item, math.ceil(len(item) / part_words))
    ]
    row_indices = pa.array([row for row, _ in parts], pa.int64())
    return block["item_id"].combine_chunks().take(row_indices), [
        part for _, part in parts
    ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the texts and return a flat array of word hashes and the offsets that delimit each text in it."""
    data, offsets = flatten_to_bytes(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        )
    )
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    cjk_starts = np.flatnonzero(
        data - np.uint8(_CJK_LEAD_BYTES.start) < len(_CJK_LEAD_BYTES)
    )
    starts, ends = find_true_runs(
        is_word_byte, np.concatenate([offsets, cjk_starts, cjk_starts + 3])
    )
    return mix64(hash_spans(data, starts, ends)), np.searchsorted(starts, offsets)


def _search_batches(
    ids: pa.Array,
    items: list[np.ndarray],
    plans: Mapping[int, tuple[int, int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = ItemIndex(items, plans)
    for batch in batches:
        matches, row_offset = [], 0
        for chunk in chunk_texts(batch["text"], _SEARCH_CHUNK_BYTES):
            matches += [
                (row_offset + row, item_idx, edits)
                for row, item_idx, edits in index.matches(*_hash_words(chunk))
            ]
            row_offset += len(chunk)
        row_indices, item_indices, edits = np.array(matches, np.int32).reshape(-1, 3).T
        yield pa.record_batch(
            {
                KEY: batch[KEY].take(row_indices),
                "item_id": ids.take(item_indices),
                "edits": pa.array(edits),
            }
        )
