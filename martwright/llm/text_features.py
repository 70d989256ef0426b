"""Language-independent text composition features, each between 0 and 1."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from martwright.llm.arrays import (
    flatten_to_bytes,
    find_true_runs,
    hash_spans,
    chunk_texts,
)

# Bytes not listed in any class, including non-ASCII bytes, count as lowercase letters.
_BYTE_CLASSES = {
    "small letters": "",
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t\v\f",
    "line ends": "\n\r",
    "full stops": ".",
    "inner punctuation": ",;:'\"-()",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_BYTE_CLASSES,
    "short words",
    "long words",
    "words that repeat the one before",
    "repeated words",
    "repeated lines",
    "brevity",
)
# Smoothing term added to the byte, word and line denominators to avoid extreme fractions for very short texts.
_DAMPING = 2


def text_features(text: Column) -> Column:
    """Compute the ``FEATURES`` array over the full text, which must not be null."""
    return arrow_udf(_compute_feature_batch, "array<float>")(text)


def _compute_feature_batch(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [_compute_features(chunk) for chunk in chunk_texts(texts)], dtype=np.float32
    )
    return pa.FixedSizeListArray.from_arrays(features.ravel(), len(FEATURES)).cast(
        pa.list_(pa.float32())
    )


def _compute_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_to_bytes(texts)
    num_texts = len(texts)
    text_sizes = np.diff(offsets)
    class_names = list(_BYTE_CLASSES)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    class_ids = byte_to_class.take(data)
    bin_indices = (
        np.repeat(np.arange(num_texts) * len(class_names), text_sizes) + class_ids
    )
    byte_fractions = (
        np.bincount(bin_indices, minlength=num_texts * len(class_names)).reshape(
            num_texts, -1
        )
        / (text_sizes + _DAMPING)[:, None]
    )

    line_mask = class_ids != class_names.index("line ends")
    line_text_indices, _, line_hashes = _hash_segments(data, offsets, line_mask)
    word_text_indices, word_lengths, word_hashes = _hash_segments(
        data, offsets, line_mask & (class_ids != class_names.index("blanks"))
    )

    def fraction_per_text(text_indices: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[mask], minlength=num_texts) / (
            np.bincount(text_indices, minlength=num_texts) + _DAMPING
        )

    return np.column_stack(
        [
            byte_fractions,
            fraction_per_text(word_text_indices, word_lengths <= 3),
            fraction_per_text(word_text_indices, word_lengths >= 10),
            fraction_per_text(word_text_indices, _equals_previous(word_hashes)),
            fraction_per_text(
                word_text_indices, _equals_previous(np.sort(word_hashes))
            ),
            fraction_per_text(
                line_text_indices, _equals_previous(np.sort(line_hashes))
            ),
            1 / np.sqrt(text_sizes + 1),
        ]
    )


def _hash_segments(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, length and hash of each word or line. The hash's high bits hold the text index."""
    starts, ends = find_true_runs(mask, offsets)
    text_indices = np.repeat(
        np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
    )
    hashes = text_indices.astype(np.uint64) << np.uint64(40) | hash_spans(
        data, starts, ends
    ) >> np.uint64(24)
    return text_indices, ends - starts, hashes


def _equals_previous(values: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(values), bool)
    is_repeat[1:] = values[1:] == values[:-1]
    return is_repeat
