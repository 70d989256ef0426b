"""NumPy views of Arrow texts, for the steps inside tasks that look at every byte."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small enough for the working arrays, of eight bytes per byte of text, to stay near the processor.
CHUNK_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each, or hold a single heavier element."""
    totals = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The texts in runs of about ``limit`` bytes. No text is divided."""
    return (
        texts[part]
        for part in slice_by_weight(np.diff(flatten_to_bytes(texts)[1]), limit)
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts that are not null, end to end, and the offsets at which they start and end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where parts of these sizes start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(
    inside: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values, such as words. No run crosses an offset."""
    joined = np.zeros(len(inside) + 1, bool)
    np.logical_and(inside[1:], inside[:-1], out=joined[1:-1])
    joined[offsets] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def hash_spans(
    data: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes, in time independent of the spans' lengths."""
    powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), len(data) + 1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(np.multiply(powers[:-1], data, out=sums[1:]), out=sums[1:])
    hashes = sums[ends] - sums[starts]
    hashes *= powers[::-1][starts]
    hashes *= np.uint64(pow(_HASH_BASE, -len(data), 1 << 64))
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values in which every bit depends on all others."""
    values = values.view(np.uint64)
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(32))
