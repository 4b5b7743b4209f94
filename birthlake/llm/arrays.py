"""Shared executor-side text helpers that process Arrow arrays with NumPy in bounded chunks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text a task processes at once. Working memory is a small multiple of this, or of a single larger document.
CHUNK_BYTES = 1 << 20


def sanitize_utf8(text: Column | str) -> Column:
    """Prepare `text` for Python workers: convert null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes` bytes. An oversized text gets its own slice.

    Unused pool memory is released after the last slice, because the Python worker stays alive alongside the executor.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each `(start, length)` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Texts tokenized on ASCII whitespace: the vocabulary (`distinct`), each token's index and token counts per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty_mask = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        counts = np.diff(
            lengths_to_offsets(non_empty_mask)[token_lists.offsets.to_numpy()]
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy()[non_empty_mask], counts
        )
