"""Task-local word shingling: circulant MinHash signatures and exact Jaccard comparison of a bounded block of texts."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from birthlake.llm.arrays import Words, lengths_to_offsets, concat_ranges

# Shingles per batch when computing a signature, and shingle columns per matrix multiplication.
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Texts match if the Jaccard similarity of their shingle sets is at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words yields a
    single shingle, and a text with no words yields none. Each LSH band has `band_rows` hash values. The number of
    bands is chosen so that a pair exactly at the threshold shares no band with probability at most `miss_probability`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_probability)
            / math.log1p(-(self.threshold**self.band_rows))
        )


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022), which derives a full signature from two permutations of the same universe.

    The first permutes the shingles. Signature value k is their minimum under the second permutation, circularly
    shifted by k. All hash values for a shingle therefore form one contiguous slice of the second permutation.
    """

    def __init__(
        self, similarity: SimilarityConfig, universe: int = 1 << 22, seed: int = 0
    ):
        self._similarity = similarity
        self._universe = universe
        self._seed = seed

    def fingerprints(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's `n_shingles`, a 128-bit `digest` of its shingle set, and LSH `buckets` (none if empty)."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = np.array(
            [self.signature(shingles) for shingles in sets if len(shingles)], np.uint64
        )
        bands = signatures.reshape(
            -1, self._similarity.bands, self._similarity.band_rows
        )
        buckets = np.arange(
            1, self._similarity.bands + 1, dtype=np.uint64
        ) << np.uint64(32)
        for row in range(self._similarity.band_rows):
            buckets = _combine_hashes(buckets, bands[:, :, row])
        offsets = lengths_to_offsets((sizes > 0) * self._similarity.bands)
        return {
            "n_shingles": pa.array(sizes),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            ),
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.ravel().view(np.int64)
            ),
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return _build_shingle_sets(
            hashes[words.codes],
            words.counts,
            self._similarity.shingle_words,
            _combine_hashes,
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        initial, shifted = self._permutations
        indices = initial[shingles % np.uint64(self._universe)]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        return np.minimum.reduce(
            [
                shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0)
                for start in starts
            ]
        )

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self._seed)
        length = self._similarity.bands * self._similarity.band_rows
        initial, circulant = (
            rng.permutation(np.arange(self._universe, dtype=np.uint32))
            for _ in range(2)
        )
        return initial, np.lib.stride_tricks.sliding_window_view(
            np.r_[circulant, circulant[: length - 1]], length
        )


def cluster_by_jaccard(
    texts: pa.Array, probes: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Cluster `texts` by comparing the full shingle sets of the rows in `probes` with those of all rows.

    Returns the smallest row index in each text's cluster. Matches are exact because shingles are dictionary-encoded
    rather than hashed and the threshold is applied in integer arithmetic.
    """
    words = Words.of(pc.ascii_lower(texts))
    sets = _build_shingle_sets(
        words.codes.astype(np.int64) + 1,
        words.counts,
        similarity.shingle_words,
        _dictionary_encode_pairs,
    )
    sizes = np.array([len(shingles) for shingles in sets])
    overlap = _intersection_sizes(
        np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes), probes, len(sets)
    )
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    is_match = (overlap > 0) & (
        overlap * threshold.denominator
        >= (sizes[probes, None] + sizes - overlap) * threshold.numerator
    )

    cluster_ids = np.arange(len(sets))
    for match_mask in is_match[is_match.sum(axis=1) > 1]:
        matched_clusters = cluster_ids[match_mask]
        if matched_clusters.min() != matched_clusters.max():
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = matched_clusters.min()
    return cluster_ids


def _intersection_sizes(
    shingles: np.ndarray, text_ids: np.ndarray, probes: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count shingles shared by each probe and text via an incidence matrix product, skipping single-text shingles."""
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    batch_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingles[shared_mask]], _COLUMN_BATCH_SIZE
    )
    text_ids = text_ids[shared_mask]
    overlap = np.zeros((len(probes), num_texts), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        incidence = np.zeros((num_texts, columns[in_batch].max() + 1), np.float32)
        incidence[text_ids[in_batch], columns[in_batch]] = 1
        overlap += (incidence[probes] @ incidence.T).astype(np.int64)
    return overlap


def _build_shingle_sets(
    words: np.ndarray, counts: np.ndarray, width: int, combine: Callable
) -> list[np.ndarray]:
    """Build each text's shingle set by reducing windows of `width` words with `combine`, zero-padding short texts."""
    offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(offsets[-1] + width - 1, words.dtype)
    padded[concat_ranges(offsets[:-1], counts)] = words
    shingles = padded[: offsets[-1]]
    for shift in range(1, width):
        shingles = combine(shingles, padded[shift : shift + offsets[-1]])
    lengths = np.maximum(counts - width + 1, counts > 0)
    return [
        _distinct(shingles[start : start + length])
        for start, length in zip(offsets.tolist(), lengths.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values, is_first = np.sort(values), np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(32))) + values


def _dictionary_encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
