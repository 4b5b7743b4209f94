"""Language identification with a byte-level GRU whose probabilities are mean-pooled per document.

Training uses a bounded sample. Prediction is a column expression over full texts and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from birthlake.llm import gru
from birthlake.llm.arrays import iter_chunk_slices, sanitize_utf8
from birthlake.operators.lookup import Lookup
from birthlake.session import limit_arrow_batch_size
from birthlake.storage import materialize

UNDETERMINED = "und"

# Texts are split into windows of this many bytes, so a very long text is vectorized instead of stalling its batch.
WINDOW_BYTES = 96

# Windows per batch, sized so that the hidden state fits in the CPU cache.
_WINDOW_BATCH_SIZE = 1024


def has_letter(text: Column) -> Column:
    """Check whether `text` contains a letter in any script. Return false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Without labelled training text, `languages` is empty and `network` is None."""

    languages: tuple[str, ...]
    network: gru.Network | None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text_col: str = "text",
        label_col: str = "lang",
        sample_rows: int = 4000,
        excerpt_chars: int = 1000,
        units: int = 8,
        steps: int = 300,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on at most `sample_rows` excerpts of `excerpt_chars` characters, balanced across labels.

        Rows and excerpt offsets are chosen by hashing the text, so the model is independent of row order and
        partitioning. Rows with no label or no letters are ignored, and duplicates count once.
        """
        limit_arrow_batch_size(docs_df.sparkSession)
        sample = _sample_training_data(
            docs_df, text_col, label_col, sample_rows, excerpt_chars, seed
        ).collect()
        if not sample:
            return cls((), None)
        languages, labels = np.unique(
            [row.label for row in sample], return_inverse=True
        )
        windows, row_indices = _build_byte_windows(
            pa.array([row.excerpt for row in sample])
        )
        return cls(
            tuple(languages.tolist()),
            gru.train(windows, labels[row_indices], units, steps, seed),
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely `lang` and its `score`, the mean probability over all bytes of the text.

        Ties resolve to the first language in code point order. The result is `und` with score 0 if the text is
        null or has no letters, or if the model is untrained.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )
        if self.network is None:
            return undetermined

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            mean_probs = np.concatenate(
                [self._pooled(texts[chunk]) for chunk in iter_chunk_slices(texts)]
            )
            predicted_languages = pa.array(self.languages).take(
                mean_probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [predicted_languages, mean_probs.max(axis=1)], ["lang", "score"]
            )

        return F.when(
            has_letter(text), predict_language(sanitize_utf8(text))
        ).otherwise(undetermined)

    def accepts(self, text: Column, min_score: float = 0.5) -> Column:
        """Check whether the top language scores at least `min_score`. An untrained model accepts any text with a letter."""
        if self.network is None:
            return has_letter(text)
        return has_letter(text) & (self.predict(text)["score"] >= min_score)

    def spans(self, text: Column) -> Column:
        """Return contiguous same-language byte spans as `(start, end, lang)`. Empty or null text has no spans."""

        @F.arrow_udf("array<struct<start: long, end: long, lang: string>>")
        def predict_spans(texts: pa.Array) -> pa.Array:
            span_type = pa.struct(
                {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
            )
            return pa.array(
                [
                    text_spans
                    for chunk in iter_chunk_slices(texts)
                    for text_spans in self._runs(texts[chunk])
                ],
                pa.list_(span_type),
            )

        return predict_spans(sanitize_utf8(text) if self.languages else F.lit(""))

    def _pooled(self, texts: pa.Array) -> np.ndarray:
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for probs, valid_mask, row_indices in self._labelled_windows(texts):
            np.add.at(
                prob_sums,
                row_indices,
                np.einsum("plw,pw->wl", probs, valid_mask.astype(np.float32)),
            )
        return prob_sums / np.maximum(prob_sums.sum(axis=1, keepdims=True), 1e-9)

    def _runs(self, texts: pa.Array) -> Iterator[list[tuple[int, int, str]]]:
        label_batches = [
            probs.argmax(axis=1).T[valid_mask.T]
            for probs, valid_mask, _ in self._labelled_windows(texts)
        ]
        end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
        for labels in np.split(
            np.concatenate([np.zeros(0, np.intp), *label_batches]), end_offsets[:-1]
        ):
            boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1)).tolist()
            yield [
                (start, end, self.languages[labels[start]])
                for start, end in zip(boundaries, boundaries[1:])
            ]

    def _labelled_windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the probabilities, non-padding mask and source row indices for each batch of windows."""
        windows, row_indices = _build_byte_windows(texts)
        for start in range(0, len(row_indices), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            batch = np.ascontiguousarray(windows[:, batch_slice])
            yield self.network.probabilities(batch), batch != gru.PADDING, row_indices[
                batch_slice
            ]


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of `texts` as a padded `(position, window)` array, and each window's source row index."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in encoded]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, bytes([gru.PADDING]))
        for text, count in zip(encoded, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES).T, np.repeat(
        np.arange(len(texts)), window_counts
    )


def _sample_training_data(
    docs_df: DataFrame,
    text_col: str,
    label_col: str,
    sample_rows: int,
    excerpt_chars: int,
    seed: int,
) -> DataFrame:
    """Sample excerpts evenly across labels. A text's hash, scaled by its label's text count, approximates a random rank."""
    text_hash = F.xxhash64(text_col, F.lit(seed)).alias("lot")
    labelled_df = docs_df.select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), text_hash
    )
    labelled_df = labelled_df.filter(
        F.col("label").isNotNull() & has_letter(F.col("text"))
    )
    label_counts_df = materialize(
        labelled_df.groupBy("label").agg(F.approx_count_distinct("lot").alias("texts"))
    )
    with_counts_df = Lookup.measured(label_counts_df, "label").attach(
        labelled_df, "label", texts="texts"
    )

    approx_rank = (F.col("lot") / 2.0**64 + 0.5) * F.col("texts")
    excerpt_start = (
        F.pmod("lot", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = F.substring(sanitize_utf8("text"), excerpt_start, excerpt_chars).alias(
        "excerpt"
    )
    candidates_df = with_counts_df.filter(approx_rank <= sample_rows).select(
        "label", approx_rank.alias("turn"), excerpt
    )
    return candidates_df.distinct().orderBy("turn", "label").limit(sample_rows)
