"""Token counting for a unigram vocabulary, using a Viterbi pass that never materializes the tokens.

An Aho-Corasick automaton finds vocabulary matches, and each position stores only its best score and that path's
token count. As in SentencePiece and `tokenizers`, ties go to the path with the longer last token, and an
out-of-vocabulary character scores 10 below the lowest score in the vocabulary.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import cached_property
from operator import itemgetter, mul
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from birthlake.llm.arrays import sanitize_utf8
from birthlake.llm.workers import WorkerBroadcast, WordCache

_UNKNOWN_PENALTY = 10.0

# SentencePiece encodes a space as U+2581 at the start of the following piece.
_WORD_PATTERN = re.compile("▁+[^▁]*|[^▁]+")


def with_token_counts(
    df: DataFrame, model: Path | str, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add or replace the `output` column with the token count of each full text. Does not shuffle.

    `model` is a SentencePiece file that provides the normalization rules, vocabulary and scores. Segmentation always
    uses the unigram algorithm, so counts for a BPE-trained model only approximate those produced by its merges.
    Null or empty text has 0 tokens. Duplicate rows are preserved, and empty input yields no rows.
    """
    counter = WorkerBroadcast(
        df.sparkSession, TextTokenCounter(Path(model).read_bytes())
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        count = counter.get().count
        return pa.array([count(value.as_py()) for value in texts], pa.int64())

    return df.withColumn(output, count_tokens(sanitize_utf8(text)))


class ViterbiCounter:
    """Counts the tokens in the highest-scoring segmentation of normalized text.

    With `byte_fallback`, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters count as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        # Matches are ordered by end position, then longest first. Tie-breaking depends on this order.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            unknown = [
                (pos, self._unknown)
                for pos, char in enumerate(text)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown], key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        ends_known = [True] * (len(text) + 1)
        for pos, (length, score, is_known) in matches:
            end = pos + 1
            start = end - length
            path_score = best_scores[start] + score
            if path_score > best_scores[end]:
                increment = (
                    1
                    if is_known
                    else (
                        len(text[pos].encode())
                        if self._byte_fallback
                        else ends_known[start]
                    )
                )
                best_scores[end], counts[end], ends_known[end] = (
                    path_score,
                    counts[start] + increment,
                    is_known,
                )
        return counts[-1]


class TextTokenCounter:
    """Counts the tokens in raw text.

    If no vocabulary piece spans two words, every segmentation splits at word boundaries, so words are counted
    independently.
    """

    def __init__(self, model: bytes):
        self._model = model

    def count(self, text: str) -> int:
        normalized = self._processor.normalize(text)
        word_counts = Counter(
            _WORD_PATTERN.findall(normalized) if self._splits_at_words else [normalized]
        )
        return sum(
            map(mul, self._cache.look_up(list(word_counts)), word_counts.values())
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self._processor
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        )
        return {model.id_to_piece(i): model.get_score(i) for i in normal_ids}

    @cached_property
    def _splits_at_words(self) -> bool:
        return all(map(_WORD_PATTERN.fullmatch, self._scores))

    @cached_property
    def _cache(self) -> WordCache:
        viterbi = ViterbiCounter(
            self._scores, any(map(self._processor.is_byte, range(len(self._processor))))
        )
        return WordCache(
            lambda words: list(map(viterbi.count, words)), capacity=1_000_000
        )
