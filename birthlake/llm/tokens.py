"""Task-local encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from birthlake.llm.arrays import Words, lengths_to_offsets, concat_ranges
from birthlake.llm.workers import WordCache

TOKEN_TYPE = np.dtype("<u4")

# Delimits words that are encoded in one call. The rare texts that contain it fall back to a slower path.
_SEPARATOR = "\x01"

_SENTENCE_END_PATTERN = re.compile(r"""[.!?…。！？]["')\]»”]*(</w>)?\s*\Z|\n\Z""")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to $TOKENIZER_DIR. Only the driver reads the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class Tokens:
    """Concatenated token ids of consecutive documents, with document and sentence end offsets."""

    ids: np.ndarray
    document_ends: np.ndarray
    sentence_ends: np.ndarray

    @classmethod
    def concatenate(cls, parts: list["Tokens"]) -> "Tokens":
        starts = lengths_to_offsets([len(part.ids) for part in parts])
        return cls(
            np.concatenate([part.ids for part in parts]),
            np.concatenate(
                [part.document_ends + start for part, start in zip(parts, starts)]
            ),
            np.concatenate(
                [part.sentence_ends + start for part, start in zip(parts, starts)]
            ),
        )


class Encoder:
    """Encodes texts without adding the tokenizer's special tokens, and appends `end_id` to each.

    If the tokenizer splits on whitespace and discards it, each distinct word is encoded once and cached, which
    produces the same ids several times faster.
    """

    def __init__(self, path: Path | str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> Tokens:
        ids, doc_ends, boundaries = (
            self._by_word(texts) if self._ignores_white_space else self._by_text(texts)
        )
        sentence_ends = boundaries[self._ends_sentence[ids[boundaries - 1]]]
        return Tokens(
            np.insert(ids, doc_ends, self._end_id),
            doc_ends + np.arange(1, len(doc_ends) + 1),
            sentence_ends + np.searchsorted(doc_ends, sentence_ends),
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode using the word cache and return token ids, text end offsets and candidate sentence boundaries."""
        words = Words.of(_separate_punctuation(texts, self._separate_marks))
        word_tokens, offsets = _concat_token_ids(
            self._cache.look_up(words.distinct.to_numpy(zero_copy_only=False).tolist())
        )
        lengths = np.diff(offsets)[words.codes]
        word_ends = lengths_to_offsets(lengths)
        ids = word_tokens[concat_ranges(offsets[words.codes], lengths)]
        return ids, word_ends[np.cumsum(words.counts)], word_ends[1:][lengths > 0]

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, offsets = _concat_token_ids(self._spell(texts.to_pylist()))
        return ids, offsets[1:], np.arange(1, len(ids) + 1)

    def _spell(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def _spell_words(self, words: list[str]) -> list[bytes]:
        """Encode like `_spell`, but join words to avoid per-text overhead (a third of the time for single words)."""
        (separator,), encoded_words = self._spell([_SEPARATOR]), []
        for start in range(0, len(words), 256):
            batch = words[start : start + 256]
            parts = (
                self._spell([f" {_SEPARATOR} ".join(batch)])[0].split(separator)
                if len(separator) == 4
                else []
            )
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % 4 for part in parts
            )
            encoded_words += parts if is_valid_split else self._spell(batch)
        return encoded_words

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task is allocated one core, so stop the library from starting a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._spell_words)

    @cached_property
    def _ignores_white_space(self) -> bool:
        sample = " One  word,\tor 2 3\r\n\nof the\x0bword 's\x0c. . "
        return self._split(sample) == [
            part for word in sample.split() for part in self._split(word)
        ]

    @cached_property
    def _separate_marks(self) -> np.ndarray:
        """Byte lookup table flagging punctuation that the tokenizer already splits from a preceding letter."""
        reserved = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = [
            char
            for char in string.punctuation
            if self._split(f"a{char}s") == self._split(f"a {char}s")
        ]
        return np.isin(
            np.arange(256), [ord(char) for char in punctuation if char not in reserved]
        )

    def _split(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    @cached_property
    def _ends_sentence(self) -> np.ndarray:
        ids = [
            [token_id]
            for token_id in range(max(self._tokenizer.get_vocab().values()) + 1)
        ]
        return np.array(
            [
                bool(_SENTENCE_END_PATTERN.search(token))
                for token in self._tokenizer.decode_batch(ids)
            ]
        )


def _separate_punctuation(texts: pa.Array, punctuation_mask: np.ndarray) -> pa.Array:
    """Insert a space between a lowercase letter and punctuation, so a word is cached once whatever follows it."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    indices = np.flatnonzero(punctuation_mask.take(data[1:]))
    indices = indices[(data[indices] >= ord("a")) & (data[indices] <= ord("z"))] + 1
    buffers = pa.py_buffer(offsets + np.searchsorted(indices, offsets)), pa.py_buffer(
        np.insert(data, indices, ord(" "))
    )
    return pa.LargeStringArray.from_buffers(len(texts), *buffers)


def _concat_token_ids(encodings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = (
        np.fromiter(map(len, encodings), np.int64, len(encodings))
        // TOKEN_TYPE.itemsize
    )
    return np.frombuffer(b"".join(encodings), np.uint32).astype(
        TOKEN_TYPE, copy=False
    ), lengths_to_offsets(lengths)
