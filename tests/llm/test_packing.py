"""Test sequence packing against the reference tokenizer and a brute-force search for optimal cuts."""

import zlib
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from birthlake.llm import queries
from birthlake.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from birthlake.llm.tokens import Encoder, resolve_tokenizer_path
from birthlake.llm.workers import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

BPE_TOKENIZER_PATH = resolve_tokenizer_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(str(BPE_TOKENIZER_PATH))
ENCODER = Encoder(BPE_TOKENIZER_PATH, 1)


def encode_text(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def unpack_token_ids(token_ids: bytes) -> list[int]:
    return np.frombuffer(token_ids, "<u4").tolist()


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sort_pieces(pieces):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def sort_pieces(pieces: list) -> list:
    return sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))


def test_packs_entire_corpus_with_low_padding(spark, typical):
    result_df = queries.packed_pieces(spark, typical.path)
    pieces = result_df.collect()
    expected = {
        row["doc_id"]: encode_text(row["text"]) for row in typical.rows("documents")
    }
    packed_counts = dict.fromkeys(expected, 0)
    for piece in sort_pieces(pieces):
        token_ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], "<u4").tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.98 * 2048 * len(lengths)
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_preserves_order_of_edge_case_and_duplicate_rows_across_token_runs(spark, name):
    rows = [
        (doc_id, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 3000)])
    ]
    rows += [(None, "no id."), (5, "an id. again"), (5, "an id. again")]
    docs_df = with_conflicting_columns(
        table(spark, [(*row, None, None) for row in rows])
    )
    config = PackingConfig(sequence_tokens=50, forced_cut_step=20, run_tokens=500)
    pieces = sort_pieces(
        pack_documents(docs_df, resolve_tokenizer_path(name), 1, config).collect()
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    token_stream = [
        (piece.doc_id, token)
        for piece in pieces
        for token in unpack_token_ids(piece.token_ids)
    ]
    assert token_stream == [
        (doc_id, token)
        for doc_id, text in rows
        for token in encode_text(text, tokenizer)
    ]
    assert max(sequence_lengths(pieces)) <= 50
    assert len({piece.row_id for piece in pieces}) == len(rows)


def test_prefers_document_then_sentence_boundaries_and_pads_sequences(spark):
    docs_df = documents(
        spark, ["a b c d e", "a b c. d e f g h i. j k l m n o p"]
    ).coalesce(1)
    pieces_df = pack_documents(
        docs_df,
        BPE_TOKENIZER_PATH,
        1,
        PackingConfig(12, sentence_cut_penalty=2, forced_cut_step=12),
    )
    assert [
        (p.doc_id, p.length, p.offset) for p in sort_pieces(pieces_df.collect())
    ] == [(0, 6, 0), (1, 11, 0), (1, 8, 0)]
    padded = [
        unpack_token_ids(row.token_ids)
        for row in assemble_sequences(pieces_df, 12, padding_id=7)
        .orderBy("sequence_id")
        .collect()
    ]
    assert padded[0] == encode_text("a b c d e") + [7] * 6 and list(
        map(len, padded)
    ) == [12, 12, 8]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, []), BPE_TOKENIZER_PATH, 1).count() == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(candidates):
    gaps, penalties = map(np.array, zip(*candidates))
    penalty_by_cut = dict(zip(np.cumsum(gaps).tolist(), penalties))

    def compute_cost(cuts) -> float:
        padding = [10 - (end - start) for start, end in pairwise([0, *cuts])]
        return (
            sum(padding) + sum(map(penalty_by_cut.get, cuts))
            if min(padding) >= 0
            else np.inf
        )

    *inner_cuts, last_cut = penalty_by_cut
    optimal_cuts = find_optimal_cuts(np.cumsum(gaps), penalties, 10).tolist()
    assert optimal_cuts[-1] == last_cut
    assert compute_cost(optimal_cuts) == min(
        compute_cost([*cuts, last_cut])
        for size in range(len(penalty_by_cut))
        for cuts in combinations(inner_cuts, size)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \n\t.,'!<|>\x01\x1c\u0301\u0338\u00a0astAΣé1漢") | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert ENCODER.encode(pa.array(texts)).ids.tolist() == [
        token for text in texts for token in encode_text(text)
    ]


def test_word_cache_is_bounded_and_retains_earliest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        capacity=4,
    )
    assert (
        cache.look_up(list("abcdef")) == cache.look_up(list("abcdef")) == list("ABCDEF")
    )
    assert "".join(cache_misses) == "abcdefdef"
