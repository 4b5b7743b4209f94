"""Test token counts against the unigram segmenters from SentencePiece and `tokenizers`."""

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from birthlake.llm import queries
from birthlake.llm.token_counts import (
    TextTokenCounter,
    ViterbiCounter,
    with_token_counts,
)
from birthlake.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

MODEL_PATH = resolve_tokenizer_path(queries.TOKEN_COUNT_MODEL)

# Protobuf uses the last value of a field, so appending these bytes sets `trainer_spec.model_type` to UNIGRAM.
UNIGRAM_PROCESSOR = SentencePieceProcessor(
    model_proto=MODEL_PATH.read_bytes() + b"\x12\x02\x18\x01"
)
COUNTER = TextTokenCounter(MODEL_PATH.read_bytes())
BYTE_PIECES = [f"<0x{byte:02X}>" for byte in range(256)]


def build_reference_segmenter(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    """Build a `tokenizers` unigram segmenter, which uses double precision and so stays exact on long texts."""
    return Unigram(
        [("<unk>", 0.0), *scores.items(), *[(piece, 0.0) for piece in BYTE_PIECES]],
        0,
        byte_fallback,
    )


def test_document_counts_match_full_text_segmentation(spark, typical, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 30_000),
        *(row["text"] for row in typical.rows("documents")),
    ]
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.document_token_counts(spark, str(tmp_path))
    segmenter = build_reference_segmenter(COUNTER._scores, True)
    expected = [
        len(segmenter.tokenize(UNIGRAM_PROCESSOR.normalize(text or "")))
        for text in texts
    ]
    assert sorted(result_df.collect()) == list(enumerate(expected))
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark):
    assert with_token_counts(documents(spark, []), MODEL_PATH).collect() == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("theandé.,1<>s\n漢🙂\x00", min_size=1, max_size=12), max_size=8)
)
def test_short_text_counts_match_sentencepiece(words):
    assert COUNTER.count(" ".join(words)) == len(
        UNIGRAM_PROCESSOR.encode(" ".join(words))
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("abéx", max_size=20),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_segmenter(
    scores, text, byte_fallback
):
    assert ViterbiCounter(scores, byte_fallback).count(text) == len(
        build_reference_segmenter(scores, byte_fallback).tokenize(text)
    )
