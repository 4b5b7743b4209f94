"""Test each stage of the corpus pipeline. The injected PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from birthlake.storage import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, typical):
    source_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in typical.rows("documents")
    ]
    text, other_text = (
        row[1] for row in sorted(source_rows, key=lambda row: -len(row[1]))[:40:20]
    )
    injected_docs = {
        5000: text,
        5001: text + " more",
        5002: "12 34 !!",
        5003: other_text[:900] + " to someone@mail.example now",
    }
    docs_df = with_conflicting_columns(
        table(
            spark,
            source_rows + [(*row, "en", "planted") for row in injected_docs.items()],
        )
    )
    input_dtypes, results = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, typical.path))
        results[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }

    assert set(injected_docs) - set(id_counts["language_id"]) == {5002} and len(
        id_counts["language_id"]
    ) > 0.98 * len(source_rows)
    assert (
        set(injected_docs) & set(id_counts["near_dedup"]) == {5003}
        and id_counts["pii"] == id_counts["near_dedup"]
    )
    [redacted_row] = [row for row in results["pii"] if row.doc_id == 5003]
    assert redacted_row.text.endswith(
        " to <EMAIL> now"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert {
        row for row in results["near_dedup"] if not set(row.text) & set("@0123456789")
    } <= set(results["pii"])
    assert (
        set(results["mixing"]) < set(results["pii"])
        and id_counts["mixing"][5003] == max(id_counts["mixing"].values()) == 3
    )
    assert (
        Counter(piece.doc_id for piece in results["packing"] if piece.start == 0)
        == id_counts["mixing"]
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pipeline_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    rows = [
        (i or None, text, "en" if i % 2 else None, None) for i, text in enumerate(texts)
    ]
    table(spark, rows * 2).write.parquet(f"{tmp_path}/documents.parquet")
    packed_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == ({3, 5, 8, 9, 10, 11} if texts else set())
