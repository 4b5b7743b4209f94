"""Test language identification: held-out accuracy, gradients and edge cases. The toy languages are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from birthlake.llm import gru, queries
from birthlake.llm.language import LanguageIdentifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    table,
    with_conflicting_columns,
)

ALPHABETS = {"latin": "abcdefgh", "greek": "αβγδεζηθ"}


def examples(spark):
    rows = [
        (seed, make_random_text(seed, 60, alphabet), lang, None)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    return with_conflicting_columns(
        table(spark, [*rows, *rows[:3], (None, None, "x", None), (1, "1 2", "y", None)])
    )


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    return LanguageIdentifier.fit(examples(spark), steps=60)


def evaluate_on_texts(spark, column_fn, texts: list) -> list:
    rows = documents(spark, texts).select("doc_id", column_fn(F.col("text"))).collect()
    return [value for _, value in sorted(rows)]


def test_predicts_held_out_languages_despite_wrong_labels(spark, typical, tmp_path):
    docs_df = spark.read.parquet(f"{typical.path}/documents.parquet")
    corrupted_label = F.when(
        F.expr("crc32(string(doc_id)) % 5 = 0"), "unseen"
    ).otherwise(F.col("lang"))
    docs_df.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.96
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    assert identifier.languages == ("greek", "latin")
    predictions = evaluate_on_texts(spark, identifier.predict, EDGE_CASE_TEXTS)
    assert [row == ("und", 0.0) for row in predictions] == [
        not any(map(str.isalpha, text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert evaluate_on_texts(spark, identifier.predict, []) == []


def test_scores_full_text_and_labels_every_byte(spark, identifier):
    latin_text = make_random_text(100, 20_000, ALPHABETS["latin"])
    greek_text = make_random_text(101, 40_000, ALPHABETS["greek"])
    num_bytes = len((latin_text + greek_text).encode())
    [(lang, score)] = evaluate_on_texts(
        spark, identifier.predict, [latin_text + greek_text]
    )
    assert (lang, score) == (
        "greek",
        pytest.approx(1 - len(latin_text) / num_bytes, abs=0.02),
    )
    null_text_spans, spans = evaluate_on_texts(
        spark, identifier.spans, [None, latin_text + greek_text]
    )
    assert null_text_spans == [] and [0, *(span.end for span in spans)] == [
        *(span.start for span in spans),
        num_bytes,
    ]
    is_latin = np.repeat(
        [span.lang == "latin" for span in spans],
        [span.end - span.start for span in spans],
    )
    assert np.mean(is_latin == (np.arange(num_bytes) < len(latin_text))) > 0.999
    accepted = evaluate_on_texts(
        spark,
        lambda text: identifier.accepts(text, 0.9),
        [latin_text, latin_text + greek_text, None],
    )
    assert accepted == [True, False, False]


def test_model_is_independent_of_row_order(spark, identifier):
    retrained = LanguageIdentifier.fit(
        examples(spark).orderBy(F.desc("text")).repartition(5), steps=60
    )
    assert all(map(np.array_equal, retrained.network, identifier.network))


def test_untrained_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    untrained = LanguageIdentifier.fit(table(spark, [(1, "text", None, None)]))
    assert evaluate_on_texts(spark, untrained.predict, ["text"]) == [("und", 0.0)]
    assert evaluate_on_texts(spark, untrained.accepts, ["text", "1"]) == [True, False]


def test_network_learns_from_byte_order_alone():
    texts = [
        (pattern * 20)[shift : shift + 24]
        for pattern in (b"abc", b"acb")
        for shift in range(3)
    ]
    windows = np.array([list(text) for text in texts], np.uint8).T
    labels = np.repeat([0, 1], 3)
    network = gru.train(windows, labels, units=8, steps=200, seed=0)
    assert (network.probabilities(windows).argmax(axis=1) == labels).all()


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *[param.astype(float) * 3 for param in gru.Network.random(3, 2, rng)]
    )
    windows = rng.integers(97, 100, (7, 4)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0])
    windows[4:, 0] = gru.PADDING

    def compute_loss(model: gru.Network) -> float:
        return -np.log(
            model.probabilities(windows)[:, labels, range(4)][windows != gru.PADDING]
        ).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * perturbation})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )
