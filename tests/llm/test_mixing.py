"""Test source mixing: targets against iterative reallocation, and block contents against the input documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from birthlake.llm import queries
from birthlake.llm.mixing import (
    MixingConfig,
    round_robin_weights,
    mix_sources,
    permute_index,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    uses_python_workers,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan


def reference_mixing_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}, {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        allocations = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source, allocation in allocations.items()
            if allocation > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def assert_meets_targets(usage: list, rows: list[tuple]) -> None:
    """Check `usage` against the targets for `(doc_id, text, source)` rows. Rows sharing an ID must be identical."""
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source_by_doc_id[row.doc_id]] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.51
        for source, target in targets.items()
    )


def make_unique_word_documents(spark, sizes: dict[str, int], per_document: int):
    """Create documents in which every word is unique and prefixed with its source."""
    rows = [
        (source, start)
        for source, size in sizes.items()
        for start in range(0, size, per_document)
    ]
    texts = [
        " ".join(f"{source}:{start + offset}" for offset in range(per_document))
        for source, start in rows
    ]
    return table(
        spark,
        [
            (doc_id, text, None, row[0])
            for doc_id, (text, row) in enumerate(zip(texts, rows))
        ],
    )


def test_mix_meets_source_targets_and_is_deterministic(
    spark, typical, configure, tmp_path
):
    result_df = queries.source_mix(spark, typical.path)
    usage = result_df.collect()
    assert_meets_targets(
        usage,
        [
            (row["doc_id"], row["text"], row["source"])
            for row in typical.rows("documents")
        ],
    )
    assert not uses_python_workers(get_physical_plan(result_df))

    repartitioned_df = spark.read.parquet(
        f"{typical.path}/documents.parquet"
    ).repartition(5)
    repartitioned_df.write.parquet(f"{tmp_path}/documents.parquet")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(queries.source_mix(spark, str(tmp_path)).collect(), usage)


def test_epoch_caps_cascade_across_tiny_null_and_empty_sources(spark, tmp_path):
    rows = [(doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, make_random_text(i, 700), "hot") for i in range(30)] + [
        (99, make_random_text(0, 40_000), "hot")
    ]
    rows += [
        (200, make_random_text(1, 4000), None),
        (201, None, "é"),
        (202, "one", "Z"),
        (None, "two words", ""),
    ]
    rows += [(203, make_random_text(2, 3000), "\U0001f642")] * 2 + [
        (204, make_random_text(3, 9000), "\uffee")
    ]
    docs_df = table(
        spark, [(doc_id, text, None, source) for doc_id, text, source in rows]
    )
    with_conflicting_columns(docs_df).write.parquet(f"{tmp_path}/documents.parquet")
    assert_meets_targets(queries.source_mix(spark, str(tmp_path)).collect(), rows)


def test_blocks_preserve_words_and_shard_counts_are_multinomial(spark):
    docs_df = make_unique_word_documents(
        spark, {"a": 35_000, "b": 7007}, per_document=7
    )
    mixture = mix_sources(
        docs_df,
        round_robin_weights(3, 2),
        MixingConfig(block_words=10, shard_blocks=100),
    )
    blocks = mixture.blocks().orderBy("slot").collect()
    assert [(block.slot, block.shard) for block in blocks] == [
        (slot, slot // 100) for slot in range(len(blocks))
    ]
    assert sum(len(block.words) != 10 for block in blocks) <= 4

    words_by_source = defaultdict(list)
    for block in blocks:
        words_by_source[block.source] += block.words
    assert (
        len(set(words_by_source["a"]))
        == len(words_by_source["a"])
        == round(42_007 * 0.6)
    )
    epochs = [words_by_source["b"][start : start + 7007] for start in (0, 7007, 14_014)]
    assert (
        set(epochs[0]) == set(epochs[1]) == {f"b:{i}" for i in range(7007)}
        and epochs[0] != epochs[1]
    )
    assert len(set(epochs[2])) == round(42_007 * 0.4) - 14_014

    shard_counts = np.bincount(
        [block.shard for block in blocks if block.source == "b"]
    )[:42]
    assert shard_counts.std() == pytest.approx(np.sqrt(100 * 0.4 * 0.6), rel=0.35)


def test_whole_documents_preserve_schema_and_respect_weights(spark):
    docs_df = with_conflicting_columns(
        make_unique_word_documents(
            spark, {"a": 30_000, "b": 3000, "c": 3000}, per_document=30
        )
    )
    weight = F.when(F.col("source") != "c", 1)
    mixed_df = mix_sources(
        docs_df, weight, MixingConfig(share=0.5, max_epochs=2, block_words=64)
    ).whole_documents()
    assert mixed_df.dtypes == docs_df.dtypes and mixed_df.subtract(docs_df).isEmpty()
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "a": pytest.approx(400, abs=20),
        "b": 200,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mixture = mix_sources(table(spark, rows), round_robin_weights(1, 2, 3))
    assert mixture.whole_documents().count() == 0
    assert mixture.usage().drop("document").collect() == [(0, 0, 0.0, 0)] * len(rows)


def test_permute_index_is_bijective_for_any_size(spark):
    indices_df = spark.createDataFrame(
        [(n, i) for n in (1, 2, 3, 64, 1001) for i in range(n)], "n long, i long"
    )
    permuted = indices_df.withColumn(
        "image", permute_index(F.col("i"), F.col("n"), F.lit(7))
    ).collect()
    assert sorted((row.n, row.image) for row in permuted) == sorted(
        (row.n, row.i) for row in permuted
    )
    assert (
        abs(
            np.corrcoef(
                [[row.i, row.image] for row in permuted if row.n == 1001], rowvar=False
            )[0, 1]
        )
        < 0.1
    )
