"""Mix sources to target weights using only DataFrame functions. Tokens are words split on ASCII whitespace.

1. Each source's documents are concatenated in hash order and split into blocks of a fixed number of words.
2. The number of blocks per source is sampled for every output shard. The counts are multinomial, conditioned on
   each source's total: independent draws would miss a small source's target and could exceed the epoch limit.
3. A source's slots, in shard order, are mapped to blocks by a pseudorandom permutation seeded per source and
   epoch, so no block is repeated before all have been used.
4. Slots are joined to blocks on the block index.

Planning shuffles only ids and sizes. Skewed sources are spread across hash buckets and block numbers, and the only
single-task step processes one row per source.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from birthlake.operators.lookup import Lookup
from birthlake.storage import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's prefix sum is computed in 2 ** _LANE_BITS hash buckets (lanes). The count does not affect results.
_LANE_BITS = 12
_DRAWS_PER_TASK = 1 << 16
_PERMUTATION_ROUNDS = 32


@dataclass(frozen=True)
class MixingConfig:
    """Mixing settings. The output has `share` times the total word count, capped at `max_epochs` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan: the materialized input rows, one row per source, and the assignment of word ranges to slots.

    Each row of `pieces` maps `length` words of document `row_id`, beginning at `start`, to `offset` in a `slot`
    of `shard`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row as a `document` struct with `size`, `source_size`, `target` and the words `taken`."""
        sampled_counts = self.pieces.groupBy("row_id").agg(
            F.sum("length").alias("taken")
        )
        rows = self.documents.join(sampled_counts, "row_id", "left")
        rows = Lookup.growing(self.sources, "source").attach(
            rows, "source", source_size="source_size", target="target"
        )
        return rows.select(
            "document",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self, text: str = "text") -> DataFrame:
        """Return the blocks as `(shard, slot, source, words)`. Only the last block of a source's epoch can be partial."""
        pieces_by_doc = self.pieces.groupBy("row_id").agg(
            F.collect_list(F.struct("*")).alias("cuts")
        )
        words = F.regexp_extract_all(
            F.col("document")[text], F.lit(_WORD_PATTERN), 0
        ).alias("words")
        doc_pieces = self.documents.join(pieces_by_doc, "row_id").select(
            "source", "cuts", words
        )
        doc_pieces = doc_pieces.select("source", "words", F.inline("cuts"))
        piece = F.struct(
            "offset",
            F.slice("words", F.col("start") + 1, F.col("length")).alias("words"),
        )
        ordered_words = F.flatten(F.sort_array(F.collect_list(piece))["words"])
        return doc_pieces.groupBy("shard", "slot", "source").agg(
            ordered_words.alias("words")
        )

    def whole_documents(self) -> DataFrame:
        """Return the mixture as unsplit documents, with one row for each time a document's first word is sampled.

        Every word is equally likely to be sampled, so there is no length bias and targets are met in expectation.
        """
        sample_counts = self.pieces.filter("start = 0").groupBy("row_id").count()
        sampled_docs = self.documents.join(sample_counts, "row_id")
        return sampled_docs.select(
            "document", F.explode(F.sequence(F.lit(1), "count"))
        ).select("document.*")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    config: MixingConfig = MixingConfig(),
    keep: tuple[str, ...] = ("*",),
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> MixturePlan:
    """Plan a mixture in which each source contributes exactly its target, rounded to whole words.

    `weight` is an expression over a source's `source` and `source_size`, such as `pow("source_size", 0.3)`. Targets
    are proportional to the weights up to the epoch limit, and the excess is redistributed by weight. A source whose
    weight is null or not positive contributes nothing. `keep` lists the columns to retain in the materialized rows.

    A null source is treated as a separate source. Text that is null or has no words has size 0 and is never sampled.
    Every row is a document, even if its id is null or duplicated; with unique ids the result depends only on the data
    and seed. Empty input produces an empty mixture.
    """
    sort_key = F.when(
        F.col(id_column).isNull(), F.xxhash64(F.monotonically_increasing_id())
    )
    documents = materialize(
        docs.select(
            F.struct(*keep).alias("document"),
            F.monotonically_increasing_id().alias("row_id"),
            sort_key.otherwise(F.xxhash64(id_column, F.lit(config.seed))).alias("lot"),
            F.col(source).alias("source"),
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(_compute_source_targets(documents, weight, config))
    source_lookup = Lookup.measured(sources, "source")
    pieces = _split_into_blocks(
        source_lookup.attach(documents.drop("document"), "source", stream="stream"),
        config.block_words,
    )
    sampled = pieces.join(
        _assign_shard_slots(source_lookup, config), ["stream", "block"]
    ).filter("offset < words")
    length = F.least("length", F.col("words") - F.col("offset")).alias("length")
    return MixturePlan(
        documents,
        sources,
        sampled.select("shard", "slot", "offset", "row_id", "start", length),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign weights to sources round-robin, ordering the sources by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit(list(weights)), source_index % len(weights))


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 to `count` - 1 without materializing the permutation.

    This is the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), a bijection for any count.
    """

    def swap_or_not(position: Column, round_key: Column) -> Column:
        partner = F.pmod(
            F.shiftrightunsigned(F.xxhash64(round_key), 1) - position, count
        )
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    first_key = F.shiftrightunsigned(F.xxhash64(key), 2)
    return F.aggregate(
        F.sequence(first_key, first_key + _PERMUTATION_ROUNDS - 1),
        index.cast("long"),
        swap_or_not,
    )


def _exclusive_prefix_sum(column: str, window: WindowSpec) -> Column:
    """Sum `column` over the preceding rows of the window, excluding the current row."""
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _div(numerator: Column | str, denominator: Column | int) -> Column:
    return F.call_function("div", numerator, F.lit(denominator))


def _compute_source_targets(
    documents: DataFrame, weight: Column, config: MixingConfig
) -> DataFrame:
    """Compute each source's `target`, its numeric id `stream`, and its range within the `all_draws` sampled blocks."""
    sources = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    sources = sources.withColumn(
        "limit",
        (F.col("weight") > 0).cast("long") * F.col("source_size") * config.max_epochs,
    )

    # Water-filling: sources saturate in this order as the level (words per unit of weight) rises. Assuming that exactly
    # the preceding sources are saturated never overestimates the level and is exact for one source, so take the max.
    all_sources = Window.partitionBy()
    by_name = Window.orderBy("source")
    by_saturation = Window.orderBy(F.try_divide("limit", "weight"), "source")
    remaining_words = F.sum("source_size").over(
        all_sources
    ) * config.share - _exclusive_prefix_sum("limit", by_saturation)
    remaining_weight = F.sum("weight").over(all_sources) - _exclusive_prefix_sum(
        "weight", by_saturation
    )
    sources = sources.withColumn(
        "level", F.coalesce(F.try_divide(remaining_words, remaining_weight), F.lit(0.0))
    )
    sources = sources.withColumn(
        "target", F.least("limit", F.max("level").over(all_sources) * F.col("weight"))
    )

    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("long")
    num_blocks = _div(size + config.block_words - 1, config.block_words)
    num_draws = _div(quota, size) * num_blocks + _div(
        quota % size + config.block_words - 1, config.block_words
    )
    return sources.withColumns(
        {"quota": quota, "blocks": num_blocks, "draws": num_draws}
    ).withColumns(
        {
            "stream": F.row_number().over(by_name),
            "earlier_draws": _exclusive_prefix_sum("draws", by_name),
            "all_draws": F.sum("draws").over(all_sources),
        }
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, returning one row per document and `block` of its `stream`."""
    bucketed = documents.filter("size > 0").withColumn(
        "lane", F.shiftright("lot", 64 - _LANE_BITS)
    )
    buckets = bucketed.groupBy("stream", "lane").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn(
        "first",
        _exclusive_prefix_sum("size", Window.partitionBy("stream").orderBy("lane")),
    )
    local_offset = _exclusive_prefix_sum(
        "size", Window.partitionBy("stream", "lane").orderBy("lot", "size", "row_id")
    )
    with_offsets = bucketed.join(buckets.drop("size"), ["stream", "lane"]).withColumn(
        "first", F.col("first") + local_offset
    )

    doc_start = F.col("first")
    doc_end = F.col("first") + F.col("size")
    doc_blocks = with_offsets.withColumn(
        "block",
        F.explode(
            F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
        ),
    )
    block_start = F.col("block") * block_words
    start = F.greatest(doc_start, block_start)
    columns = {
        "start": start - doc_start,
        "offset": start - block_start,
        "length": F.least(doc_end, block_start + block_words) - start,
    }
    return doc_blocks.withColumns(columns).select("stream", "block", "row_id", *columns)


def _assign_shard_slots(sources: Lookup, config: MixingConfig) -> DataFrame:
    """Assign a `(stream, block)` to every `(shard, slot)`, along with the number of `words` to take from it."""
    seed = F.lit(config.seed)
    last_draw = F.col("draws") - 1
    batch_starts = F.explode(F.sequence(F.lit(0), last_draw, F.lit(_DRAWS_PER_TASK)))
    batches = (
        sources.table.filter("draws > 0")
        .withColumn("start", batch_starts)
        .repartition("stream", "start")
    )
    draw_indices = F.sequence(
        "start", F.least(last_draw, F.col("start") + _DRAWS_PER_TASK - 1)
    )
    draws = batches.withColumn("ticket", F.explode(draw_indices))

    # Sample each shard's per-source counts by permuting all draws and splitting them into shards.
    slot = permute_index(
        F.col("earlier_draws") + F.col("ticket"), F.col("all_draws"), seed
    )
    shard_slots = draws.select("source", slot.alias("slot")).withColumn(
        "shard", _div("slot", config.shard_blocks)
    )
    counts = shard_slots.groupBy("shard", "source").agg(F.count("*").alias("count"))
    counts = counts.withColumn(
        "earlier",
        _exclusive_prefix_sum("count", Window.partitionBy("source").orderBy("shard")),
    )
    ranked = shard_slots.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("shard", "source").orderBy("slot")) - 1,
    )
    ranked = Lookup.growing(counts, "shard", "source").attach(
        ranked, "shard", "source", earlier="earlier"
    )
    enriched = sources.attach(
        ranked,
        "source",
        stream="stream",
        size="source_size",
        quota="quota",
        blocks="blocks",
    )

    draw_index = F.col("earlier") + F.col("nth")
    size = F.col("size")
    epoch = _div(draw_index, F.col("blocks"))
    position = draw_index % F.col("blocks")
    full_blocks = _div(size, config.block_words)
    # A source's partial block comes last in each epoch, so a draw's word offset is known without a running total.
    block = F.when(
        position < full_blocks,
        permute_index(position, full_blocks, F.xxhash64(seed, "stream", epoch)),
    ).otherwise(position)
    remaining_words = (
        F.least(size, F.col("quota") - epoch * size) - position * config.block_words
    )
    num_words = F.least(F.lit(config.block_words), remaining_words)
    return enriched.select(
        "shard", "slot", "stream", block.alias("block"), num_words.alias("words")
    )
