"""Predefined `(spark, data_dir) -> DataFrame` queries that apply each operator to a full table.

Input tables: `documents` (doc_id, text, lang, source), `pages` (page_id, url, html), `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from birthlake.llm import pii, warc
from birthlake.llm.language import LanguageIdentifier
from birthlake.llm.mixing import round_robin_weights, mix_sources
from birthlake.llm.near_duplicates import cluster_near_duplicates
from birthlake.llm.neighbours import GraphIndex
from birthlake.llm.packing import pack_documents
from birthlake.llm.shingles import SimilarityConfig
from birthlake.llm.token_counts import with_token_counts
from birthlake.llm.tokens import resolve_tokenizer_path
from birthlake.llm.top_k import exact_top_k, quantize_to_sparse
from birthlake.llm.url_filters import ALLOW, BLOCK, SPAM_PATTERNS, apply_url_rules
from birthlake.sources.tables import literal_table, read_table
from birthlake.storage import new_working_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1, 2, 3)
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep per cluster."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its matching site `rule`. If none matches, block spam hosts and allow the rest.

    `pattern` is the site rule or spam pattern that determined the verdict.
    """
    rule_rows = [(*rule, 1) for rule in SITE_RULES.items()] + [
        (pattern, BLOCK, 0) for pattern in SPAM_PATTERNS
    ]
    rules_df = literal_table(
        spark,
        rule_rows,
        StructType.fromDDL("pattern string, verdict string, priority int"),
    )
    verdicts_df = apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)
    site_rule = F.when(F.col("rule").isin(*SITE_RULES), F.col("rule")).alias("rule")
    return verdicts_df.select(
        "page_id", "host", "path", site_rule, "verdict", F.col("rule").alias("pattern")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mixture, repeating each at most three times."""
    mixture = mix_sources(
        read_table(spark, data_dir, "documents"),
        round_robin_weights(*SOURCE_WEIGHTS),
        keep=("doc_id",),
    )
    return mixture.usage().select(
        "document.doc_id", "size", "source_size", "target", "taken"
    )


def top_k_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors by inner product after quantizing in steps of 1/256."""
    terms = quantize_to_sparse(F.col("embedding"), 256).alias("terms")
    corpus_df = read_table(spark, data_dir, "embeddings").select("vec_id", terms)
    return exact_top_k(corpus_df, corpus_df.filter("vec_id % 50 = 0"), k=5)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return 20 approximate nearest neighbours (excluding itself) from a full graph index."""
    corpus_df = read_table(spark, data_dir, "embeddings")
    return GraphIndex.build(corpus_df).search(corpus_df.filter("vec_id % 20 = 0"), k=20)


def document_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of email, IP, card and phone spans, plus all `spans` of any kind."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    spans_df = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans(F.col("text")).alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(serialize_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    counts_df = with_token_counts(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKEN_COUNT_MODEL),
    )
    return counts_df.select("doc_id", "n_tokens")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalize them, and return each record's metadata, read via the index."""
    work_dir = new_working_path(spark, "web-archives")
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{work_dir}/whole"
    )
    if (
        error_row := warc.normalize(archives, f"{work_dir}/indexed")
        .filter("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{error_row.source} cannot be read back: {error_row.error}")

    fields = F.col("fields")
    payload = F.col("payload")
    is_response = fields["warc-type"] == "response"
    payload_size = F.when(is_response, F.length(payload)).otherwise(
        F.col("http_fields")["content-length"].cast("long")
    )
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, f"{work_dir}/indexed")).select(
        warc.extract_page_id(fields["warc-record-id"]).alias("page_id"),
        payload_size.alias("payload_bytes"),
        F.when(is_response, warc.payload_digest(payload))
        .otherwise(header_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        warc.extract_page_id(fields["warc-refers-to"]).alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are `held_out` of training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs_df = read_table(spark, data_dir, "documents")
    model = LanguageIdentifier.fit(docs_df.filter(~held_out))
    predictions_df = docs_df.select(
        "doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("best")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )
