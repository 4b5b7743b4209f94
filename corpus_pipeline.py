"""Convert raw documents into packed training sequences in five stages, materializing each before the next begins.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Every stage takes `(spark, docs, sf_dir)`, and all but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from birthlake.llm.language import LanguageIdentifier
from birthlake.llm.mixing import round_robin_weights, mix_sources
from birthlake.llm.near_duplicates import drop_near_duplicates
from birthlake.llm.packing import pack_documents
from birthlake.llm.pii import redact
from birthlake.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SOURCE_WEIGHTS
from birthlake.llm.tokens import resolve_tokenizer_path
from birthlake.session import build_session
from birthlake.sources.tables import read_table
from birthlake.storage import Intermediates


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents, then drop documents with no letters or no majority language."""
    return docs.filter(LanguageIdentifier.fit(docs).accepts(F.col("text")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII with placeholders such as `<EMAIL>`. Keep all rows and recompute `n_chars` where the text changes."""
    redacted_df = docs.select(
        F.struct("*").alias("row"), redact(F.col("text")).alias("masked")
    )
    row, redacted_text = F.col("row"), F.col("masked")
    redacted_row = row.withField("text", redacted_text).withField(
        "n_chars", F.length(redacted_text).cast(docs.schema["n_chars"].dataType)
    )
    return redacted_df.select(
        F.inline(
            F.array(F.when(redacted_text != row["text"], redacted_row).otherwise(row))
        )
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Each may appear up to three times with its original ID."""
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS)).whole_documents()


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return its segments packed into 2048-token sequences."""
    segments_df = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", mask_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each result as Parquet on shared storage until the next is complete."""
    docs = read_table(spark, sf_dir, "documents")
    intermediates = Intermediates(spark)
    for _, stage in STAGES:
        docs = intermediates.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
