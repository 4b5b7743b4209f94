"""Helpers for building small test DataFrames. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 !?",
    "same short text",
    "same short text",
    "SAME\tshort  TEXT\n",
    "no\u00a0break\u2003space \x85next \x1fline",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ 漢字かな 🙂 \ufeff ▁under▁▁score",
    "nul\x00byte one\x01two \x01 it's <|endoftext|> x<|endoftext|>. <s> </s>",
    "a" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row node kept rows digest parent masked best score rank id shard block tile size lot document count row_id start
    length offset host path rule verdict token address pattern payload original n_tokens entries vector label
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate random words, about 10% of which end with a full stop."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text, lang, source)` tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return spark.createDataFrame(rows_with_length, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def uses_python_workers(plan: str) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow|PythonUDTF", plan))
