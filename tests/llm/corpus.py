"""Test documents in synthetic languages, plus edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, when

from tests.building import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

_SYLLABLES = {
    "aa": "ka lo mi ta nu se wi".split(),
    "bb": "sch ber ung ge ei pf tz".split(),
    "cc": "да но ри ко му же сп".split(),
}

# Output and intermediate column names that may collide with input columns.
_CONFLICTING_COLUMN_NAMES = """
    bucket copies copy count doc draw fingerprint item key label place rank rate record root row
    score size start window word _salt
""".split()


def generate_text(seed: int, words: int = 60, lang: str = "aa") -> str:
    """Generate a deterministic sequence of lowercase words that differs by seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(words)
    )


def make_document_rows(count: int, words: int = 60) -> list[tuple]:
    """Build document rows with IDs starting at 100, half of them in language ``aa``."""
    languages = ["aa", "bb", "aa", "cc"]
    return [
        (100 + n, generate_text(n, words, languages[n % 4]), languages[n % 4])
        for n in range(count)
    ]


def make_edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Build rows covering nulls in every column, empty and long texts, and duplicate rows and IDs."""
    return [
        (1, None, "aa"),
        (2, "", "aa"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, "12 + 34 = ?!", None),
        (5, generate_text(-5, long_text_words), None),
        (6, generate_text(-6), "aa"),
        (6, generate_text(-6), "aa"),
        (6, generate_text(-7, lang="bb"), "bb"),
        (None, generate_text(-8), "aa"),
        (None, generate_text(-9), None),
        (None, None, None),
        (7, "ÉCOLE Straße İstanbul \x00 😀 " + generate_text(-10), None),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with collision-prone names and one with a dotted name, each set to its own name."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in [*_CONFLICTING_COLUMN_NAMES, "odd.name"]),
    )


def with_sources(docs: DataFrame) -> DataFrame:
    """Add a ``source`` column: ``web`` for most rows, ``books`` for some and null for a few."""
    bucket = pmod("doc_id", lit(7))
    return docs.withColumn("source", when(bucket > 2, "web").when(bucket > 0, "books"))
