"""Small test corpora. All words and edge-case texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 + 34",
    "\x00\x1c\x85\u00a0\u2028",
    "İSTANBUL ÀÉ ß 😀 e\u0301 \u0301 J\u030c",
    "it's <|endoftext|> _a_b_",
    "y" * 20_000,
    "over and over " * 20_000,
]
ENGLISH_TEXT = (
    "Bats leave their roosts soon after sunset and follow hedges, streams and the edges of woods to reach the places "
    "where they feed. A detector set beside such a route records each call, and a night of these recordings shows "
    "which species passed by and how often. Counts vary with weather and season, so surveyors compare like with like."
)
SYLLABLES = {
    "aa": ("ka", "mi", "to", "ru", "ne", "sa"),
    "bb": ("zör", "pfl", "üm", "sch", "ig", "elb"),
}


def generate_words(
    rng: random.Random, num_words: int, language: str = "aa"
) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names), schema
    ).coalesce(2)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as tuples or, for a single column, as plain values."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(),
        key=lambda row: (row[0] is not None, row[0]),
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def to_string_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())
