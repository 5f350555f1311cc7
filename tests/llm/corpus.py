"""Small test corpora. All text, credentials and toxic language in them are synthetic."""

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.llm.tables import SCHEMAS
from registry_mart.session import create_local_dataframe

COMMON_WORDS = "the of and to a in is that for it".split()
SYLLABLES = "ba ke mi no ru sa te vi lo pen dar gul".split()

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    key _key size weight copies _copies copy node group bucket count score toxicity toxic secrets licenses n_words
    leaks _leaks _fields ids baseline _tail token n_tokens kept class_id row_key words common rank odd.name
""".split()


def prose(seed: int, words: int = 200) -> str:
    rng = Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(COMMON_WORDS)
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [""] * 9 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ ẞ K 😀\u00a0\u2028 \x00 é",
    "x" * 300_000,
    "again " * 30_000,
    prose(999_999, 60_000),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **overrides: Sequence
) -> DataFrame:
    """Build a ``documents`` DataFrame, defaulting to sequential IDs from 0 and a single language and source."""
    column_values = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    } | overrides
    return create_local_dataframe(
        spark, list(zip(*column_values.values(), strict=True)), SCHEMAS["documents"]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with edge-case texts, a duplicate row, a null ID, language and source, and an all-null row."""
    duplicates_df = documents(spark, [prose(1)] * 2, doc_id=[100, 100])
    nulls_df = documents(
        spark, [prose(2), None], doc_id=[None] * 2, lang=[None] * 2, source=[None] * 2
    )
    return with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS).union(duplicates_df).union(nulls_df)
    )
