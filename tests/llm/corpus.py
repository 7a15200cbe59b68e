"""Synthetic test texts, including deliberate edge cases."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.sources.records import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "!!! ???",
    "12 34",
    "a",
    "nul\0 and\xa0no-break\x1f spaces",
    "İstanbul STRASSE é \U0001f525 \U00010400",
    "日本語の文章です",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score rejected size count node root digest doc_key kept shard similarity rest x weight key "
    "_described _doc_key _salt _spread _suspect _page _kept _copy a.b"
).split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke di mo lu ra se ti no vu ga pe"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts, *, ids=None, langs=None, sources=None
) -> DataFrame:
    n = len(texts)
    rows = zip(
        ids or range(n), texts, langs or [None] * n, sources or [None] * n, strict=True
    )
    return local_table(
        spark, rows, "doc_id long, text string, lang string, source string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES})
