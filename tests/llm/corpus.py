"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprep.session import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\x0b\x0c ",
    "word",
    "  two  Words ",
    "12345 !!!",
    "no break and wide 　 spaces\x1f\x85",
    "ÉCOLE école Straße İ 日本語のテキスト 🙂🙂 a▁b \x00 end",
    "same line\nsame line\n\n \nsame line\r\nother",
]

_LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^ \t-\r]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po ve du"
) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a fixed language and source, and IDs starting at 0."""
    return create_small_df(
        spark, [(i, text, "en", "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant ``'extra'`` columns to test for collisions with an operator's own columns."""
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using naive set merging."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
