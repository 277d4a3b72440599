"""Synthetic test documents and helpers for collecting results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from findspot.sources.local import create_small_dataframe
from tests.support import collect_rows

_SYLLABLES = "ba ke lo mi nu ra si to vé wa zu dor lin pes tüm".split()

# Every operator must handle these: null, empty, blank, one character, non-BMP, embedded NUL and a very long word.
EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "😀 İß 😀", "nul\x00in side", "y" * 300_000]


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(count)
    ]


def generate_prose(num_words: int, seed: object) -> str:
    tokens = words(num_words, seed)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    tokens = text.split(" ")
    for index, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(num_edits, seed),
    ):
        tokens[index] = f"{word}q"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_rows(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
