"""Helpers for building small test corpora. All of their text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardlake.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "naïve café 日本語 😀",
    "a\x0bb\x0cc\rd",
    "\x00 \x1c nul",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary):x}é"[: rng.choice((4, 5, 9))]
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def jaccard_similarity(
    left: str | None, right: str | None, shingle_size: int = 5
) -> float:
    """Return the Jaccard similarity of two texts' word shingles. A text shorter than a shingle counts as one."""
    left_shingles, right_shingles = (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        for words in ((text or "").encode().lower().split() for text in (left, right))
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def numbered(texts: list[str | None]) -> dict[int, str | None]:
    """Assign shuffled, non-contiguous IDs to the texts, including negative ones."""
    ids = [7 * i - 20 for i in range(len(texts))]
    random.Random(0).shuffle(ids)
    return dict(zip(ids, texts, strict=True))


def make_docs_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return create_local_df(
        spark, list(texts.items()), "doc_id long, text string"
    ).repartition(3)


def load_table_as_dict(
    data_dir: str, table: str = "documents", key: str = "doc_id", value: str = "text"
) -> dict:
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, value]
    ).to_pydict()
    return dict(zip(columns[key], columns[value], strict=True))


def make_docs_with_invalid_ids(
    spark: SparkSession, text: str, *extra_cols: str
) -> DataFrame:
    """Build documents 1 and 2 from ``text``, plus rows with duplicate and null IDs and the given extra columns."""
    rows = [(1, text), (1, text), (1, None), (2, text), (2, ""), (None, text)]
    extra_ddl = "".join(f", `{name}` string" for name in extra_cols)
    return create_local_df(
        spark,
        [(*row, *["extra"] * len(extra_cols)) for row in rows],
        f"doc_id long, text string{extra_ddl}",
    )


def components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
