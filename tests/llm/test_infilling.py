"""Test the learned boundary index against exact byte offsets, and infilling examples against string slicing."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm import queries
from cardlake.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle_indexed,
    fill_in_middle,
)
from cardlake.llm.learned_rank import (
    PART_BYTES,
    build_indexes,
    index_boundaries,
    byte_offset_at_rank,
)
from cardlake.sqltext import build_expected_sql
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    generate_text,
    make_docs_with_invalid_ids,
)

UNIT_PATTERNS = {
    "code point": r"(?s).",
    "word": r"(?a)\s*\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def generate_mixed_width_text(seed: int, num_runs: int) -> str:
    """Generate runs of one- to four-byte characters, so that no single linear segment fits the byte offsets."""
    rng = random.Random(seed)
    return "".join(
        rng.choice("aé日😀 \n") * rng.choice((1, 2, 7, 90)) for _ in range(num_runs)
    )


TEXTS = numbered(
    [
        *EDGE_CASE_TEXTS,
        "\n",
        " lead",
        "<",
        "a<P",
        "S>",
        generate_text(1, 900),
        *(generate_mixed_width_text(n, n) for n in range(1, 60)),
    ]
)


def reference_infill(doc_id: int, text: str | None, unit: str, seed: int = 1) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    units = re.findall(UNIT_PATTERNS[unit], text)
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize(
    ("unit", "bits"), [("code point", 1), ("code point", 4), ("word", 2), ("line", 8)]
)
@pytest.mark.parametrize("part_bytes", [PART_BYTES, 45])
def test_index_returns_byte_offset_of_every_boundary(spark, unit, bits, part_bytes):
    index = F.col("boundary_index")
    indexed_df = index_boundaries(make_docs_df(spark, TEXTS), unit, bits, part_bytes)
    offsets = F.transform(
        F.sequence(F.lit(0), index["units"]),
        lambda rank: byte_offset_at_rank(index, rank),
    )
    assert dict(indexed_df.select("doc_id", offsets).collect()) == {
        doc_id: [
            0,
            *accumulate(
                len(part.encode())
                for part in re.findall(UNIT_PATTERNS[unit], text or "")
            ),
        ]
        for doc_id, text in TEXTS.items()
    }


def test_index_build_peak_memory_is_bounded_for_very_long_text():
    text = generate_mixed_width_text(1, 2000) * 60
    texts = pa.array([text])
    tracemalloc.start()
    index = build_indexes(texts, "code point", 4)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert index["units"].tolist() == [len(text)] and peak_bytes < 3 * texts.nbytes


def test_index_is_compact(spark):
    texts = {1: "plain " * 50_000, 2: "日本語" * 50_000, 3: generate_text(1, 50_000)}
    ascii_index, cjk_index, mixed_index = (
        row.boundary_index
        for row in sorted(index_boundaries(make_docs_df(spark, texts)).collect())
    )
    assert [
        (len(index.segments), len(index.residuals))
        for index in (ascii_index, cjk_index)
    ] == [(1, 0)] * 2
    assert (
        1 < len(mixed_index.segments) < mixed_index.units / 300
        and len(mixed_index.residuals) < 0.51 * mixed_index.units
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_examples_match_reference_and_round_trip(spark, unit):
    texts = TEXTS | {
        1000: generate_mixed_width_text(0, 40_000),
        1001: "has <M> inside",
        1002: "<S>",
    }
    texts |= {2000 + n: "<S<<P<M<" for n in range(40)}
    examples_df = fill_in_middle(make_docs_df(spark, texts), unit=unit)
    rows = examples_df.withColumn(
        "restored", InfillingConfig().restore(F.col("output"), F.col("form"))
    ).collect()
    assert {row.doc_id: row[2:-1] for row in rows} == {
        n: reference_infill(n, text, unit) for n, text in texts.items()
    }
    assert (
        all(row.restored == (row.text or "") for row in rows)
        and len({row.form for row in rows}) == 3
    )
    assert any(row.middle_chars == 0 for row in rows)


def test_persisted_index_is_reused_for_new_epoch_without_python_udfs_or_shuffle(
    spark, tmp_path
):
    index_boundaries(make_docs_df(spark, TEXTS)).write.parquet(f"{tmp_path}/indexed")
    examples_df = fill_in_middle_indexed(
        spark.read.parquet(f"{tmp_path}/indexed"), InfillingConfig(seed=2)
    ).select("doc_id", "output")
    assert dict(examples_df.collect()) == {
        n: reference_infill(n, text, "code point", 2)[-1] for n, text in TEXTS.items()
    }
    assert not re.search(
        "Python|Arrow|Exchange",
        examples_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_invalid_ids_column_collisions_and_empty_input(spark):
    rows = fill_in_middle(
        make_docs_with_invalid_ids(
            spark, "some text", "output", "boundary_index", "row", "a.b"
        )
    ).collect()
    assert len(rows) == 6 and {
        row[name] for row in rows for name in ("boundary_index", "row", "a.b")
    } == {"extra"}
    for row in rows:
        assert row.output == (
            reference_infill(row.doc_id, row.text, "code point")[-1]
            if row.doc_id
            else row.text
        )
    assert fill_in_middle(make_docs_df(spark, {})).collect() == []
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(prefix_mark="##")


def test_query_matches_reference_sql(spark, supplied_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{supplied_dir}/documents.parquet").create_view(
        "documents"
    )
    sql = build_expected_sql(queries, "infilling_examples")
    assert_matches_sql(queries.infilling_examples(spark, supplied_dir), connection, sql)
