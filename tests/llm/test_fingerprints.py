"""Test fingerprints against a per-bin reference, and their similarity estimates against exact Jaccard similarity."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlake.llm.fingerprints import (
    Fingerprinter,
    fingerprint_to_hex,
    fingerprint_documents,
)
from cardlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs_df,
    jaccard_similarity,
    generate_text,
    make_docs_with_invalid_ids,
)


def estimate_similarities(spark, pairs, fingerprinter: Fingerprinter) -> list[float]:
    pairs_df = create_local_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, other string",
    )
    left_df = fingerprint_documents(pairs_df, fingerprinter).withColumnRenamed(
        "fingerprint", "left"
    )
    similarity = fingerprinter.likeness(F.col("left"), F.col("fingerprint"))
    rows = (
        fingerprint_documents(left_df, fingerprinter, "other")
        .select("n", similarity)
        .collect()
    )
    return [value for _, value in sorted(rows)]


@pytest.mark.parametrize("words", [0, 3, 9, 60, 5000])
def test_densify_keeps_bin_minima_and_fills_empty_bins_in_probe_order(words):
    fingerprinter = Fingerprinter(bins=48)
    [(shingles, offsets)] = fingerprinter.shingles(
        pa.array([generate_text(1, 40), generate_text(2, words)])
    )
    minima: dict[int, int] = {}
    for shingle in sorted(shingles[offsets[1] :].tolist()):
        minima.setdefault((shingle >> 32) * 48 >> 32, shingle >> 1)
    probes = fingerprinter.probe_order()
    assert all(sorted(order) == list(range(48)) for order in probes.T.tolist())
    expected = [
        next(minima[i] for i in (bin_id, *probes[:, bin_id].tolist()) if i in minima)
        for bin_id in range(48)
    ]
    assert (
        fingerprinter.densify(fingerprinter.bin_minima(shingles, offsets), probes)[
            1
        ].tolist()
        == expected
    )


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (1024, 1), (192, 16)])
def test_estimates_are_unbiased_for_short_and_long_texts(spark, bins, bits):
    cases = [
        (seed, num_words, 1 + seed % (1 + num_words // 15))
        for seed in range(100)
        for num_words in (14, 80, 900)
    ]
    pairs = [
        (
            generate_text(seed, num_words),
            apply_random_edits(generate_text(seed, num_words), seed, num_edits),
        )
        for seed, num_words, num_edits in cases
    ]
    errors = np.array(
        estimate_similarities(spark, pairs, Fingerprinter(bins=bins, bits=bits))
    ) - [jaccard_similarity(*p) for p in pairs]
    assert (
        abs(errors.mean()) < 0.008
        and errors.std() < 0.04
        and np.abs(errors).max() < 0.15
    )


def test_unrelated_texts_have_low_similarity_even_when_short(spark):
    pairs = [
        (generate_text(seed, num_words), generate_text(1000 + seed, num_words))
        for seed in range(100)
        for num_words in (2, 6, 300)
    ]
    similarities = estimate_similarities(spark, pairs, Fingerprinter())
    assert (
        min(similarities) == 0
        and max(similarities) < 0.08
        and np.mean(similarities) < 0.012
    )


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark):
    long_text = generate_text(1, 150_000)
    equivalent_pairs = [(text, text) for text in EDGE_CASE_TEXTS] + [
        (None, ""),
        ("", " \n"),
        ("Two  WORDS", "two words"),
    ]
    *equivalent_sims, blank_sim, accent_sim, doubled_sim = estimate_similarities(
        spark,
        [
            *equivalent_pairs,
            (None, "one"),
            ("É", "é"),
            (long_text, f"{long_text} {generate_text(2, 150_000)}"),
        ],
        Fingerprinter(),
    )
    assert (
        set(equivalent_sims) == {1.0}
        and max(blank_sim, accent_sim) < 0.08
        and doubled_sim == pytest.approx(0.5, abs=0.1)
    )


@pytest.mark.parametrize("step_bytes", [1, 7, 50, 999])
def test_fingerprints_are_independent_of_chunk_size(step_bytes):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 300),
            None,
            "x" * 2000,
            "few" + " " * 2000 + "Words\n",
            generate_text(2, 7),
            "",
        ]
    )
    assert Fingerprinter().kernel(step_bytes)(texts) == Fingerprinter().kernel(10**9)(
        texts
    )


def test_peak_memory_is_bounded_for_very_long_text():
    texts = pa.array([(generate_text(1, 2000) + " ") * 600])
    kernel = Fingerprinter().kernel(2**16)
    tracemalloc.start()
    kernel(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * texts.nbytes


def test_handles_invalid_ids_column_collisions_and_empty_input(spark):
    result_df = fingerprint_documents(
        make_docs_with_invalid_ids(
            spark, generate_text(1, 30), "fingerprint", "_fields", "a.b"
        )
    )
    rows = result_df.withColumn(
        "hex", fingerprint_to_hex(F.col("fingerprint"))
    ).collect()
    assert len(rows) == 6 and len({(bool(row.text), row.hex) for row in rows}) == 2
    assert all(
        row.hex == "".join(f"{word % 2**64:016x}" for word in row.fingerprint)
        for row in rows
    )
    assert {row[name] for row in rows for name in ("_fields", "a.b")} == {"extra"}
    assert fingerprint_documents(make_docs_df(spark, {})).collect() == []
    assert (
        len(fingerprint_documents(make_docs_df(spark, {1: None})).first().fingerprint)
        == 16
    )
    with pytest.raises(ValueError):
        Fingerprinter(bins=10)
