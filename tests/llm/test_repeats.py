"""Test passage-level and byte-level deduplication against brute-force sliding-window references."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from cardlake.llm import arrays, de_bruijn, queries, run_length_index
from cardlake.llm.de_bruijn import remove_repeated_passages
from cardlake.llm.run_length_bwt import RunLengthIndex, suffix_array
from cardlake.llm.run_length_index import count_repeated_words, remove_repeated_bytes
from cardlake.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_docs_df,
    numbered,
    generate_text,
    load_table_as_dict,
    make_docs_with_invalid_ids,
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def positions_to_spans(removed_mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(run)
        for is_removed, run in groupby(
            range(len(removed_mask)), removed_mask.__getitem__
        )
        if is_removed
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def reference_dedupe_windows(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        removed_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_mask[start : start + window] = [True] * window
            seen.add(ngram)
        kept_words = [
            word
            for word, is_removed in zip(words, removed_mask, strict=True)
            if not is_removed
        ]
        result[doc_id] = (
            len(words),
            sum(removed_mask),
            positions_to_spans(removed_mask),
            kept_words,
        )
    return result


def reference_dedupe_substrings(texts: dict, window: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(data[start : start + window])
        for data in encoded.values()
        for start in range(len(data) - window + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                removed_mask[start : start + window] = True
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        result[doc_id] = (
            len(data),
            removed_mask.sum(),
            positions_to_spans(removed_mask.tolist()),
            kept_bytes,
        )
    return result


def count_words_in_repeated_windows(texts: dict, window: int) -> dict:
    ngrams_by_doc = {
        doc_id: [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for doc_id, words in zip(texts, map(words_of, texts.values()), strict=True)
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc_id: len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(window)
            }
        )
        for doc_id, ngrams in ngrams_by_doc.items()
    }


@pytest.fixture(scope="module")
def repetitive() -> dict:
    """Return exact and near duplicates, texts sharing a passage, periodic texts, and long texts with internal repeats."""
    passage = generate_text(1, 90)
    original = generate_text(2, 400)
    long_text = generate_text(3, 9000)
    return numbered(
        [
            *EDGE_CASE_TEXTS,
            original,
            original,
            original.replace(" ", " \n"),
            long_text,
            f"{long_text} {generate_text(4, 50)} {long_text}",
        ]
        + [apply_random_edits(original, seed, 3) for seed in range(12)]
        + [
            f"{generate_text(100 + seed, 30)} {passage} {generate_text(200 + seed, seed)}"
            for seed in range(40)
        ]
        + [
            "a" * 3000,
            "ab " * 700,
            "x y z " * 9,
            passage[:200],
            passage[200:],
            generate_text(5, 3000, vocabulary=2),
        ]
        + [generate_text(300 + seed, 200) for seed in range(10)]
    )


@pytest.mark.parametrize("window", [1, 4, 20])
def test_removes_word_windows_after_first_occurrence(spark, repetitive, window):
    rows = remove_repeated_passages(make_docs_df(spark, repetitive), window).collect()
    actual = {
        row.doc_id: (row.n_words, row.n_removed, row.spans, words_of(row.kept_text))
        for row in rows
    }
    assert actual == reference_dedupe_windows(repetitive, window)
    assert all(row.kept_text == (row.text or "") for row in rows if not row.n_removed)


def test_preserves_whitespace_separator_at_removed_passage(spark, no_broadcast):
    texts = {1: "a b c", 2: "x\n\na b c\ty", 3: "z\na b c\n", 4: " a b c "}
    rows = remove_repeated_passages(make_docs_df(spark, texts), 3).collect()
    assert {row.doc_id: row.kept_text for row in rows} == {
        1: "a b c",
        2: "x\n\ny",
        3: "z",
        4: "",
    }


def test_compacted_paths_end_at_branching_nodes(spark):
    walks = [
        (1, 0, [1, 2, 3, 4, 5, 9]),
        (2, 0, [8, 1, 2, 3, 4, 5]),
        (3, 0, [3, 4, 7]),
        (4, 0, [6, 6, 6]),
    ]
    occurrences_df = de_bruijn.edge_occurrences(
        create_local_df(spark, walks, "doc_id long, start long, edges array<long>")
    )
    assert dict(
        de_bruijn.compact(de_bruijn.repeated_edges(occurrences_df)).collect()
    ) == {1: 2, 3: 2, 5: 1, 6: 1}


def test_edge_hash_collisions_cause_no_false_removals(spark, monkeypatch):
    def make_colliding_edges(contents, k):
        counts = np.array(
            [len(content.split()) - k + 1 for content in contents.to_pylist()]
        )
        return {
            "edges": arrays.list_array(
                np.ones(counts.sum(), np.int64), arrays.lengths_to_offsets(counts)
            )
        }

    monkeypatch.setattr(de_bruijn, "_edges_of", make_colliding_edges)
    texts = numbered(
        [apply_random_edits(generate_text(1, 60), seed, 4) for seed in range(4)]
    )
    rows = remove_repeated_passages(make_docs_df(spark, texts), 8).collect()
    assert {row.doc_id: row.spans for row in rows} == {
        k: v[2] for k, v in reference_dedupe_windows(texts, 8).items()
    }


@pytest.mark.parametrize(
    ("window", "index_bytes"), [(400, 2**19), (400, 6000), (12, 20_000)]
)
def test_removes_repeated_substrings_regardless_of_index_partitioning(
    spark, repetitive, window, index_bytes
):
    rows = remove_repeated_bytes(
        make_docs_df(spark, repetitive), window, index_bytes
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, row.n_removed, row.spans, row.kept) for row in rows
    }
    assert actual == reference_dedupe_substrings(repetitive, window)


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_return_longest_match_excluding_self(seed):
    rng = random.Random(seed)
    texts = [
        bytes(rng.choices(b"\0a\xff"[: 1 + seed % 3], k=rng.randrange(1, 40)))
        for _ in range(4)
    ]
    texts.append(texts[0][3:] + texts[1])
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, texts))))
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = [
        max(
            n
            for n in range(len(suffix) + 1)
            if sum(other.startswith(suffix[:n]) for other in suffixes) > 1
        )
        for suffix in suffixes
    ]
    assert (
        RunLengthIndex.build(data, offsets).matching_statistics(data, offsets).tolist()
        == expected
    )


@pytest.mark.parametrize("seed", range(20))
def test_index_stream_and_rank_match_brute_force(seed):
    rng = random.Random(seed)
    dtype = (np.uint8, np.uint32)[seed % 2]
    texts = [
        bytes(rng.choices(b"\0a\xff"[: 1 + seed % 3], k=rng.randrange(1, 60)))
        for _ in range(4)
    ]
    query_texts = [
        b"",
        texts[0] + texts[1],
        b"z" + texts[2][5:] + b"zz",
        bytes(rng.choices(b"\0az\xff", k=80)),
    ]
    corpus, patterns = (
        (
            np.frombuffer(b"".join(batch), np.uint8).astype(dtype),
            arrays.lengths_to_offsets(np.array(list(map(len, batch)))),
        )
        for batch in (texts, query_texts)
    )
    index = RunLengthIndex.build(*corpus)
    expected = [
        max(
            n
            for n in range(len(query) - start + 1)
            if any(query[start : start + n] in text for text in texts)
        )
        for query in query_texts
        for start in range(len(query))
    ]
    for max_length in (5, 1000):
        assert index.stream(*corpus, *patterns, max_length).tolist() == [
            min(length, max_length) for length in expected
        ]
    bwt = np.repeat(index.symbols, index.lengths)
    for symbol in (0, 97, 98, 255):
        rows = np.arange(len(bwt) + 1)
        assert (
            index.rank(np.full(len(rows), symbol), rows).tolist()
            == arrays.lengths_to_offsets(bwt == symbol).tolist()
        )


@pytest.mark.parametrize(("window", "index_words"), [(50, 2**19), (8, 900)])
def test_counts_words_in_repeated_passages(spark, repetitive, window, index_words):
    actual = dict(
        count_repeated_words(
            make_docs_df(spark, repetitive), window, index_words
        ).collect()
    )
    assert dict.fromkeys(repetitive, 0) | actual == count_words_in_repeated_windows(
        repetitive, window
    )


def test_false_positive_candidates_cause_no_false_removals(spark, monkeypatch):
    find_candidates = run_length_index._witnesses
    fingerprint_dtype = run_length_index._FINGERPRINT_DTYPE
    bytes_of = arrays.bytes_of

    def inject_false_candidates(buckets):
        for bucket in buckets:
            yield from find_candidates([bucket])
            records = bytes_of(bucket["fingerprints"])[0].view(fingerprint_dtype)
            other_records = records[records["doc_id"] != records["doc_id"][0]]
            candidate = {
                "witness_id": records["doc_id"][0],
                "witness_start": records["start"][0],
            }
            query_columns = {
                name: other_records[name].astype(np.int64)
                for name in ("doc_id", "start")
            }
            yield query_columns | {
                name: np.full(len(other_records), value, np.int64)
                for name, value in candidate.items()
            }

    monkeypatch.setattr(run_length_index, "_witnesses", inject_false_candidates)
    texts = numbered(
        [
            f"{n} {apply_random_edits(generate_text(1, 120), n // 2, 3)}"
            for n in range(30)
        ]
    )
    texts |= {
        1000 + n: apply_random_edits(generate_text(1, 120), 100 + n, 3)
        for n in range(10)
    }
    rows = remove_repeated_bytes(make_docs_df(spark, texts), 60, 1500).collect()
    assert {row.doc_id: row.spans for row in rows} == {
        k: v[2] for k, v in reference_dedupe_substrings(texts, 60).items()
    }


def test_duplicates_add_few_bwt_runs_and_suffix_array_handles_large_alphabets():
    text = np.frombuffer(generate_text(1, 300).encode(), np.uint8)
    single_index, repeated_index = (
        RunLengthIndex.build(np.tile(text, n), np.arange(n + 1) * len(text))
        for n in (1, 30)
    )
    assert (
        repeated_index.lengths.sum() == 30 * (len(text) + 1)
        and len(repeated_index.symbols) < len(single_index.symbols) + 60
    )
    assert suffix_array(np.array([2**62, 5, 2**62, 5, 0])).tolist() == [4, 3, 1, 2, 0]


def test_handles_invalid_ids_and_column_collisions(spark):
    text = generate_text(1, 100)
    docs_df = make_docs_with_invalid_ids(
        spark, text, "spans", "_notes", "_fields", "_rank", "start", "runs", "a.b"
    )
    passage_rows = remove_repeated_passages(docs_df).collect()
    byte_rows = remove_repeated_bytes(docs_df).collect()
    assert sorted((row.doc_id, row.kept_text) for row in passage_rows) == [
        (1, text),
        (2, ""),
    ]
    assert sorted((row.doc_id, row.kept) for row in byte_rows) == [(1, b""), (2, b"")]
    assert {
        row[name]
        for row in passage_rows + byte_rows
        for name in ("_notes", "_fields", "_rank", "a.b")
    } == {"extra"}


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short"}])
def test_removes_nothing_from_empty_null_or_short_input(spark, texts):
    for dedupe in (remove_repeated_passages, remove_repeated_bytes):
        assert [
            row.n_removed for row in dedupe(make_docs_df(spark, texts)).collect()
        ] == [0] * len(texts)


def test_queries_match_reference_on_supplied_documents(spark, supplied_dir):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    texts = load_table_as_dict(supplied_dir)
    assert {
        row[0]: row[1:]
        for row in queries.repeated_passages(spark, supplied_dir).collect()
    } == {
        doc_id: (n_words, n_removed, sha256_hex(" ".join(kept_words).encode()))
        for doc_id, (n_words, n_removed, _, kept_words) in reference_dedupe_windows(
            texts, 20
        ).items()
    }
    repeated_word_counts = count_words_in_repeated_windows(texts, 50)
    assert {
        row[0]: row[1:] for row in queries.repeated_bytes(spark, supplied_dir).collect()
    } == {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            sha256_hex(kept_bytes),
            repeated_word_counts[doc_id],
        )
        for doc_id, (
            n_bytes,
            n_removed,
            spans,
            kept_bytes,
        ) in reference_dedupe_substrings(texts, 400).items()
    }
