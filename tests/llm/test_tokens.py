"""Test encoding against the tokenizers library and sequence packing against a best-fit decreasing reference."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cardlake.llm import bpe, packing, queries
from cardlake.llm.lexicon import Lexicon, compile_lexicon
from cardlake.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    generate_text,
    load_table_as_dict,
    make_docs_with_invalid_ids,
)

TOKENIZER_EDGE_CASES = [
    "It's THEY'RE we'll 'd rock'n'roll ?'s",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "İstanbul ΟΔΟΣ ǅ ẞ Å é ́ 각 ﬁ ²½٣ 12,345",
    "no break em\u0085next​zero \U0001f468‍\U0001f469",
    "a" * 64 + " " + "a" * 65 + " " + "thestrongest" * 400 + " " + "!" * 300,
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_encoding_matches_library_on_unicode_characters_and_random_text(
    vocabulary, library
):
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x10400)]
    ]
    rng = random.Random(0)
    common_characters = list("aeinst 'A1.é́\n")
    texts = [f"a{character}! {character}{character}" for character in characters]
    texts += [
        "".join(rng.choices(common_characters * 5 + rng.sample(characters, 8), k=40))
        for _ in range(3000)
    ]
    ids, offsets = bpe.encode_batch(pa.array(texts), vocabulary)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_lexicon_shares_suffixes_and_returns_only_exact_matches(tmp_path):
    entries = {
        stem + suffix: [i, j]
        for i, stem in enumerate([b"walk", b"talk", b"w"])
        for j, suffix in enumerate([b"", b"ed"])
    }
    (tmp_path / "words").write_bytes(compile_lexicon(entries))
    lexicon = Lexicon(str(tmp_path / "words"))
    lookup_words = [b"wal", *entries, b"walke", b"walkeds", b"x"]
    matched_indices, matched_ids = lexicon.lookup(pa.array(lookup_words))
    assert {
        lookup_words[i]: ids
        for i, ids in zip(matched_indices, matched_ids.to_pylist(), strict=True)
    } == entries
    assert lexicon.states < len(
        {word[:length] for word in entries for length in range(len(word) + 1)}
    )


@pytest.mark.parametrize("size", [0, 300])
def test_encoding_and_decoding_are_independent_of_lexicon_size(
    spark, vocabulary, library, size
):
    docs_df = make_docs_df(
        spark,
        numbered([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, generate_text(1, 500_000)]),
    )
    encoded_df = bpe.encode(
        docs_df, vocabulary, bpe.build_lexicon(docs_df, vocabulary, size)
    )
    for row in bpe.decode(encoded_df, vocabulary).collect():
        ids = encode_text(library, row.text)
        assert (row.n_tokens, row.ids, row.decoded) == (
            len(ids),
            pack_token_ids(ids),
            library.decode(ids, False),
        )


def test_counts_words_after_normalization(spark, vocabulary):
    counts_df = bpe.word_counts(
        make_docs_df(spark, {1: "The the, THE", 2: None, 3: "it's 11"}), vocabulary
    )
    assert dict(counts_df.collect()) == {
        b"the": 3,
        b",": 1,
        b"it": 1,
        b"'s": 1,
        b"1": 2,
    }


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    rng, packer, free_space = (
        random.Random(capacity),
        packing.BestFitPacker(capacity),
        [],
    )
    for length in (rng.randint(1, capacity) for _ in range(600)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        sequence_id, offset = packer.place(length)
        free_space += [capacity] * (sequence_id == len(free_space))
        assert free_space[sequence_id] == best_fit_space == capacity - offset
        free_space[sequence_id] -= length


def build_sequences(rows, capacity: int) -> dict:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    assert all(sum(lengths) <= capacity for lengths in sequences.values())
    return sequences


def test_sharded_packing_preserves_all_tokens_with_little_padding(
    spark, vocabulary, library
):
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            "a " * 63,
            "a " * 64,
            generate_text(0, 3000),
            *(generate_text(n, n % 17) for n in range(400)),
        ]
    )
    rows = packing.pack(
        packing.split_into_pieces(make_docs_df(spark, texts), vocabulary, 64), 64, 15
    ).collect()
    for doc_id, text in texts.items():
        ids = [*encode_text(library, text), 1]
        expected_pieces = [
            (
                i,
                start,
                len(ids[start : start + 64]),
                pack_token_ids(ids[start : start + 64]),
            )
            for i, start in enumerate(range(0, len(ids), 64))
        ]
        assert (
            sorted(row[1:5] for row in rows if row.doc_id == doc_id) == expected_pieces
        )
    assert len(build_sequences(rows, 64)) <= 1.03 * sum(row.length for row in rows) / 64


@pytest.mark.parametrize(
    "length", ["1 + pmod(hash(id), 4096)", "if(id % 3 = 0, 7, 1 + pmod(hash(id), 700))"]
)
def test_packing_matches_global_best_fit_decreasing(spark, length):
    pieces_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "0 AS piece", f"{length} AS length"
    )
    rows = packing.pack(pieces_df).collect()
    free_space = []
    for size in sorted((row.length for row in rows), reverse=True):
        best_fit_index = bisect.bisect_left(free_space, size)
        bisect.insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else 4096
            )
            - size,
        )
    sequences = build_sequences(rows, 4096)
    assert len({row.doc_id for row in rows}) == len(rows) == 200_000 and sorted(
        sequences
    ) == list(range(len(free_space)))
    assert sorted(4096 - sum(lengths) for lengths in sequences.values()) == free_space


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = {
        length: random.Random(length).randrange(10**12) for length in range(1, 4097)
    }
    plan = list(packing.plan_slots(counts, 4096))
    assert len(plan) < 4096 * 12 and sum(row[2] for row in plan) == sum(counts.values())


def test_handles_invalid_ids_column_collisions_and_empty_input(spark, vocabulary):
    docs_df = make_docs_with_invalid_ids(spark, "a", "ids", "_fields", "length")
    empty_df = make_docs_df(spark, {})
    lexicon = bpe.build_lexicon(empty_df, vocabulary)
    assert sorted(
        row.n_tokens for row in bpe.encode(docs_df, vocabulary, lexicon).collect()
    ) == [0, 0, 1, 1, 1, 1]
    assert bpe.encode(empty_df, vocabulary, lexicon).collect() == []
    rows = packing.pack(packing.split_into_pieces(docs_df, vocabulary)).collect()
    assert sorted((row.doc_id, row.length, row.offset) for row in rows) == [
        (1, 2, 0),
        (2, 2, 2),
    ]
    assert packing.pack(packing.split_into_pieces(empty_df, vocabulary)).collect() == []


def test_queries_match_reference_on_supplied_documents(spark, supplied_dir, library):
    ids_by_doc = {
        doc_id: encode_text(library, text)
        for doc_id, text in load_table_as_dict(supplied_dir).items()
    }
    assert {
        row[0]: row[1:]
        for row in queries.token_round_trip(spark, supplied_dir).collect()
    } == {
        doc_id: (
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), library.decode(ids, False).encode())
            ),
        )
        for doc_id, ids in ids_by_doc.items()
    }
    rows = queries.packed_sequences(spark, supplied_dir).collect()
    assert {(row.doc_id, row.start): row.ids_crc32 for row in rows} == {
        (doc_id, start): zlib.crc32(pack_token_ids([*ids, 1][start : start + 4096]))
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids) + 1, 4096)
    }
    assert (
        len(build_sequences(rows, 4096)) <= sum(row.length for row in rows) // 4096 + 2
    )
