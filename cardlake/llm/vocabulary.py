"""A byte-level BPE vocabulary with an end-of-word suffix: pre-tokenization, BPE merges and decoding."""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardlake.llm import arrays

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
# Words up to this many bytes use vectorized merges; longer ones are merged individually with a heap.
LONG_WORD_THRESHOLD = 64
# Prefix that distinguishes special tokens from ordinary words. This byte never occurs in valid UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xfe"
_NO_MERGE = np.iinfo(np.uint32).max
_IN_CONTEXT, _LETTER, _NUMBER, _OTHER = range(4)
_HANGUL_JAMO = range(0x1100, 0x1200)
# The pre-tokenizer regex of the supported tokenizers.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100."""
    printable = {
        *range(ord("!"), ord("~") + 1),
        *range(0xA1, 0xAD),
        *range(0xAE, 0x100),
    }
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class Vocabulary:
    """A BPE vocabulary loaded from a ``tokenizers`` file, by default ``$TOKENIZER_DIR/word_bpe_49k.json``."""

    def __init__(self, path: str | None = None):
        # Imported lazily because only encoding and packing need this optional dependency.
        from tokenizers import Tokenizer

        source = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text(encoding="utf-8")
        spec = json.loads(source)
        model = spec["model"]
        pre_tokenizers = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or spec["decoder"]
            or pre_tokenizers[0].get("pattern") != {"Regex": _SPLIT_PATTERN}
        ):
            raise ValueError(
                "Only byte-level BPE with word ends, which drops white space, is supported."
            )
        tokenizer = Tokenizer.from_str(source)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer[0]
        self._kinds, self._folded = self._character_tables()

        vocab = model["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._byte_ids = np.array(
            [
                [vocab[byte + end] for byte in _bytes_to_unicode()]
                for end in ("", suffix)
            ],
            np.int32,
        )
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def _character_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Query the tokenizer for the class and normalized form of each context-independent character."""
        char_classes = np.zeros(2**16, np.uint8)
        normalized_codes = np.zeros(2**16, np.uint32)
        for code in range(2**16):
            if (
                unicodedata.category(chr(code))[0] in "LNPS"
                and code not in _HANGUL_JAMO
            ):
                normalized = self._normalizer.normalize_str(chr(code))
                if len(normalized) == 1 and normalized != "'":
                    parts = [
                        part
                        for part, _ in self._splitter.pre_tokenize_str(
                            f"a{normalized}!"
                        )
                    ]
                    char_classes[code] = (
                        _NUMBER
                        if len(parts) == 3
                        else _OTHER if parts[0] == "a" else _LETTER
                    )
                    normalized_codes[code] = ord(normalized)
        return char_classes, normalized_codes

    def _words_in_context(self, chunk: str) -> list[bytes]:
        words = []
        for part in re.split(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})", chunk
        ):
            if part in self._specials:
                words.append(_SPECIAL_TOKEN_MARKER + part.encode())
            else:
                words += [
                    word.encode()
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def words(self, chunks: pa.Array) -> pa.Array:
        """Normalize and pre-tokenize each chunk (text between ASCII whitespace) into a list of binary words."""
        chunks = chunks.view(pa.string())
        codes = np.frombuffer(
            arrays.bytes_of(chunks)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = arrays.lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        char_classes = self._kinds.take(codes, mode="clip")
        codes = self._folded.take(codes, mode="clip")
        is_word_start = char_classes == _NUMBER
        is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
        is_word_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_word_start)
        byte_offsets = arrays.lengths_to_offsets(
            1 + (codes > 0x7F).astype(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF)
        )
        data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        words = arrays.to_binary_array(
            data, byte_offsets[np.append(starts, len(codes))]
        )
        fast_path_words = arrays.list_array(words, np.searchsorted(starts, offsets))

        needs_fallback = np.minimum.reduceat(char_classes, offsets[:-1]) == _IN_CONTEXT
        for special_token in self._specials:
            needs_fallback |= pc.match_substring(chunks, special_token).to_numpy(
                zero_copy_only=False
            )
        if not needs_fallback.any():
            return fast_path_words
        fallback_words = pa.array(
            [
                self._words_in_context(chunk)
                for chunk in chunks.filter(needs_fallback).to_pylist()
            ],
            fast_path_words.type,
        )
        return pa.concat_arrays([fast_path_words, fallback_words]).take(
            np.where(
                needs_fallback,
                len(needs_fallback) + np.cumsum(needs_fallback) - 1,
                np.arange(len(needs_fallback)),
            )
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one word, preserving positions. Symbols that are merged away become -1."""
        ranks = self._ranks(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        ids = symbols.tolist()
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        ranks.append(_NO_MERGE)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] == rank:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos], ranks[removed_pos] = (
                    int(self._merged[rank]),
                    -1,
                    _NO_MERGE,
                )
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for left in (prev_pos[pos], pos) if prev_pos[pos] >= 0 else (pos,):
                    pair = (
                        ids[left] << 32 | ids[next_pos[left]]
                        if next_pos[left] < len(ids)
                        else -1
                    )
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array(ids)

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids by repeatedly merging its leftmost lowest-ranked pair until no merge applies.

        Words of equal length are processed as a matrix. After one merge per row, they join the next shorter matrix.
        """
        data, offsets = arrays.bytes_of(words)
        lengths = np.diff(offsets)
        last_positions = offsets[1:] - 1
        symbols = self._byte_ids[0][data]
        symbols[last_positions] = self._byte_ids[1][data[last_positions]]
        pair_ranks = self._ranks(symbols, np.roll(symbols, -1))
        pair_ranks[last_positions] = _NO_MERGE
        result = np.full(len(data), -1, np.int32)
        for word in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            result[offsets[word] : offsets[word + 1]] = self._merge_long(
                symbols[offsets[word] : offsets[word + 1]]
            )

        max_length = min(lengths.max(initial=0), LONG_WORD_THRESHOLD)
        starts = offsets[:0]
        ids = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.uint32)
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_starts = offsets[:-1][lengths == length]
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate([ids, symbols[new_starts[:, None] + columns]])
            ranks = np.concatenate([ranks, pair_ranks[new_starts[:, None] + columns]])
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = best_ranks != _NO_MERGE
            result[starts[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            ids = ids[keep_mask].reshape(len(rows), length - 1)
            ranks = ranks[keep_mask].reshape(len(rows), length - 1)
            ids[rows, merge_pos], ranks[rows, merge_pos] = (
                self._merged[best_ranks[can_merge]],
                _NO_MERGE,
            )
            for left in (merge_pos - 1, merge_pos):
                in_bounds = (left >= 0) & (left < length - 2)
                row, column = rows[in_bounds], left[in_bounds]
                ranks[row, column] = self._ranks(ids[row, column], ids[row, column + 1])

        for special_token, token_id in self._specials.items():
            for word in np.flatnonzero(
                pc.equal(words, _SPECIAL_TOKEN_MARKER + special_token.encode())
            ):
                result[offsets[word]], result[offsets[word] + 1 : offsets[word + 1]] = (
                    token_id,
                    -1,
                )
        token_positions = np.flatnonzero(result >= 0)
        return arrays.list_array(
            result[token_positions], np.searchsorted(token_positions, offsets)
        )

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of ids into space-separated tokens, skipping out-of-vocabulary ids."""
        if not (in_vocab := ids < len(self._tokens)).all():
            ids = ids[in_vocab]
            offsets = arrays.lengths_to_offsets(in_vocab)[offsets]
        return pc.binary_join(arrays.list_array(self._tokens.take(ids), offsets), " ")
