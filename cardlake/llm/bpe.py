"""Byte-pair encoding and decoding of a corpus, matching the output of the ``tokenizers`` library.

Spark counts word frequencies over the whole corpus. The most frequent words and their token ids are compiled into a
minimal transducer that every executor memory-maps; other words fall back to exact BPE merging. Ids are stored in the
format that training code reads: one binary value of little-endian unsigned 32-bit integers per document.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.arrays import Words
from cardlake.llm.frames import map_chunks, with_struct_fields
from cardlake.llm.lexicon import Lexicon, compile_lexicon
from cardlake.llm.vocabulary import LONG_WORD_THRESHOLD, Vocabulary
from cardlake.storage import WorkTables, work_folder, write_bytes

LEXICON_WORDS = 50_000
# Words are deduplicated within this many bytes of text, so each distinct word is processed once.
CHUNK_BYTES = 2**21


def _deduplicate_words(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the distinct words, the word indices of each distinct chunk, and the chunk indices of each text."""
    split = Words.split(*arrays.bytes_of(texts))
    chunks = split.strings().dictionary_encode()
    chunk_words = vocabulary.words(chunks.dictionary)
    words = chunk_words.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(chunk_words.offsets, words.indices)
    return (
        words.dictionary,
        word_indices,
        arrays.list_array(chunks.indices, split.offsets),
    )


def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch of texts and return the flattened token ids with their per-text offsets."""
    words, word_indices, chunk_indices = _deduplicate_words(texts, vocabulary)
    if lexicon is None:
        ids = vocabulary.merge(words)
    else:
        hit_indices, hit_ids = lexicon.lookup(words)
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays([hit_ids, vocabulary.merge(words.take(miss_indices))])
        ids = ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
    for indices in (word_indices, chunk_indices):
        ids = arrays.concat_list_groups(
            ids.take(indices.flatten()), indices.offsets.to_numpy()
        )
    return ids.flatten().to_numpy().view("<u4"), ids.offsets.to_numpy().astype(np.int64)


def map_text_chunks(
    kernel_factory: Callable[[], Callable[[pa.Array], dict]], schema: str
) -> Column:
    return map_chunks(
        kernel_factory, schema, F.make_valid_utf8("text"), chunk_bytes=CHUNK_BYTES
    )


def word_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each normalized ``word`` in the corpus, as bytes, with its ``count``."""

    def count_words(texts: pa.Array) -> dict:
        words, word_indices, chunk_indices = _deduplicate_words(texts, vocabulary)
        weights = np.repeat(
            np.bincount(chunk_indices.flatten().to_numpy()),
            word_indices.value_lengths().to_numpy(),
        )
        counts = arrays.struct_array(
            word=words, count=np.bincount(word_indices.flatten().to_numpy(), weights)
        )
        # Emit the counts for the whole batch in its first row.
        return {
            "counts": arrays.list_array(
                counts, np.minimum(np.arange(len(texts) + 1), 1) * len(words)
            )
        }

    batch_counts = map_text_chunks(
        lambda: count_words, "counts array<struct<word: binary, count: long>>"
    )
    return (
        docs.select(F.inline(batch_counts["counts"]))
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def build_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, size: int = LEXICON_WORDS
) -> str:
    """Compile the ``size`` most frequent words into a file in the shared folder, and return its path.

    Only those words are collected to the driver. ``size`` affects how many words need BPE merging, never their ids.
    """
    with WorkTables(docs.sparkSession, "word-counts") as work:
        counts = work.table(
            word_counts(docs.select("text"), vocabulary).where(
                F.length("word") <= LONG_WORD_THRESHOLD
            )
        )
        # Find the count threshold first; otherwise every partition would send its own top words to the final stage.
        histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
        top_counts = histogram.orderBy(F.desc("count")).limit(size).collect()
        cumulative_words = accumulate((row.words for row in top_counts), initial=0)
        min_count = min(
            (
                row["count"]
                for row, rank in zip(top_counts, cumulative_words)
                if rank < size
            ),
            default=0,
        )
        top_words = (
            counts.where(F.col("count") >= min_count)
            .orderBy(F.desc("count"), "word")
            .limit(size)
        )
        words = top_words.toArrow()["word"].combine_chunks()
    entries = dict(
        zip(words.to_pylist(), vocabulary.merge(words).to_pylist(), strict=True)
    )
    path = work_folder(docs.sparkSession, "lexicon")
    write_bytes(docs.sparkSession, path, compile_lexicon(entries))
    return path


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str, round_trip: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens``, plus the ``decoded`` text if ``round_trip`` is set. No special tokens are added.

    Null or blank text produces no ids, invalid UTF-8 is replaced with U+FFFD, and long texts are never truncated.
    Rows are encoded independently, regardless of their id. Other columns pass through unless an output column has the
    same name. Empty input returns an empty DataFrame.
    """
    docs.sparkSession.sparkContext.addFile(lexicon_path)
    file_name = PurePosixPath(lexicon_path).name

    def make_kernel() -> Callable[[pa.Array], dict]:
        lexicon = Lexicon(SparkFiles.get(file_name))

        def kernel(texts: pa.Array) -> dict:
            ids, offsets = encode_batch(texts, vocabulary, lexicon)
            fields = {
                "ids": arrays.to_binary_array(ids, offsets),
                "n_tokens": np.diff(offsets),
            }
            return (
                fields | {"decoded": vocabulary.spell(ids, offsets)}
                if round_trip
                else fields
            )

        return kernel

    schema = "ids binary, n_tokens long" + (", decoded string" if round_trip else "")
    return with_struct_fields(docs, map_text_chunks(make_kernel, schema))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of space-separated tokens. Null ids decode to an empty string."""

    def kernel(ids: pa.Array) -> dict:
        return {"decoded": vocabulary.spell(*arrays.from_binary_array(ids, np.uint32))}

    return with_struct_fields(
        encoded, map_chunks(lambda: kernel, "decoded string", "ids")
    )
