"""Queries that run each operator on a directory's full ``documents`` or ``embeddings`` table, with texts hashed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import bpe, packing, pii, secret_scan
from cardlake.llm.de_bruijn import remove_repeated_passages
from cardlake.llm.fill_in_middle import InfillingConfig, fill_in_middle
from cardlake.llm.language import fit_language_model, identify_language, is_held_out
from cardlake.llm.minhash import MinHash, near_duplicates
from cardlake.llm.projection_forest import nearest_neighbours
from cardlake.llm.run_length_index import count_repeated_words, remove_repeated_bytes
from cardlake.llm.subspace_join import near_duplicate_vectors
from cardlake.llm.vocabulary import Vocabulary
from cardlake.sources.scans import scan_table
from cardlake.storage import work_folder


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "documents").select("doc_id", "text")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def _build_span_report(
    findings_df: DataFrame, kinds: Iterable[str], base_spans: Column, spans: Column
) -> DataFrame:
    counts = (
        F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    )
    return findings_df.select(
        "doc_id",
        *counts,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        scan_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each piece."""
    pieces_df = packing.split_into_pieces(_read_texts(spark, data_dir), Vocabulary())
    return packing.pack(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII entities by kind, along with any disclosing terms."""
    entity_spans = F.concat(*map(_filter_spans_by_kind, pii.ENTITY_PATTERNS))
    return _build_span_report(
        pii.sanitize(_read_texts(spark, data_dir)),
        pii.ENTITY_PATTERNS,
        entity_spans,
        F.concat(entity_spans, _filter_spans_by_kind(pii.TERM_KIND)),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets found in each document by an initial scan with an empty ledger."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    findings_df = secret_scan.scan_secrets(
        _read_texts(spark, data_dir), work_folder(spark, "ledger")
    )
    return _build_span_report(
        findings_df, kinds, _filter_spans_by_kind(*kinds), F.col("spans")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is a multiple of 50."""
    embeddings = scan_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(F.col("vec_id") % 50 == 0), embeddings, k=5
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once and summarize each document's remaining text.

    A passage of short words can fall below that length, so ``n_repeated_words`` also counts the words of each document
    that lie in repeated 50-word passages.
    """
    docs = _read_texts(spark, data_dir)
    digests_df = remove_repeated_bytes(docs, window=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    word_counts_df = count_repeated_words(docs, window=50).hint("shuffle_hash")
    return digests_df.join(word_counts_df, "doc_id", "left").fillna(
        0, "n_repeated_words"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents not marked ``held_out``."""
    docs = scan_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", is_held_out(F.col("doc_id")))
    model = fit_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    docs = _read_texts(spark, data_dir)
    vocabulary = Vocabulary()
    encoded_df = bpe.encode(
        docs, vocabulary, bpe.build_lexicon(docs, vocabulary), round_trip=True
    )
    digests = (
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows after their first occurrence and summarize each document's remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned_df = remove_repeated_passages(_read_texts(spark, data_dir), window=20)
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on four-word shingles."""
    return near_duplicates(
        _read_texts(spark, data_dir), MinHash(shingle_words=4, threshold=0.8)
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fill-in-the-middle examples split at code point boundaries, and hash the output and the restored text."""
    config = InfillingConfig()
    return fill_in_middle(_read_texts(spark, data_dir), config).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(config.restore(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )
