"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is materialized as Parquet, so it runs once and losing an executor does not recompute earlier stages. All
stages but the last preserve their input columns. Null and empty texts, texts of any length, duplicate rows and empty
tables are handled as documented by each stage's operator. From the second stage on, IDs are unique and non-null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import packing, pii, secret_scan
from cardlake.llm.de_bruijn import remove_repeated_passages
from cardlake.llm.frames import hint_hash_join, unique_column_name, deduplicate_by_id
from cardlake.llm.language import (
    calibrate_score_threshold,
    fit_language_model,
    identify_language,
    is_held_out,
)
from cardlake.llm.minhash import near_duplicates
from cardlake.llm.vocabulary import Vocabulary
from cardlake.operators.shape import named
from cardlake.sources.scans import scan_table
from cardlake.storage import WorkTables, materialize, releasing_work_tables

# Maximum fraction of correctly classified documents that the language filter may drop.
LANGUAGE_LOSS_RATE = 0.001
# Upper bound on the calibrated threshold: a text that mixes two languages still reaches this score and must be kept.
LANGUAGE_SCORE_THRESHOLD = 0.35
PASSAGE_WORDS = 50


def _pack_row_struct(docs: DataFrame) -> tuple[DataFrame, str]:
    """Select ``doc_id``, ``text`` and a struct of all non-text columns, so operator output cannot overwrite them."""
    struct_col = unique_column_name(docs, "_row")
    return (
        docs.select(
            "doc_id", "text", F.struct("*").dropFields("text").alias(struct_col)
        ),
        struct_col,
    )


def _unpack_row_struct(
    result_df: DataFrame, struct_col: str, docs: DataFrame, text_col: str
) -> DataFrame:
    """Restore the columns of ``docs``, with the updated text and its length."""
    overrides = {"text": F.col(text_col)} | (
        {} if text_col == "text" else {"n_chars": F.length(text_col)}
    )
    columns = {
        field.name: overrides.get(field.name, F.col(struct_col)[field.name]).cast(
            field.dataType
        )
        for field in docs.schema
    }
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    loss_rate: float = LANGUAGE_LOSS_RATE,
) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop any with no letters or no recognisable language.

    The score threshold is calibrated to drop at most ``loss_rate`` of the correctly classified held-out documents.
    Without labels no classifier can be trained, so only documents with no letters are dropped. Null and empty texts
    are always dropped, and long texts are scored in full. Duplicate rows and null IDs get no special handling.
    """
    model = fit_language_model(docs.where(~is_held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    held_out_df = docs.where(
        is_held_out(F.col("doc_id")) & F.col("lang").isNotNull()
    ).select("text", "lang")
    min_score = min(
        calibrate_score_threshold(identify_language(held_out_df, model), loss_rate),
        LANGUAGE_SCORE_THRESHOLD,
    )
    texts_df, struct_col = _pack_row_struct(docs)
    identified_df = identify_language(texts_df, model).where(
        (F.col("score") > 0) & (F.col("score") >= min_score)
    )
    return _unpack_row_struct(identified_df, struct_col, docs, "text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Null and empty texts match nothing and are kept, and long texts are compared in full. For duplicate IDs, the row
    with the greatest text is kept; rows with a null ID are dropped.
    """
    docs = deduplicate_by_id(docs)
    duplicates_df = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(hint_hash_join(duplicates_df), "doc_id", "left_anti").select(
        *map(named, docs.columns)
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 50 or more words, and drop documents left empty as a result.

    Null texts are kept as empty strings, and long texts are scanned in full. For duplicate IDs, the row with the
    greatest text is kept; rows with a null ID are dropped.
    """
    texts_df, struct_col = _pack_row_struct(docs)
    cleaned_df = remove_repeated_passages(texts_df, PASSAGE_WORDS)
    all_words_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    return _unpack_row_struct(
        cleaned_df.where(~all_words_removed), struct_col, docs, "kept_text"
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask protected entities, the terms that disclose them, and secrets. No document is dropped for its content.

    Null texts become empty strings, and long texts are scanned in full. For duplicate IDs, the row with the greatest
    text is kept; rows with a null ID are dropped.
    """
    texts_df, struct_col = _pack_row_struct(docs)
    return _unpack_row_struct(
        pii.sanitize(texts_df, secrets=secret_scan.RULES),
        struct_col,
        docs,
        "sanitized_text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence of up to 4,096 tokens.

    A null or empty text yields only the end token, and a long text is split into pieces. For duplicate IDs, the row
    with the greatest text is packed. Rows with a null ID are dropped, as are all other input columns.
    """
    return packing.pack(
        packing.split_into_pieces(docs, Vocabulary()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's table is retained."""
    docs = scan_table(spark, sf_dir, "documents")
    with WorkTables(spark, "corpus") as work_tables:
        for _, stage in STAGES[:-1]:
            with releasing_work_tables():
                docs = work_tables.table(stage(spark, docs, sf_dir))
        with releasing_work_tables():
            return materialize(
                STAGES[-1][1](spark, docs, sf_dir), "sequences", keep=True
            )
