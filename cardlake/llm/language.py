"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled documents. At inference, each text is split into windows that
are scored in batches, and the per-byte language probabilities are mean-pooled over the whole document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm import arrays, gru
from cardlake.llm.frames import map_chunks, with_struct_fields
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

UNDETERMINED = "und"
WINDOW_BYTES = 64
_WINDOWS_PER_STEP = 512
_WINDOWS_PER_UPDATE = 96
_SCORE_STEPS = 10_000


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        positions < ends[:, None], data.take(positions, mode="clip"), np.int16(gru.PAD)
    )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the holdout set, the third of the documents reserved for measuring accuracy."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False)
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: gru.Weights | None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes. Empty texts get zeros."""
        data, offsets = arrays.bytes_of(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * arrays.ranges(
            np.zeros_like(window_counts), window_counts
        )
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_STEP):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
            windows = _extract_windows(
                data, starts[batch], offsets[text_indices[batch] + 1]
            )
            probabilities = (
                gru.predict_position_probabilities(self.weights, windows)
                * (windows.T != gru.PAD)[:, None]
            )
            np.add.at(sums, text_indices[batch], probabilities.sum(axis=0).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, texts: pa.Array) -> dict:
        pooled = self.pooled(texts)
        best = np.where(pooled.any(axis=1), pooled.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": pooled.max(axis=1).clip(0, 1),
        }


def fit_language_model(
    labelled_df: DataFrame,
    max_per_language: int = 1000,
    sample_size: int = 50_000,
    units: int = 16,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on up to ``max_per_language`` documents per ``lang`` and ``sample_size`` documents in total.

    Documents are sampled by a hash of their id, skipping those with a null ``lang`` or no letters. Each training
    window starts at a random offset in the full text of a sampled document, and languages are sampled uniformly.
    Returns a model with no languages if there are no usable examples. Raises ``ValueError`` if there are more
    languages than ``sample_size``.
    """
    spark = labelled_df.sparkSession
    rng = np.random.default_rng(seed)
    examples = labelled_df.where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).select("doc_id", "text", "lang")
    with WorkTables(spark, "languages") as work:
        doc_counts = work.table(
            examples.groupBy("lang").agg(F.count("*").alias("documents"))
        )
        if not (language_count := doc_counts.count()):
            return LanguageModel([], None)
        if not (quota := min(max_per_language, sample_size // language_count)):
            raise ValueError(
                f"A sample of {sample_size} documents cannot show {language_count} languages."
            )
        # Downsample each language to about twice its quota before the shuffle, however many documents it has.
        id_hash = F.xxhash64("doc_id", F.lit(seed))
        pool = lookup(
            examples,
            doc_counts,
            ["lang"],
            "inner",
            F.pmod(id_hash, "documents") < 2 * quota + 20,
        )
        ranked = pool.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy(id_hash, "text"))
            - 1,
        )
        sample = work.table(
            ranked.where(F.col("rank") < quota).select(
                "lang", "rank", F.col("text").cast("binary")
            )
        )
        languages, counts = map(
            np.array,
            zip(*sorted(sample.groupBy("lang").count().collect()), strict=True),
        )

        labels = rng.integers(len(languages), size=steps * _WINDOWS_PER_UPDATE)
        window_specs = {"lang": languages[labels], "rank": rng.integers(counts[labels])}
        window_specs |= {
            "number": np.arange(len(labels)),
            "place": rng.random(len(labels)),
        }
        window = F.substring(
            "text", 1 + (F.col("place") * F.length("text")).cast("int"), WINDOW_BYTES
        ).alias("window")
        specs_df = F.broadcast(spark.createDataFrame(pa.table(window_specs)))
        window_table = (
            sample.join(specs_df, ["lang", "rank"])
            .select("number", window)
            .toArrow()
            .sort_by("number")
        )

    data, offsets = arrays.bytes_of(window_table["window"].combine_chunks())
    batches = zip(
        np.split(_extract_windows(data, offsets[:-1], offsets[1:]), steps),
        np.split(labels, steps),
        strict=True,
    )
    weights = gru.train(
        gru.Weights.random(units, len(languages), rng),
        batches.__next__,
        steps,
        rate=0.05,
    )
    return LanguageModel(languages.tolist(), weights)


def calibrate_score_threshold(predictions: DataFrame, max_drop_rate: float) -> float:
    """Return the highest ``score`` threshold that drops at most ``max_drop_rate`` of the correctly predicted rows.

    Pass predictions for held-out documents. Scores fall as languages become more numerous and more similar, so no
    fixed threshold suits every model. The threshold comes from a histogram of all rows where ``lang_pred`` equals
    ``lang``, and is 0 if there are none.
    """
    correct = predictions.where(F.col("lang_pred") == F.col("lang"))
    histogram = sorted(
        correct.groupBy(F.floor(F.col("score") * _SCORE_STEPS)).count().collect()
    )
    drop_budget = max_drop_rate * sum(count for _, count in histogram)
    for score_bin, count in histogram:
        if (drop_budget := drop_budget - count) < 0:
            return score_bin / _SCORE_STEPS
    return 0.0


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its mean probability ``score``, based only on ``text``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Texts are never truncated, and ties are broken alphabetically. Each row is scored independently, regardless of its
    id. Existing ``lang_pred`` and ``score`` columns are overwritten and other columns pass through. Empty input gives
    empty output.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    valid_text = F.when(_has_letter(F.col("text")), F.col("text"))
    return with_struct_fields(
        docs,
        map_chunks(
            lambda: model.predict,
            "lang_pred string, score double",
            valid_text,
            chunk_bytes=2**21,
        ),
    )
