"""Shared utilities for the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXTRA_SAMPLES = 100


def vectors_by_dimension(embeddings: DataFrame) -> dict[int, tuple[DataFrame, int]]:
    """Map each dimension to its finite, non-zero vectors and their count. Cosine similarity needs equal dimensions."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = embeddings.select("vec_id", "embedding").where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )
    counts = sorted(valid_df.groupBy(F.size("embedding")).count().collect())
    return {
        dimension: (valid_df.where(F.size("embedding") == dimension), count)
        for dimension, count in counts
    }


def vector_digest(vector: Column) -> Column:
    """Return a SHA-256 digest of the vector, for identifying exact duplicates."""
    return F.unhex(F.sha2(vector.cast("string"), 256))


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of the same dimension in double precision. Each row's result is independent of the rest."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and unit vectors of up to ``sample_size`` of the ``row_count`` rows, sampled by id hash."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(row_count))
    # Filter first so that the limit does not collect sample_size rows from every partition.
    sample = (
        vectors.where(id_hash < 2 * sample_size + _EXTRA_SAMPLES)
        .orderBy(id_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return sample["vec_id"].to_numpy(), normalize_rows(
        sample["embedding"].combine_chunks()
    )


def random_rotation(dimension: int, rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
