"""Near-duplicate detection for embeddings, using an exact similarity join on low-dimensional subspaces.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. This distance budget is split
across blocks of coordinates in proportion to their size: by the pigeonhole principle, a similar pair is within budget
in at least one block. A random rotation first spreads the distance evenly across blocks to reduce false positives.

Each block is a range join over a grid. A vector is assigned to its home cell and replicated to the higher-numbered
cells within range. Candidates are verified on the full vectors in the task that finds them, and are counted only in
the first matching block. Combining the blocks therefore needs no shuffle of pairs: tasks return link counts and only
the edges needed to compute connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.frames import deduplicate_by_id, map_chunks, with_struct_fields
from cardlake.llm.stars import find_connected_components
from cardlake.llm.tiles import TilePairs, compare_in_tiles, explode_into_passes
from cardlake.llm.vectors import (
    vector_digest,
    random_rotation,
    sample_vectors,
    normalize_rows,
    vectors_by_dimension,
)
from cardlake.operators.joins import lookup
from cardlake.session import create_empty_df
from cardlake.storage import WorkTables

TILE_ELEMENTS = 2**21
# Cell boundaries are quantiles of a sample of this size. This only affects load balancing, not the result.
SAMPLE_SIZE = 4096
# Tolerances that cover rounding error: double precision for the budgets, single precision for the coarse filters.
_EXACT_SLACK, _COARSE_SLACK = 1e-9, 1e-5
_STRIP_ROWS = 64
_BUCKET_ASSIGNMENTS_SCHEMA = "places array<struct<bucket: long, probe: boolean>>"


def _within_squared_distance(
    left: np.ndarray, right: np.ndarray, budget: float
) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(
        axis=1
    ) - 2 * left @ right.T <= budget


@dataclass(frozen=True)
class Subspaces:
    """Per-block projections (``rotations``), squared distance limits (``budgets``) and cell boundaries (``cuts``)."""

    threshold: float
    rotations: list[np.ndarray]
    budgets: list[float]
    cuts: list[list[np.ndarray]]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        block_size: int,
        grid_depth: int,
        seed: int,
    ) -> Subspaces:
        dimension = sample.shape[1]
        rotation = random_rotation(dimension, np.random.default_rng(seed))
        rotations = np.array_split(rotation, math.ceil(dimension / block_size), axis=1)
        budgets = [
            (2 - 2 * threshold) * block.shape[1] / dimension + _EXACT_SLACK
            for block in rotations
        ]
        cuts = []
        for block in rotations:
            intervals = [
                2 ** len(range(axis, grid_depth, block.shape[1]))
                for axis in range(min(grid_depth, block.shape[1]))
            ]
            cuts.append(
                [
                    np.quantile(sample @ block[:, axis], np.arange(1, n) / n)
                    for axis, n in enumerate(intervals)
                ]
            )
        return cls(threshold, rotations, budgets, cuts)

    def places(self, vectors: pa.Array) -> dict:
        """Assign each vector, per block, to its home cell (as a ``probe``) and to higher-numbered cells in range."""
        unit_vectors = normalize_rows(vectors)
        block_assignments = []
        for block, (rotation, budget, cuts) in enumerate(
            zip(self.rotations, self.budgets, self.cuts, strict=True)
        ):
            row = np.arange(len(unit_vectors))
            home_cell = np.zeros(len(unit_vectors), np.int64)
            cell = home_cell.copy()
            sq_distance = np.zeros(len(unit_vectors))
            for values, axis_cuts in zip(
                (unit_vectors @ rotation).T, cuts, strict=False
            ):
                lower = np.append(-np.inf, axis_cuts)
                upper = np.append(axis_cuts, np.inf)
                sq_gaps = (
                    np.maximum(
                        np.maximum(lower - values[:, None], values[:, None] - upper), 0
                    )
                    ** 2
                )
                in_range, interval = np.nonzero(
                    sq_distance[:, None] + sq_gaps[row] <= budget + _COARSE_SLACK
                )
                row = row[in_range]
                cell = cell[in_range] * len(lower) + interval
                sq_distance = sq_distance[in_range] + sq_gaps[row, interval]
                home_cell = home_cell * len(lower) + np.searchsorted(axis_cuts, values)
            mask = cell >= home_cell[row]
            block_assignments.append(
                (
                    row[mask],
                    cell[mask] * len(self.rotations) + block,
                    (cell == home_cell[row])[mask],
                )
            )
        rows, buckets, is_probe = (
            np.concatenate(column) for column in zip(*block_assignments, strict=True)
        )
        order = np.argsort(rows, kind="stable")
        assignments = arrays.struct_array(bucket=buckets[order], probe=is_probe[order])
        return {
            "places": arrays.list_array(
                assignments, arrays.lengths_to_offsets(np.bincount(rows))
            )
        }

    def _candidates(
        self, left: np.ndarray, right: np.ndarray, block: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sweep along one axis and yield, per strip, the left and right row indices that have a candidate in range."""
        budget = self.budgets[block] + _COARSE_SLACK
        left = left @ self.rotations[block]
        right = right @ self.rotations[block]
        left_order = np.argsort(left[:, -1])
        right_order = np.argsort(right[:, -1])
        left, right = left[left_order], right[right_order]
        # Append two coordinates so that the dot product is non-negative iff the squared distance is within budget.
        left_aug = np.column_stack(
            [left, np.ones(len(left)), (budget - (left**2).sum(axis=1)) / 2]
        ).astype(np.float32)
        right_aug = np.column_stack(
            [right, -(right**2).sum(axis=1) / 2, np.ones(len(right))]
        ).astype(np.float32)
        sweep_keys = right[:, -1].copy()
        for start in range(0, len(left), _STRIP_ROWS):
            strip = slice(start, start + _STRIP_ROWS)
            low, high = np.searchsorted(
                sweep_keys,
                [left[start, -1] - budget**0.5, left[strip][-1, -1] + budget**0.5],
            )
            in_range = left_aug[strip] @ right_aug[low:high].T >= 0
            if len(rows := np.flatnonzero(in_range.any(axis=1))):
                yield left_order[start + rows], right_order[
                    low + np.flatnonzero(in_range[rows].any(axis=0))
                ]

    def _links(self, left: np.ndarray, right: np.ndarray, block: int) -> np.ndarray:
        """Return a mask of the similar pairs that are within budget in this block but in no earlier block."""
        is_linked = left @ right.T >= self.threshold
        for index, (rotation, budget) in enumerate(
            zip(self.rotations[: block + 1], self.budgets, strict=False)
        ):
            if is_linked.any():
                is_linked &= _within_squared_distance(
                    left @ rotation, right @ rotation, budget
                ) == (index == block)
        return is_linked

    def join_tiles(self, pairs: TilePairs) -> Iterator[dict]:
        """For each tile pair, yield every linked vector's count of ``links`` and the ``lowest`` id connected to it."""
        for left, right, is_same_tile in pairs:
            block = left["bucket"][0].as_py() % len(self.rotations)
            batch = pa.concat_batches([left, right])
            ids = batch["vec_id"].to_numpy()
            copies = batch["copies"].to_numpy()
            unit_vectors = normalize_rows(batch["embedding"])
            link_counts = np.zeros(len(ids), np.int64)
            min_ids = ids.copy()
            for rows, columns in self._candidates(
                unit_vectors[: len(left)], unit_vectors[len(left) :], block
            ):
                columns = columns + len(left)
                is_linked = self._links(
                    unit_vectors[rows], unit_vectors[columns], block
                )
                if is_same_tile:
                    is_linked &= ids[rows, None] < ids[columns]
                if is_linked.any():
                    link_counts[rows] += is_linked @ copies[columns]
                    link_counts[columns] += copies[rows] @ is_linked
                    i, j = np.nonzero(
                        is_linked & (min_ids[rows, None] != min_ids[columns])
                    )
                    high, low = arrays.spanning_edges(
                        min_ids[rows[i]], min_ids[columns[j]]
                    )
                    if len(high):
                        positions = np.searchsorted(high, min_ids).clip(
                            max=len(high) - 1
                        )
                        min_ids = np.where(
                            high[positions] == min_ids, low[positions], min_ids
                        )
            yield {
                "vec_id": ids[link_counts > 0],
                "links": link_counts[link_counts > 0],
                "lowest": min_ids[link_counts > 0],
            }


def _cluster_similar_vectors(
    vectors: DataFrame,
    subspaces: Subspaces,
    vectors_per_tile: int,
    total_elements: int,
    work: WorkTables,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for same-dimension vectors with ``total_elements`` values."""
    vectors = vectors.withColumn("content", vector_digest(F.col("embedding")))
    distinct_df = vectors.groupBy("content").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    bucketed_df = work.table(
        with_struct_fields(
            distinct_df,
            map_chunks(
                lambda: subspaces.places, _BUCKET_ASSIGNMENTS_SCHEMA, "embedding"
            ),
        )
    )
    passes = explode_into_passes(
        bucketed_df.drop("content"), len(subspaces.rotations), 8 * total_elements
    )
    schema = "vec_id long, links long, lowest long"
    matches_df = compare_in_tiles(
        passes,
        "vec_id",
        F.lit(1 / vectors_per_tile),
        subspaces.join_tiles,
        schema,
        work,
    )
    edges = (
        matches_df.where(F.col("lowest") < F.col("vec_id"))
        .select("vec_id", "lowest")
        .toDF("high", "low")
    )
    components = find_connected_components(edges).withColumnRenamed("node", "vec_id")

    link_counts_df = bucketed_df.join(
        matches_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
        "vec_id",
        "left",
    )
    by_content_df = link_counts_df.join(components, "vec_id", "left").select(
        "content",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return lookup(vectors.drop("embedding"), by_content_df, ["content"], "inner").drop(
        "content"
    )


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_size: int = 8,
    tile_numbers: int = TILE_ELEMENTS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Every pair with cosine similarity at least ``threshold`` is linked. ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` flags the vector with that id.
    Identical vectors are deduplicated before the join. The parameters other than ``threshold`` only affect performance.

    Only vectors of the same dimension are compared. A vector has no links if it is null, empty or zero, or has a null
    or non-finite element. Rows with a null id are dropped, duplicate ids resolve to the row with the greatest vector,
    other columns are ignored, and empty input gives empty output.
    """
    embeddings = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    clusters_df = create_empty_df(
        embeddings.sparkSession, "vec_id long, n_links long, component_id long"
    )
    with WorkTables(embeddings.sparkSession, "near-duplicate-vectors") as work:
        for dimension, (vectors, count) in vectors_by_dimension(embeddings).items():
            vectors_per_tile = max(tile_numbers // dimension, 1)
            grid_depth = max(math.ceil(math.log2(2 * count / vectors_per_tile)), 0)
            sample = sample_vectors(vectors, count, SAMPLE_SIZE)[1]
            subspaces = Subspaces.fit(sample, threshold, block_size, grid_depth, seed)
            clusters_df = clusters_df.union(
                _cluster_similar_vectors(
                    vectors, subspaces, vectors_per_tile, count * dimension, work
                )
            )
        result = embeddings.join(clusters_df, "vec_id", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return work.result(result).withColumn(
            "kept", F.col("vec_id") == F.col("component_id")
        )
