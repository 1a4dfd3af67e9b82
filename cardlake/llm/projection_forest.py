"""Approximate nearest neighbour search with a forest of random projection trees.

Each tree level projects onto one random direction, and each node splits at the median of a bounded sample. Every row is
indexed in one leaf of every tree. A query traverses all trees with a single priority queue, which always expands the
branch it missed by the smallest margin. Rows in the probed leaves are reranked by exact cosine similarity.

The number of leaves to probe depends on the data, so it is calibrated: a sample of queries is answered by brute force,
and the probe count is the point at which they reach the target recall.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm import arrays
from cardlake.llm.frames import deduplicate_by_id, map_chunks, with_struct_fields
from cardlake.llm.tiles import TilePairs, compare_in_tiles, explode_into_passes
from cardlake.llm.vectors import (
    vector_digest,
    random_rotation,
    sample_vectors,
    normalize_rows,
    vectors_by_dimension,
)
from cardlake.operators.dedup import top_n_per_key
from cardlake.session import create_empty_df
from cardlake.storage import WorkTables

TILE_VECTORS = 1024
_SAMPLES_PER_SPLIT = 16
_MAX_BUFFERED_CANDIDATES = 2**19
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ProjectionForest:
    """Random projection trees. Nodes start at 1; n has children 2n and 2n + 1. Leaf n is bucket ``n * trees + tree``."""

    directions: np.ndarray  # Shape (tree, level, coordinate)
    medians: (
        np.ndarray
    )  # Shape (tree, level); fallback split for nodes too deep to fit from the sample
    splits: np.ndarray  # Shape (tree, node)

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        sample = np.unique(sample, axis=0)
        rng = np.random.default_rng(seed)
        dimension = sample.shape[1]
        rotations = [
            random_rotation(dimension, rng)
            for _ in range(trees * depth // dimension + 1)
        ]
        directions = np.concatenate(rotations)[: trees * depth].reshape(
            trees, depth, dimension
        )
        projections = directions @ sample.T
        fitted_depth = min(depth, (len(sample) // _SAMPLES_PER_SPLIT).bit_length())
        splits = np.zeros((trees, 2**fitted_depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for values in projections[tree, :fitted_depth]:
                for node in np.unique(nodes):
                    splits[tree, node] = np.median(values[nodes == node])
                nodes = 2 * nodes + (values > splits[tree, nodes])
        return cls(directions, np.median(projections, axis=2), splits)

    def leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in each tree."""
        trees = np.arange(len(self.directions))
        nodes = np.ones((len(unit_vectors), len(trees)), np.int64)
        for level in range(self.directions.shape[1]):
            split = (
                self.splits[trees, nodes]
                if 2**level < self.splits.shape[1]
                else self.medians[:, level]
            )
            nodes = 2 * nodes + (unit_vectors @ self.directions[:, level].T > split)
        return nodes * len(trees) + trees

    def visit(self, unit: np.ndarray) -> Iterator[int]:
        """Yield all buckets in best-first order. A branch costs the sum of the margins of the splits it crosses.

        Trees whose splits lie far from the query start at a lower cost, as they are the least likely to separate it
        from a neighbour.
        """
        projections = self.directions @ unit
        tree_bonuses = np.abs(projections - self.medians).sum(axis=1) / 2
        (trees, depth), projections = projections.shape, projections.tolist()
        queue = sorted(
            (-bonus, tree, 1) for tree, bonus in enumerate(tree_bonuses.tolist())
        )
        while queue:
            cost, tree, node = heapq.heappop(queue)
            for level in range(node.bit_length() - 1, depth):
                split = (
                    self.splits.item(tree, node)
                    if node < self.splits.shape[1]
                    else self.medians.item(tree, level)
                )
                margin = projections[tree][level] - split
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node * trees + tree


def _top_k_neighbours(
    blocks: Iterable[tuple[np.ndarray, np.ndarray, pa.RecordBatch]], k: int
) -> Iterator[dict]:
    """Yield the top ``k`` candidates per query from blocks of (query ids, query unit vectors, rows sorted by id)."""

    def merge_top_k(buffer: list) -> dict:
        query_ids, ids, scores = (
            np.concatenate(column) for column in zip(*buffer, strict=True)
        )
        order = np.lexsort((ids, -scores, query_ids))
        order = order[arrays.run_starts(query_ids[order], ids[order])]
        order = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        return {
            "query_id": query_ids[order],
            "vec_id": ids[order],
            "score": scores[order],
        }

    buffer, num_buffered = [], 0
    for query_ids, query_vectors, rows in blocks:
        ids = rows["vec_id"].to_numpy()
        # Unlike a matrix product, einsum uses a fixed summation order, so identical vectors get identical scores.
        scores = np.einsum(
            "id,jd->ij", query_vectors, normalize_rows(rows["embedding"])
        )
        top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
        query_idx, rank = np.nonzero(ids[top_idx] != query_ids[:, None])
        buffer.append(
            (
                query_ids[query_idx],
                ids[top_idx[query_idx, rank]],
                scores[query_idx, top_idx[query_idx, rank]],
            )
        )
        if (num_buffered := num_buffered + len(query_idx)) > _MAX_BUFFERED_CANDIDATES:
            yield merge_top_k(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield merge_top_k(buffer)


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated_df = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def leaves_for_recall(
    forest: ProjectionForest,
    vectors: DataFrame,
    query_sample: tuple[np.ndarray, np.ndarray],
    k: int,
    recall: float,
) -> int:
    """Return the number of leaves that ``query_sample`` (ids, unit vectors) must probe to reach ``recall``."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = ((*query_sample, batch.sort_by("vec_id")) for batch in batches)
        return map(pa.RecordBatch.from_pydict, _top_k_neighbours(blocks, k))

    ground_truth_df = F.broadcast(
        _rank_candidates(vectors.mapInArrow(brute_force_search, _CANDIDATES_SCHEMA), k)
    )
    neighbours = (
        vectors.join(ground_truth_df, "vec_id")
        .select("query_id", "embedding")
        .toArrow()
    )
    if not len(neighbours):
        return 1
    buckets = forest.leaves(normalize_rows(neighbours["embedding"].combine_chunks()))
    query_ids = neighbours["query_id"].to_numpy()
    probe_counts = []
    for query_id, query_vector in zip(*query_sample, strict=True):
        pending, probes = [
            set(leaf_ids) for leaf_ids in buckets[query_ids == query_id].tolist()
        ], enumerate(forest.visit(query_vector), 1)
        while pending:
            num_probes, bucket = next(probes)
            probe_counts += [num_probes for leaf_ids in pending if bucket in leaf_ids]
            pending = [leaf_ids for leaf_ids in pending if bucket not in leaf_ids]
    return int(np.quantile(probe_counts, recall, method="higher"))


def _search_leaves(
    queries: DataFrame,
    vectors: DataFrame,
    forest: ProjectionForest,
    num_probes: int,
    k: int,
    work: WorkTables,
) -> DataFrame:
    """Return each query's top candidates from the tiles of its first ``num_probes`` leaves."""
    trees, _, dimension = forest.directions.shape

    def assign_buckets(rows: pa.Array) -> dict:
        return {
            "buckets": arrays.list_array(
                forest.leaves(normalize_rows(rows)).ravel(),
                np.arange(len(rows) + 1) * trees,
            )
        }

    def probe_buckets(rows: pa.Array) -> dict:
        return {
            "buckets": pa.array(
                [
                    list(islice(forest.visit(unit), num_probes))
                    for unit in normalize_rows(rows)
                ]
            )
        }

    def rerank(pairs: TilePairs) -> Iterator[dict]:
        return _top_k_neighbours(
            (
                (left["vec_id"].to_numpy(), normalize_rows(left["embedding"]), right)
                for left, right, _ in pairs
            ),
            k,
        )

    def with_buckets(df: DataFrame, kernel, is_probe: bool) -> DataFrame:
        bucketed_df = with_struct_fields(
            df, map_chunks(lambda: kernel, "buckets array<long>", "embedding")
        )
        assignments = F.transform(
            "buckets",
            lambda bucket: F.struct(
                bucket.alias("bucket"), F.lit(is_probe).alias("probe")
            ),
        )
        return bucketed_df.select("vec_id", "embedding", assignments.alias("places"))

    # Ties are broken by the smaller id, so only the first k + 1 copies of a vector can ever be a query's neighbours.
    hashed_df = vectors.withColumn("content", vector_digest(F.col("embedding")))
    eligible_df = top_n_per_key(hashed_df, ["content"], ["vec_id"], k + 1, "copy")
    combined_df = work.table(
        with_buckets(eligible_df, assign_buckets, False).union(
            with_buckets(queries, probe_buckets, True)
        )
    )
    passes = explode_into_passes(
        combined_df, trees, 4 * combined_df.count() * dimension
    )
    return compare_in_tiles(
        passes,
        "vec_id",
        F.lit(1 / TILE_VECTORS),
        rerank,
        _CANDIDATES_SCHEMA,
        work,
        among_probes=False,
    )


def nearest_neighbours(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    trees: int = 16,
    leaf_size: int = 256,
    sample_size: int = 8192,
    trial_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    Splits are fitted on ``sample_size`` rows and the probe count is calibrated on ``trial_queries`` queries; all rows
    are indexed. The row with the query's own id is excluded, and ties are broken by the smaller id.

    A query is compared only with vectors of the same dimension. In both inputs, a vector is skipped if it is null,
    empty or zero, or has a null or non-finite component. Rows with a null id are dropped, duplicate ids keep the row
    with the greatest vector, and other columns are ignored. Empty input gives empty output.
    """
    spark = embeddings.sparkSession
    queries_by_dim, vectors_by_dim = (
        vectors_by_dimension(
            deduplicate_by_id(df.select("vec_id", "embedding"), "vec_id", "embedding")
        )
        for df in (queries, embeddings)
    )
    candidates_df = create_empty_df(spark, _CANDIDATES_SCHEMA)
    with WorkTables(spark, "neighbours") as work:
        for dimension in sorted(queries_by_dim.keys() & vectors_by_dim.keys()):
            vectors_df, count = vectors_by_dim[dimension]
            depth = max(math.ceil(math.log2(count / max(leaf_size, 4 * k))), 0)
            forest = ProjectionForest.fit(
                sample_vectors(vectors_df, count, sample_size)[1], trees, depth, seed
            )
            query_sample = sample_vectors(*queries_by_dim[dimension], trial_queries)
            num_probes = max(
                leaves_for_recall(forest, vectors_df, query_sample, k, recall), trees
            )
            candidates_df = candidates_df.union(
                _search_leaves(
                    queries_by_dim[dimension][0],
                    vectors_df,
                    forest,
                    num_probes,
                    k,
                    work,
                )
            )
        return work.result(_rank_candidates(candidates_df, k))
