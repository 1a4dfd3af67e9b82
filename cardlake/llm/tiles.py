"""Tiled pairwise comparison within buckets. Each task gets at most two tiles, and pairs are never materialized."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.frames import map_groups
from cardlake.operators.joins import lookup
from cardlake.storage import WorkTables

# Minimum shuffle size per pass. Anything smaller is not worth the overhead of a separate job.
FEWEST_BYTES_PER_TURN = 2**24

TilePairs = Iterator[tuple[pa.RecordBatch, pa.RecordBatch, bool]]


def explode_into_passes(
    bucketed_df: DataFrame, replication_factor: int, bytes_per_copy: int
) -> list[DataFrame]:
    """Explode ``places`` into one DataFrame per pass, with disjoint buckets, to limit peak shuffle disk usage."""
    num_passes = max(
        min(
            replication_factor,
            replication_factor * bytes_per_copy // FEWEST_BYTES_PER_TURN,
        ),
        1,
    )

    def build_pass(pass_index: int) -> DataFrame:
        assignments = F.filter(
            "places", lambda x: F.pmod(x["bucket"], F.lit(num_passes)) == pass_index
        )
        return bucketed_df.select(
            *bucketed_df.drop("places").columns, F.inline(assignments)
        )

    return list(map(build_pass, range(num_passes)))


def compare_in_tiles(
    passes: Sequence[DataFrame],
    id_column: str,
    tile_fraction: Column,
    kernel: Callable[[TilePairs], Iterator[dict]],
    schema: str,
    work: WorkTables,
    among_probes: bool = True,
) -> DataFrame:
    """Compare each ``probe`` row once with every other row in its ``bucket``. Two non-probe rows are never compared.

    Each row has a long ``bucket`` and a boolean ``probe``; ``tile_fraction`` is the fraction of a tile that it fills.
    ``kernel`` receives ``(probes, others, is_same_tile)`` tuples, with both batches sorted by ``id_column``.
    If ``among_probes`` is false, probes are compared only with non-probe rows. The ``passes`` must have disjoint
    buckets and are shuffled sequentially. The result is materialized in ``work``.
    """
    is_probe = F.col("probe")
    fractions = {
        "_probe_tiles": F.when(is_probe, tile_fraction),
        "_other_tiles": F.when(~is_probe, tile_fraction),
    }
    union_df = reduce(DataFrame.union, passes)
    tile_counts = union_df.groupBy("bucket").agg(
        *(F.ceil(F.sum(col)).alias(name) for name, col in fractions.items())
    )
    tile_counts = tile_counts.fillna(0).where(F.col("_probe_tiles") > 0)
    if not among_probes:
        tile_counts = tile_counts.where(F.col("_other_tiles") > 0)

    # Probe tiles are numbered from 0 upwards and non-probe tiles from -1 downwards.
    probe_tiles = F.col("_probe_tiles")
    other_tiles = F.col("_other_tiles")
    id_hash = F.xxhash64(id_column)
    tile = F.when(is_probe, F.pmod(id_hash, probe_tiles)).otherwise(
        -1 - F.pmod(id_hash, other_tiles)
    )
    probe_partner_tiles = F.sequence(
        -other_tiles, probe_tiles - 1 if among_probes else F.lit(-1)
    )
    partner_tiles = F.when(is_probe, probe_partner_tiles).otherwise(
        F.sequence(F.lit(0), probe_tiles - 1)
    )
    pair_key = {
        "_upper": F.greatest("_tile", "_partner"),
        "_lower": F.least("_tile", "_partner"),
    }

    def split_tile_pairs(groups: Iterator[pa.RecordBatch]) -> TilePairs:
        for group in groups:
            if group["_upper"][0] == group["_lower"][0]:
                yield group, group, True
            elif (
                0
                < (
                    lower_count := pc.sum(
                        pc.equal(group["_tile"], group["_lower"])
                    ).as_py()
                )
                < len(group)
            ):
                yield group[lower_count:], group[:lower_count], False

    def run_pass(pass_df: DataFrame) -> DataFrame:
        replicated_df = lookup(pass_df, tile_counts, ["bucket"], "inner").select(
            *union_df.columns,
            tile.alias("_tile"),
            F.explode(partner_tiles).alias("_partner"),
        )
        tasks_df = replicated_df.withColumns(pair_key).drop("_partner")
        sort_columns = ["_tile", id_column]
        return work.table(
            map_groups(
                tasks_df,
                ["bucket", *pair_key],
                lambda groups: kernel(split_tile_pairs(groups)),
                schema,
                sort_columns,
            )
        )

    tile_counts = work.table(tile_counts)
    return reduce(DataFrame.union, map(run_pass, passes))
