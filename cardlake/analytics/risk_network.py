"""Fraud risk propagation over the bipartite graph of cards and merchants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.labels import UNKNOWN
from cardlake.operators.joins import ROWS_PER_SALT_BUCKET, lookup
from cardlake.plans.cards import CARD_KEY
from cardlake.session import estimate_size_bytes, estimate_task_count
from cardlake.storage import materialize, releasing_work_tables

MERCHANT_KEY = ("merchant_name",)
# Approximate ratio of the edges' in-memory size to their Parquet size.
EDGE_EXPANSION = 8


class _PartitionedEdges:
    """Graph edges, salted and partitioned for joining to either card or merchant risk scores.

    The edges of a high-degree node are split into salt buckets, and its risk score is replicated to each bucket.
    ``pieces`` names the column holding the bucket count. The edges are repartitioned once and persisted, so each
    iteration shuffles only the risk scores.
    """

    def __init__(
        self,
        edges: DataFrame,
        node_key: Sequence[str],
        neighbor_key: Sequence[str],
        pieces: str,
        tasks: int,
    ):
        self.node, self.pieces = list(node_key), pieces
        salt = F.pmod(F.xxhash64(*neighbor_key), F.col(pieces)).cast("int")
        self.edges = (
            edges.withColumn("piece", salt)
            .repartition(tasks, *node_key, "piece")
            .persist()
        )

    def average(self, contributions_df: DataFrame, value: Column) -> DataFrame:
        """Compute each node's ``risk`` as the sum of ``value`` over its edges divided by its transaction count."""
        return contributions_df.groupBy(*self.node, self.pieces).agg(
            (F.sum(value) / F.sum("rows")).alias("risk")
        )

    def attach(self, risks_df: DataFrame) -> DataFrame:
        """Join each node's ``risk`` to its edges on the salted node key."""
        exploded_salt = F.explode(F.sequence(F.lit(0), F.col(self.pieces) - 1)).alias(
            "piece"
        )
        return self.edges.join(
            risks_df.select(*self.node, "risk", exploded_salt), [*self.node, "piece"]
        )


def _build_partitioned_edges(
    transactions: DataFrame, edges_per_piece: int
) -> tuple[_PartitionedEdges, _PartitionedEdges]:
    """Build card-merchant edges with ``rows`` and ``fraud_rows`` counts, partitioned by card and by merchant."""
    grouped = transactions.where(F.col("merchant_name") != UNKNOWN).groupBy(
        *CARD_KEY, *MERCHANT_KEY
    )
    counts_df = grouped.agg(
        F.count("*").alias("rows"), F.count_if("is_fraud").alias("fraud_rows")
    )
    edges = materialized_df = materialize(counts_df, "risk-edges")
    for key, name in ((CARD_KEY, "card_pieces"), (MERCHANT_KEY, "merchant_pieces")):
        buckets_df = materialized_df.groupBy(*key).agg(
            F.ceil(F.count("*") / edges_per_piece).cast("int").alias(name)
        )
        edges = lookup(
            edges, buckets_df.where(F.col(name) > 1), key, sized_by=materialized_df
        ).fillna(1, name)

    tasks = estimate_task_count(
        materialized_df.sparkSession,
        EDGE_EXPANSION * estimate_size_bytes(materialized_df),
    )
    by_card = _PartitionedEdges(edges, CARD_KEY, MERCHANT_KEY, "card_pieces", tasks)
    return by_card, _PartitionedEdges(
        edges, MERCHANT_KEY, CARD_KEY, "merchant_pieces", tasks
    )


@releasing_work_tables()
def merchant_risk(
    transactions: DataFrame,
    iterations: int = 10,
    edges_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Return each merchant's risk score (0 to 1), card count and transaction count.

    Each card's risk is initialized to its fraud rate. Each iteration sets a merchant's risk to the mean risk of its
    cards, then sets a card's risk to half its fraud rate plus half the mean risk of its merchants. Means are weighted
    by transaction count.
    """
    by_card, by_merchant = _build_partitioned_edges(transactions, edges_per_piece)
    weighted_risk = F.col("rows") * F.col("risk")
    try:
        card_risks = by_card.average(by_card.edges, F.col("fraud_rows"))
        for _ in range(iterations - 1):
            merchant_risks = by_merchant.average(
                by_card.attach(card_risks), weighted_risk
            )
            card_risks = by_card.average(
                by_merchant.attach(merchant_risks),
                (F.col("fraud_rows") + weighted_risk) / 2,
            )
            card_risks = materialize(card_risks, "card-risks")
        aggs = [
            (F.sum(weighted_risk) / F.sum("rows")).alias("risk"),
            F.count("*").alias("card_count"),
            F.sum("rows").alias("transaction_count"),
        ]
        return materialize(
            by_card.attach(card_risks).groupBy(*MERCHANT_KEY).agg(*aggs),
            "merchant-risks",
            keep=True,
        )
    finally:
        by_card.edges.unpersist()
        by_merchant.edges.unpersist()
