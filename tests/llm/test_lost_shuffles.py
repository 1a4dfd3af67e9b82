"""A lost executor takes its shuffle output with it. The operators must then return what they return undisturbed."""

from __future__ import annotations

import threading
from collections import Counter
from contextlib import contextmanager

import pytest

import corpus_pipeline
from cardlake.llm import queries

# Spark gives up on a stage that fails several times in a row, so the losses are some jobs apart.
JOBS_BETWEEN_SHUFFLE_LOSSES = 4
SHUFFLE_LOSS_COUNT = 6


@contextmanager
def losing_shuffles(spark):
    """Make Spark forget all finished shuffle output now and then, as it does when the executor that holds it dies."""
    context = spark.sparkContext._jsc.sc()
    finished = threading.Event()
    scheduler = context.dagScheduler()
    outputs = context.env().mapOutputTracker()
    losses = []

    def lose() -> None:
        due = scheduler.numTotalJobs() + JOBS_BETWEEN_SHUFFLE_LOSSES
        while len(losses) < SHUFFLE_LOSS_COUNT and not finished.wait(0.002):
            if (jobs := scheduler.numTotalJobs()) >= due:
                outputs.removeOutputsOnExecutor(context.env().executorId())
                losses.append(jobs)
                due = jobs + JOBS_BETWEEN_SHUFFLE_LOSSES + len(losses)

    thread = threading.Thread(target=lose)
    thread.start()
    try:
        yield losses
    finally:
        finished.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_embeddings,
        queries.personal_data,
        queries.secret_findings,
        queries.embedding_neighbours,
        queries.repeated_bytes,
        queries.token_round_trip,
        queries.repeated_passages,
        queries.near_duplicate_documents,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_results_survive_lost_shuffle_output(spark, data_root, no_broadcast, query):
    def rows() -> Counter:
        return Counter(map(repr, query(spark, str(data_root / "sf0.001")).collect()))

    undisturbed = rows()
    with losing_shuffles(spark) as losses:
        assert rows() == undisturbed
    assert losses and undisturbed
