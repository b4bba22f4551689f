"""Test that PageRank limits the total scores broadcast through the driver across iterations."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ledeline.primitives.page_rank import page_rank
from tests.compare import collect_rows
from tests.tables import create_df


def test_broadcast_limit_is_cumulative_across_iterations(spark, monkeypatch):
    ring_edges = [(n, (n + step) % 10, 1) for n in range(10) for step in (1, -1)]
    edges_df = create_df(spark, ring_edges, "node int, neighbour int, weight bigint")
    broadcast_row_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    scores_df = page_rank(edges_df, iterations=3, broadcast_nodes=20)
    assert [
        score for (score,) in collect_rows(scores_df.select("score"))
    ] == pytest.approx([0.1] * 10)
    assert sum(broadcast_row_counts) <= 20
