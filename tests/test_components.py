from __future__ import annotations

import random

import pytest

from crewledger.operators.components import find_connected_components
from crewledger.session import temporary_settings
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_labels_components_by_min_node_for_chains_stars_and_duplicate_edges(
    spark, batch_rows
):
    chain = random.Random(0).sample(range(-12, 12), 24)
    leaves = range(100, 160)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in leaves),
        (700, 600),
        (600, 700),
        (900, 900),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        result = find_connected_components(
            create_df(spark, edges, "one bigint, other bigint")
        )
    components = [chain, [*leaves, 500], [600, 700]]
    assert_same_rows(
        result,
        [(node, min(component)) for component in components for node in component],
    )


def test_empty_edge_list_returns_no_nodes(spark):
    assert (
        find_connected_components(
            create_df(spark, [], "one bigint, other bigint")
        ).collect()
        == []
    )
