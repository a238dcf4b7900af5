import random
from itertools import pairwise

from shelfcast.llm.components import connected_components
from tests.llm.corpora import reference_connected_components
from tests.support import settings, table


def test_components_of_chains_stars_self_loops_and_random_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(-100, 100), 200)),
        *((leaf, 900) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ] * 2
    rng.shuffle(edges)
    # Use tiny Arrow batches so that no single task sees a whole component.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = dict(
            connected_components(
                table(spark, "a bigint, b bigint", edges).repartition(5)
            ).collect()
        )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(table(spark, "a bigint, b bigint", [])).collect() == []
