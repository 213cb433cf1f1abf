from __future__ import annotations

import random
from itertools import pairwise
from pathlib import Path

from newsloom.llm.components import EDGE_SCHEMA, connected_components
from newsloom.llm.workspace import Workspace
from newsloom.session import get_shared_dir, create_small_dataframe
from tests.llm.corpora import reference_connected_components
from tests.tables import collect_rows


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(-(2**62), 0), 300))]
    edges += [(2000, leaf) for leaf in range(1000, 1500)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(400)
    ] * 2
    expected = reference_connected_components(
        (left, right) for left, right in edges if left != right
    )
    with Workspace(spark, "test") as workspace:
        actual = connected_components(
            create_small_dataframe(
                spark, [*edges, (9999, 9999)], EDGE_SCHEMA
            ).repartition(5),
            workspace,
        )
        assert collect_rows(actual) == sorted(expected.items())


def test_workspace_deletes_intermediate_tables_and_keeps_results(spark):
    existing_dirs = set(Path(get_shared_dir(spark)).glob("scope-*"))
    with Workspace(spark, "scope") as workspace:
        result = workspace.result(workspace.table(spark.range(5)))
    assert result.count() == 5
    assert len(set(Path(get_shared_dir(spark)).glob("scope-*")) - existing_dirs) == 1
