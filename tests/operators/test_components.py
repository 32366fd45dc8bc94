import random
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.support import create_df, get_query_plan, tuples
from tierline.operators.components import component_roots
from tierline.session import ScratchSpace


def test_nodes_map_to_minimum_id_in_component(large_spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 130)
    chain = nodes[:24]
    star = nodes[24:124]
    ring = nodes[124:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star), *pairwise(ring * 2)]
    rng.shuffle(edges)

    actual = tuples(component_roots(create_df(large_spark, "a int, b int", edges)))
    components = (chain, star, ring)
    assert actual == sorted(
        (n, min(component))
        for component in components
        for n in component
        if n != min(component)
    )


@pytest.mark.alone
def test_long_chain_converges_quickly_without_python_udfs_and_leaves_one_table(
    spark, shared_folder
):
    edges_df = create_df(spark, "a int, b int", list(pairwise(range(1000))))
    paths_before = set(shared_folder.iterdir())

    with patch.object(
        ScratchSpace, "store", autospec=True, side_effect=ScratchSpace.store
    ) as store_spy:
        assert tuples(component_roots(edges_df)) == [
            (node, 0) for node in range(1, 1000)
        ]

    plans = [get_query_plan(call.args[1]) for call in store_spy.call_args_list]
    assert len(plans) <= 25
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "InArrow")
    )
    assert len(set(shared_folder.iterdir()) - paths_before) == 1


def test_empty_input_returns_no_rows(spark):
    assert component_roots(create_df(spark, "a string, b string", [])).isEmpty()
