from itertools import product
from random import Random

import pytest

from rowfence.operators import containment
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("small_set", [0, 4, containment.SMALL_SET])
def test_finds_all_subsets_regardless_of_small_set_threshold(
    frame, monkeypatch, small_set
):
    monkeypatch.setattr(containment, "SMALL_SET", small_set)
    rng = Random(0)
    sets = {name: set(rng.sample(range(12), rng.randint(1, 9))) for name in range(80)}
    members_df = frame(
        "name long, member long", [(n, member) for n in sets for member in sets[n]]
    )
    expected = [
        (left, right)
        for left, right in product(sets, sets)
        if sets[left] <= sets[right]
    ]
    assert_rows_equal(containment.find_containments(members_df), expected)
