import random

import pytest

from profitlens.llm.alignment import banded_distance
from profitlens.llm.components import connected_groups


def full_distance(a, b, within):
    row = [0] * (len(b) + 1) if within else list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        following = [i]
        for j, y in enumerate(b, 1):
            following.append(min(row[j] + 1, following[-1] + 1, row[j - 1] + (x != y)))
        row = following
    return min(row) if within else row[-1]


@pytest.mark.parametrize("seed", range(5))
def test_banded_distance_equals_the_full_table(seed):
    chance = random.Random(seed)
    for _ in range(400):
        a, b = ("".join(chance.choice("abc") for _ in range(chance.randint(0, 12))) for _ in "ab")
        for band in (0, 1, 3, 12):
            distance = full_distance(a, b, False)
            assert banded_distance(a, b, band) == (distance if distance <= band else None)
        assert banded_distance(a, b, 14, within=True) == full_distance(a, b, True)


def test_connected_groups_follow_long_paths(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (200, 100)]
    found = {r.key: r.root for r in connected_groups(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 200: 100}


def test_no_links_give_no_groups(spark):
    assert connected_groups(spark.createDataFrame([], "a int, b int")).count() == 0
