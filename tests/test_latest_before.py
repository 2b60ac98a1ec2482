"""The latest earlier record of a key, across and inside chunks of time."""

import random

import pytest

from rivulet.operators.joins import latest_before
from tests.conftest import records


@pytest.mark.parametrize("chunk_ms", [7, 50, 3_600_000])
def test_equals_a_plain_search(spark, chunk_ms):
    rng = random.Random(chunk_ms)
    row = lambda topic, i: (topic, rng.randrange(2), i, rng.choice(["a", "a", "A", "", None]), rng.choice(["x", None, "", "y"]), rng.randrange(-90, 90))
    left, right = [row("l", i) for i in range(80)], [row("r", i) for i in range(80)]
    got = latest_before(records(spark, left + left[:9]), records(spark, right + right[:9]), chunk_ms).collect()
    want = {}
    for _, partition, offset, key, value, ms in right:
        if key is not None and value is not None:
            want[partition, offset] = max(((l[5], l[2], l[1]) for l in left if l[3] == key and l[4] is not None and l[5] <= ms), default=None)
    assert len(got) == len(want)
    assert {(r.partition, r.offset): r.latest and (r.latest.offset, r.latest.partition) for r in got} == {
        place: best and best[1:] for place, best in want.items()}
