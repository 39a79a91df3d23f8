"""Cuts of the k-d tree against a plain search over sorted points."""

from __future__ import annotations

import random

from chorus.llm import sharding


def test_cuts_lie_at_the_weighted_medians(spark):
    rng = random.Random(3)
    top = 1 << sharding.BITS
    leaves = {4: 2, 5: 3, 6: 2}
    # Node 6 has one heavy point; in node 5 the second dimension is the wider one.
    points = [(4, rng.randrange(top), rng.randrange(1000), rng.randrange(1, 50)) for _ in range(300)]
    points += [(5, rng.randrange(top // 4), rng.randrange(top), rng.randrange(1, 50)) for _ in range(300)]
    points += [(6, x, 0, 10_000 if x == 7 else 1) for x in range(20)]
    frame = spark.createDataFrame(points, "node long, x long, y long, bytes long")

    def cut(node):
        own = [p for p in points if p[0] == node]
        axis = max((1, 2), key=lambda i: max(p[i] for p in own) - min(p[i] for p in own))
        goal = sum(p[3] for p in own) * (leaves[node] // 2) / leaves[node]
        left = 0
        for p in sorted(own, key=lambda p: p[axis]):
            if left + p[3] >= goal:
                return "xy"[axis - 1], p[axis] - (left + p[3] - goal > goal - left)
            left += p[3]

    assert sharding._cuts(frame, ["x", "y"], leaves) == {node: cut(node) for node in leaves}
