"""Linked groups against a plain search, and storms made by hand."""

import datetime as dt
import random

import pytest

from civiclake.operators.components import connected
from civiclake.plans.storms import touching_cells, track_storms
from civiclake.sources.schemas import SCHEMAS


def searched(links):
    """Smallest reachable node of every linked node."""
    around = {}
    for a, b in links:
        if a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(around):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += around[node]
    return found


def random_links():
    rng = random.Random(3)
    return [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]


def shuffled_chain():
    nodes = random.Random(5).sample(range(1000), 200)
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "links",
    [random_links(), shuffled_chain(), [(7, n) for n in range(60)] * 2, [(4, 4), (-1, 3)], []],
    ids=["random", "chain", "star", "loop", "none"],
)
def test_connected(spark, links):
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == searched(links)


def feed(spark, cells):
    """Rows of the infrared feed from (time, latitude, longitude, value)."""
    day = dt.date(2024, 8, 1)
    return spark.createDataFrame([(*cell, 2024, 8, day, 0) for cell in cells], SCHEMAS["satellite_infrared_feed"])


def test_storms_by_hand(spark):
    moving = [("10:00:00", "-23.00", "-43.00", "230"), ("10:10:00", "-23.04", "-43.00", "220.5"), ("10:10:00", "-23.04", "-43.04", "235")]
    odd = [
        ("10:10:00", "-23.040", "-43.0", "234"),  # the second cell again, warmer
        ("10:20:00", "-23.04", "-43.04", "235.1"), ("10:20:00", "-23.04", "-43.04", "NaN"), ("10:20:00", None, "-43.04", "200"),
        ("25:00:00", "-23.04", "-43.04", "200"), (None, "-23.04", "-43.04", "200"), ("10:20:00", "x", "-43.04", "200"),
    ]
    apart = [("10:00:00", "-23.05", "-43.00", "210"), ("10:30:00", "-23.04", "-43.04", "211")]  # just too far, and too late
    found = sorted(track_storms(feed(spark, moving + odd + apart)).collect(), key=lambda r: r.cmi_min)
    at = lambda minute: dt.datetime(2024, 8, 1, 10, minute)
    # The cell at -23.05 touches the ones at -23.04 ten minutes later, and joins the storm through them.
    assert [(r.inicio, r.fim, r.celulas_max, r.cmi_min) for r in found] == [(at(0), at(10), 2, 210.0), (at(30), at(30), 1, 211.0)]
    assert (found[0].latitude_inicio, found[0].longitude_fim) == (pytest.approx(-23.025), pytest.approx(-43.02))


def test_cells_at_the_limit_do_not_touch(spark):
    at = dt.datetime(2024, 8, 1)
    steps = [(n, at, round(-25 + n * 0.05, 2), 1e22) for n in range(40)]
    assert touching_cells(spark.createDataFrame(steps, "cell long, scan timestamp_ntz, latitude double, longitude double")).isEmpty()


def test_no_storm_without_cold_cells(spark):
    assert track_storms(feed(spark, [])).isEmpty()
    assert track_storms(feed(spark, [("10:00:00", "-23", "-43", "280")])).isEmpty()
