"""Chains of linked parties, malformed links, and headers whose delimiter is a pattern character."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from snapshot_ledger.operators.graph import connected_components
from snapshot_ledger.plans.landing import header_names


def test_long_chain_in_random_order_is_one_component(spark):
    names = [f"n{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])) + [("x", "x"), ("x", None)], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "x"]], "node string")
    found = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert found == {n: "n0000" for n in names} | {"x": "x"}


def test_delimiter_is_taken_literally(spark):
    files = spark.createDataFrame([(1, 0, "ab|Cd", "|")], "file_id int, landed_at int, header string, delimiter string")
    assert [(r.pos, r.column_name) for r in header_names(files).orderBy("pos").collect()] == [(1, "ab"), (2, "cd")]
