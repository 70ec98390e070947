"""Intermediate tables are removed once a job's result is stored."""

from __future__ import annotations

import os

from conntrail import storage


def _tables(spark, name):
    folder = f"{storage.work_dir(spark)}/scratch".removeprefix("file:")
    return {entry for entry in os.listdir(folder) if entry.startswith(name)}


def test_only_results_are_kept(spark):
    @storage.keep_only_result
    def inner():
        return storage.materialize(spark.range(10), "kept-inner-step").filter("id > 3")

    @storage.keep_only_result
    def outer():
        rows = inner().filter("id > 5")
        return storage.materialize(rows, "kept-outer-step")

    before = storage.materialize(spark.range(3), "kept-before")
    earlier = _tables(spark, "")
    assert sorted(row.id for row in outer().collect()) == [6, 7, 8, 9]
    assert before.count() == 3
    (left,) = _tables(spark, "") - earlier
    assert left.startswith("outer-")
