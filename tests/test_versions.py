"""Table versions, checked publication, repeated files and overlapping runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.catalog import list_files
from ledgerlake.operators.overlaps import overlapping_runs
from ledgerlake.operators.repeats import repeated_files
from ledgerlake.operators.versions import TableVersions
from ledgerlake.plans.publish import Reference, Rules, publish_checked


def test_versions_are_kept_restored_and_removed(spark, layers):
    table = layers.table("ds", "rates")
    spark.createDataFrame([(0, "old")], "a int, b string").write.saveAsTable(table)
    versions = TableVersions(spark, table, keep=2)
    assert versions.current() is None
    for n in range(1, 5):
        rows = spark.createDataFrame([(str(n), "x"), (str(n), "x")] if n != 3 else [], "b string, a string" if n == 0 else "a string, b string")
        assert versions.publish(rows) == n
    assert versions.kept() == [3, 4] and versions.current() == 4
    assert [tuple(r) for r in spark.table(table).collect()] == [(4, "x"), (4, "x")]
    versions.restore(3)
    assert spark.table(table).count() == 0 and versions.current() == 3
    with pytest.raises(ValueError):
        versions.restore(2)
    with pytest.raises(Exception):
        versions.publish(spark.createDataFrame([("no number", "x")], "a string, b string"))
    assert versions.current() == 3 and versions.kept() == [3, 4]
    versions.restore(4)
    assert {tuple(r) for r in versions.rows().collect()} == {(4, True, 4, "x")}
    folder = versions._location(versions.history)
    assert list_files(spark, f"{folder}/version=4", ".parquet")
    with pytest.raises(Exception):
        list_files(spark, f"{folder}/version=1")


def test_only_tables_without_a_breach_are_replaced(spark, layers):
    rules = {"p": Rules(("k",), ("k",)), "c": Rules((), (), (Reference("r", "p", "k"), Reference("t", "p", "k", 1)))}
    for name, schema in (("p", "k int, v string"), ("c", "r int, t string")):
        spark.createDataFrame([(0, "0")], schema).write.saveAsTable(layers.table("ds", name))
    parents = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    children = spark.createDataFrame([(1, "2x"), (None, None), (2, None)], "r int, t string")
    found = {tuple(r) for r in publish_checked({"p": parents, "c": children}, layers, rules).collect()}
    assert found == {("ds.p", "null", 2, False), ("ds.p", "key", 3, False), ("ds.p", "parent", 0, False),
                     ("ds.c", "null", 0, True), ("ds.c", "key", 0, True), ("ds.c", "parent", 0, True)}
    assert spark.table(layers.table("ds", "p")).count() == 1 and spark.table(layers.table("ds", "c")).count() == 3
    orphans = spark.createDataFrame([(9, "9"), (9, "9"), (1, "7")], "r int, t string")
    found = {tuple(r) for r in publish_checked({"p": parents.limit(2), "c": orphans}, layers, rules).collect()}
    assert ("ds.c", "parent", 3, False) in found and ("ds.p", "null", 0, True) in found


def test_repeated_files_in_any_order(spark):
    files = {
        "b": (["x", "y"], [["1", None], ["2", "3"], ["2", "3"]]), "a": (["y", "x"], [["3", "2"], [None, "1"], ["3", "2"]]),
        "c": (["x", "y"], [["1"], ["2", "3"]]), "d": (["x", "z"], [["1"], ["2", "3"]]), "e": (["x"], []), "f": (["y"], []),
        "g": (["x", "y", "z"], [["2", "3"], ["1", None, None]]),
    }
    records = spark.createDataFrame([(name, header, fields) for name, (header, rows) in files.items() for fields in rows], "file_name string, header array<string>, fields array<string>")
    names = spark.createDataFrame([(name, "k") for name in files] + [("0", "other")], "file_name string, kind string")
    assert {tuple(r) for r in repeated_files(records, names).collect()} == {("b", "a", 3), ("f", "e", 0), ("g", "c", 2)}


def test_overlaps_match_all_pairs(spark):
    """Made-up runs with repeated events, equal times, and runs without duration or end."""
    chance, base = random.Random(2), dt.datetime(2018, 1, 1, 23, 59, 0)
    events, runs = [], {}
    for k in range(150):
        job, start = chance.choice("ab"), chance.randrange(90)
        ends = chance.choice([[], [start], [start + chance.randrange(12)], [start - 5], [start + 3, start + 7, start - 1]])
        later = [end for end in ends if end >= start]
        runs[job, str(k)] = (start, max(later) if later else None)
        events += [(str(k), job, "start", start), (str(k), job, "start", start + chance.randrange(3)), *((str(k), job, "end", end) for end in ends)]
    events.append(("x", "a", "end", 5))
    rows = [(run, job, phase, base + dt.timedelta(seconds=t)) for run, job, phase, t in events]
    got = {(r.job, r.run_id): (r.finished_overlaps, r.unfinished_overlaps) for r in overlapping_runs(spark.createDataFrame(rows, "run_id string, job string, phase string, ts timestamp_ntz")).collect()}
    want = {}
    for (job, run), (start, end) in runs.items():
        others = [e for (j, r), (s, e) in runs.items() if j == job and r != run and (end is None or s < end) and (e is None or start < e)]
        if others:
            want[job, run] = (sum(e is not None for e in others), sum(e is None for e in others))
    assert got == want
