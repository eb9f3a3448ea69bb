"""Merging the run log: every event is seen once at each step, also after a merge that stopped."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlake.operators.merged_log import MergedRunLog
from ledgerlake.operators.runlog import SUCCESS, run_stats_by_job, runs

WHEN = dt.datetime(2018, 1, 2, 3, 4, 5, 678901)


@pytest.fixture()
def log(spark, layers):
    return MergedRunLog(spark, layers.table("logs", "run_events"), clock=lambda: WHEN)


def seen(log):
    return sorted(map(str, log.events().collect()))


def test_merging_changes_no_event(log):
    run = log.start("load_data", "started")
    log.end(run, "load_data", SUCCESS, "finished", 5)
    log.append(log.events())  # repeated rows are events too
    before, stats = seen(log), run_stats_by_job(log.events()).collect()
    assert log.merge()
    assert seen(log) == before and len(before) == 4
    assert log.remove_merged() == 3
    assert seen(log) == before and run_stats_by_job(log.events()).collect() == stats
    assert not log.merge() and log.remove_merged() == 0
    log.start("load_data", "again")
    assert len(seen(log)) == 5 and log.merge() and len(seen(log)) == 5


def test_files_do_not_grow_with_the_number_of_writes(log):
    for i in range(6):
        log.start("load_data", f"run {i}")
    assert len(log.events().inputFiles()) >= 6
    log.merge()
    log.remove_merged()
    assert len(log.events().inputFiles()) == 1


def test_stopped_merge_loses_nothing(log, monkeypatch):
    log.start("load_data", "first")
    with monkeypatch.context() as patch:
        patch.setattr(log._versions, "_show", lambda version: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.merge()
    assert len(seen(log)) == 1 and log.remove_merged() == 0
    assert log.merge() and log.remove_merged() == 1 and len(seen(log)) == 1


def test_jobs_write_at_the_same_time_as_a_merge(log):
    log.start("load_data", "before")
    with ThreadPoolExecutor(4) as pool:
        written = [pool.submit(log.start, "load_data", f"run {i}") for i in range(8)]
        log.merge()
        ids = {w.result() for w in written}
    log.remove_merged()
    found = runs(log.events())
    assert found.count() == 9 and ids <= {row["run_id"] for row in found.collect()}
