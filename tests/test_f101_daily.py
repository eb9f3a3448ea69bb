"""Daily form 101 hand-over files, imported in one go."""

from ledgerlake.operators.runlog import RunLog, runs
from ledgerlake.plans import f101
from ledgerlake.schemas import DM_F101_ROUND_F


def test_daily_files_are_parsed_together_and_logged_one_by_one(spark, layers, monkeypatch):
    scans = []
    scan_records = f101.scan_records
    monkeypatch.setattr(f101, "scan_records", lambda *args: scans.append(args) or scan_records(*args))
    table = layers.table("dm", "dm_f101_round_f_v2")
    spark.createDataFrame([], DM_F101_ROUND_F).write.format("parquet").saveAsTable(table)
    header = "from_date,ledger_account,balance_in_rub"
    files = {
        "d1": [header, "2018-01-01,10101,1.5", "2018-01-01,10101,1.5"],
        "d2": [header, "2018-01-02,10102,2.25", "2018-01-02,10103"],
        "d3": [header, "2018-01-03,10103,x"],
        "d4": [header, "2018-01-03,10103,1,2"],
        "d5": ["from_date,other", "2018-01-03,10103"],
    }
    log = RunLog(spark, layers.table("logs", "run_events"))

    def load(names):
        lines = [(name, k, bytearray(line.encode())) for name in names for k, line in enumerate(files[name], 1)]
        found = f101.import_f101_daily(spark, spark.createDataFrame(lines, "file_name string, line_no bigint, line binary"), table, log)
        rows = spark.table(table).select("ledger_account", "balance_in_rub").collect()
        return [(one.file_name, one.rows) for one in found], sorted((a, None if b is None else float(b)) for a, b in rows)

    assert load(files) == ([("d1", 2), ("d2", 2), ("d3", None), ("d4", None), ("d5", None)], [("10102", 2.25), ("10103", None)])
    assert len(scans) == 1
    assert sorted(row["status"] for row in runs(log.events()).collect()) == ["failed"] * 3 + ["success"] * 2
    assert load(["d1"]) == ([("d1", 2)], [("10101", 1.5)] * 2)
    files["d6"] = [header]
    assert load(["d1", "d6"]) == ([("d1", 2), ("d6", 0)], [])
