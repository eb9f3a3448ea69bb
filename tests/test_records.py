"""The record scanner on byte input written with Python's own codecs."""

import csv
import io
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.functions.codepages import high_table
from ledgerlake.plans.extracts import SPECS, bind_text, scan_files
from ledgerlake.sources.lines import read_lines
from ledgerlake.sources.records import Dialect, scan_records


def lines_frame(spark, files: dict[str, bytes]):
    rows = []
    for name, data in files.items():
        for i, line in enumerate(data.split(b"\n"), 1):
            rows.append((name, i, bytearray(line)))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


def fields(scan):
    return sorted((r.file_name, r.record_no, r.field_no, r.field_name, r.value) for r in scan.fields().collect())


def test_bom_crlf_and_blank_line(spark):
    data = "﻿a;b\r\n1;x\r\n\r\n2;y".encode("utf-8")
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(";", "utf-8"))
    assert fields(scan) == [
        ("f", 1, 1, "a", "1"), ("f", 1, 2, "b", "x"), ("f", 2, 1, "a", "2"), ("f", 2, 2, "b", "y"),
    ]
    assert scan.failures.count() == 0


def test_quotes_doubled_and_line_break_inside(spark):
    data = 'a,b\n"x ""y"", z","l1\nl2"\n3,4'.encode("utf-8")
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(",", "utf-8"))
    rows = fields(scan)
    assert ("f", 1, 1, "a", 'x "y", z') in rows
    assert ("f", 1, 2, "b", "l1\nl2") in rows
    assert ("f", 2, 1, "a", "3") in rows
    assert [r.line_no for r in scan.records.orderBy("record_no").collect()] == [2, 4]


def test_short_row_padded_long_row_fails(spark):
    lines = lines_frame(spark, {"short": b"a,b\n3", "long": b"a,b\n4,5,6"})
    scan = scan_records(lines, Dialect(",", "utf-8"))
    assert fields(scan) == [("short", 1, 1, "a", "3"), ("short", 1, 2, "b", None)]
    assert {(r.file_name, r.reason) for r in scan.failures.collect()} == {("long", "long_row")}


def test_long_row_with_empty_extra_field_fails(spark):
    scan = scan_records(lines_frame(spark, {"f": b"a;b\n1;2;"}), Dialect(";", "utf-8"))
    assert [r.reason for r in scan.failures.collect()] == ["long_row"]


def test_invalid_utf8_fails_instead_of_replacement(spark):
    data = "a,b\n1,".encode() + "имя".encode("cp1251")
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(",", "utf-8"))
    assert [r.reason for r in scan.failures.collect()] == ["bad_bytes"]
    assert scan.fields().count() == 0


def test_real_replacement_character_is_data(spark):
    data = "a\nx�y".encode("utf-8")
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(",", "utf-8"))
    assert fields(scan) == [("f", 1, 1, "a", "x�y")]


def _all_high_bytes(encoding: str, sep: bytes):
    defined = [b for b in range(0x80, 0x100)]
    header = "id".encode() + sep + "имя".encode(encoding) if encoding == "cp1251" else b"id" + sep + b"name"
    body = b"\n".join(str(b).encode() + sep + bytes([b]) for b in defined)
    return header + b"\n" + body


def test_cp1251_every_high_byte(spark):
    latin1, target, undefined = high_table("cp1251")
    assert undefined == "\x98"
    files = {}
    for b in range(0x80, 0x100):
        files[f"f{b:02x}"] = "id,имя\n".encode("cp1251") + b"1," + bytes([b])
    scan = scan_records(lines_frame(spark, files), Dialect(",", "cp1251"))
    got = {r.file_name: (r.field_name, r.value) for r in scan.fields().where(F.col("field_no") == 2).collect()}
    failed = {r.file_name for r in scan.failures.collect()}
    for b in range(0x80, 0x100):
        name = f"f{b:02x}"
        try:
            expected = bytes([b]).decode("cp1251")
        except UnicodeDecodeError:
            assert name in failed
            continue
        assert got[name] == ("имя", expected)


def test_cp1252_every_high_byte(spark):
    files = {f"f{b:02x}": b"id;name\n1;" + bytes([b]) for b in range(0x80, 0x100)}
    scan = scan_records(lines_frame(spark, files), Dialect(";", "cp1252"))
    got = {r.file_name: r.value for r in scan.fields().where(F.col("field_no") == 2).collect()}
    failed = {r.file_name for r in scan.failures.collect()}
    assert failed == {f"f{b:02x}" for b in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}
    for b in range(0x80, 0x100):
        if f"f{b:02x}" not in failed:
            assert got[f"f{b:02x}"] == bytes([b]).decode("cp1252")


def test_problems_per_record(spark):
    data = "a;b\n1;2\n3\n4;5;6\n".encode() + b"7;\xff"
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(";", "utf-8"))
    assert sorted((r.line_no, r.problem) for r in scan.problems().collect()) == [
        (3, "short_row"), (4, "long_row"), (5, "bad_bytes"),
    ]


def test_records_span_blocks(spark):
    """Small blocks force quote parity and record starts across block borders."""
    rows = [["k", "v"]] + [[str(i), f"line {i}\nsecond; part" if i % 3 == 0 else f"v{i}"] for i in range(1, 60)]
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", lineterminator="\n").writerows(rows)
    data = buf.getvalue().encode()
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(";", "utf-8"), block_lines=4)
    got = sorted((r.record_no, r.field_no, r.value) for r in scan.fields().collect())
    want = sorted((i, j + 1, v) for i, row in enumerate(rows[1:], 1) for j, v in enumerate(row))
    assert got == want


def test_files_from_disk_match_lines(spark, tmp_dir):
    path = f"{tmp_dir}/x.csv"
    with open(path, "wb") as f:
        f.write('a,b\n1,"q\nr"\n2,z'.encode())
    lines = read_lines(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, bytes(r.line)) for r in lines] == [(1, b"a,b"), (2, b'1,"q'), (3, b'r"'), (4, b"2,z")]
    scan = scan_files(spark, path, Dialect(",", "utf-8"))
    assert sorted((r.record_no, r.value) for r in scan.fields().where("field_no = 2").collect()) == [(1, "q\nr"), (2, "z")]


# Text made up for the test: printable fields with separators, quotes and breaks.
FIELD = st.text(alphabet=st.sampled_from(list('ab;" \nйц1')), max_size=8)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=3, max_size=3), min_size=1, max_size=8))
def test_matches_python_csv(spark, records):
    buf = io.StringIO()
    csv.writer(buf, delimiter=";", lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerows([["h1", "h2", "h3"]] + records)
    data = buf.getvalue().rstrip("\n").encode()
    parsed = list(csv.reader(io.StringIO(buf.getvalue(), newline=""), delimiter=";"))
    expected = []
    for i, row in enumerate([r for r in parsed[1:] if r != []], 1):
        for j, v in enumerate(row):
            expected.append(("f", i, j + 1, f"h{j + 1}", v if v != "" else None))
    scan = scan_records(lines_frame(spark, {"f": data}), Dialect(";", "utf-8"), block_lines=2)
    assert fields(scan) == sorted(expected)


def test_open_quote_fails_its_file_without_gathering_it(spark):
    data = b'a,b\n1,"never, closed\n2,x\n3,y\n4,z'
    lines = lines_frame(spark, {"open": data, "fine": b"a,b\n1,2"})
    scan = scan_records(lines, Dialect(",", "utf-8"), block_lines=2)
    assert {(r.file_name, r.reason) for r in scan.failures.collect()} == {("open", "unterminated_quote")}
    assert fields(scan) == [("fine", 1, 1, "a", "1"), ("fine", 1, 2, "b", "2")]
    assert [r.fields for r in scan.records.where("unterminated").collect()] == [["1", "never, closed"]]


def test_closed_record_of_any_length_is_kept(spark):
    value = "\n".join(f"line {i}" for i in range(100_500))
    scan = scan_records(lines_frame(spark, {"f": f'a,b\n1,"{value}"\n2,z'.encode()}), Dialect(",", "utf-8"))
    assert scan.failures.count() == 0
    assert [r.value for r in scan.fields().where("field_no = 2").orderBy("record_no").collect()] == [value, "z"]


def test_undecodable_header_fails_a_load(spark):
    scan = scan_records(lines_frame(spark, {"f": b"a,\x98\n1,2"}), Dialect(",", "cp1251"))
    with pytest.raises(Exception, match="malformed record"):
        scan.checked_records().collect()


@pytest.mark.parametrize("header", [b"a;b", b"a,c", b"a,a", b"a,"])
def test_foreign_headers_are_refused(spark, header):
    scan = scan_records(lines_frame(spark, {"f": header + b"\n1,2"}), Dialect(",", "utf-8"))
    with pytest.raises(Exception, match="in the header"):
        bind_text(scan.records, ["a", "b"]).collect()


def test_quotes_anywhere_match_python_csv(spark):
    """Quotes open a field only at its start; text behind a closing quote stays."""
    chance = random.Random(11)
    files = {"f0": 'a,b\n5" pipe,"x"tail\n"q ""r"", s"t"u",\n7,8', "f1": 'a,b\n1,"open\n2'}
    for k in range(2, 120):
        files[f"f{k}"] = "a,b,c,d,e,f,g,h,i\n" + "".join(chance.choice('xy"",\n') for _ in range(chance.randrange(40)))
    for block_lines in (2, 1 << 16):
        scan = scan_records(lines_frame(spark, {name: text.encode() for name, text in files.items()}), Dialect(",", "utf-8"), block_lines)
        failed = {row.file_name: row.reason for row in scan.failures.collect()}
        got = {}
        for row in scan.records.collect():
            got.setdefault(row.file_name, {})[row.record_no] = row.fields
        for name, text in files.items():
            try:
                records = list(csv.reader(io.StringIO(text, newline=""), strict=False))
                list(csv.reader(io.StringIO(text + "\n.", newline="")))
            except csv.Error:
                continue
            inside = len([r for r in csv.reader(io.StringIO(text + '\n.,end', newline="")) if r and r[-1] == "end"]) == 0
            assert (failed.get(name) == "unterminated_quote") == inside, text
            if not inside and name not in failed:
                want = [[value or None for value in record] for record in records[1:] if record]
                assert [got.get(name, {})[n] for n in sorted(got.get(name, {}))] == want, text


def test_products_keep_names_that_look_like_missing_values():
    assert SPECS["product"].null_tokens == SPECS["dm_f101_round_f_v2"].null_tokens == ("",)


def test_records_of_a_file_stay_in_many_tasks(spark):
    scan = scan_records(lines_frame(spark, {"f": b'a,b\n1,"x\ny"\n2,z'}), Dialect(",", "utf-8"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = scan.checked_records()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [file_name#" in plan and not re.search(r"SortMergeJoin \[file_name#\d+\]", plan)
