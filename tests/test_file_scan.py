"""Loads of extract files: lines read as they come, and files that need their order."""

import os

import pytest

from ledgerlake.plans.extracts import bind_text, scan_files
from ledgerlake.sources import records
from ledgerlake.sources.records import Dialect

COLUMNS = ["ключ", "b"]


def _folder(tmp_dir, files: dict[str, str], encoding: str) -> str:
    os.makedirs(f"{tmp_dir}/in put")
    for name, text in files.items():
        with open(f"{tmp_dir}/in put/{name}.csv", "wb") as file:
            file.write(text.encode(encoding))
    return f"{tmp_dir}/in put"


def _rows(spark, path, encoding):
    return sorted(map(tuple, bind_text(scan_files(spark, path, Dialect(";", encoding)).checked_records(), COLUMNS).collect()), key=str)


@pytest.mark.parametrize("encoding", ["utf-8", "cp1251"])
def test_one_line_records_are_read_without_ordering_lines(spark, tmp_dir, monkeypatch, encoding):
    monkeypatch.setattr(records, "scan_records", None)
    path = _folder(tmp_dir, {"x": 'ключ;b\r\n1;"я;""я"\r\n\r\n2;\r\n3', "y": "ключ;b\r\n1;z\r\n", "none": "ключ;b\r\n"}, encoding)
    assert _rows(spark, path, encoding) == sorted([("1", 'я;"я'), ("2", None), ("3", None), ("1", "z")], key=str)


def test_files_of_every_kind_in_one_folder(spark, tmp_dir):
    files = {
        "plain": "ключ;b\n1;x\n", "breaks": 'ключ;b\n2;"x\ny"\n', "turned": "b;ключ\nx;3\n", "again": "ключ;b\n4;x\nключ;b\n",
    }
    got = _rows(spark, _folder(tmp_dir, files, "utf-8"), "utf-8")
    assert got == sorted([("1", "x"), ("2", "x\ny"), ("3", "x"), ("4", "x"), ("ключ", "b")], key=str)


@pytest.mark.parametrize("line", ["1;2;3", '"open;2', '1;"2";3'])
def test_malformed_lines_fail_with_their_place(spark, tmp_dir, line):
    path = _folder(tmp_dir, {"bad": f"ключ;b\n1;x\n{line}\n", "fine": "ключ;b\n1;x\n"}, "utf-8")
    with pytest.raises(Exception, match="malformed record in .*bad.csv at line 3"):
        _rows(spark, path, "utf-8")
