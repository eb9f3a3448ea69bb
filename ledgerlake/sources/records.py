"""CSV records from positioned byte lines.

The dialect is the one extract files use: a one-character separator, ``"`` quotes
with ``""`` for a literal quote, quoted fields that may hold the separator and line
breaks, a header line of field names, ``\\n`` or ``\\r\\n`` line ends, blank lines
skipped, short records padded with nulls. A file that holds a record with more
fields than its header, or bytes that are invalid in its encoding, fails whole.

The scan is built for files of any size, one of which may hold most of the data:

* A line starts a record when no quoted field is open before it. Whether one is depends
  on all lines before, so it is worked out in fixed blocks of lines: each block is
  scanned in its own window partition for both cases, and a small per-file pass over
  the block summaries picks the right one. No window ever spans a whole file.
* Records that fit on one line (nearly every record) are parsed where they are. Only the
  lines of multi-line records are grouped and joined, however many they are. A file that
  ends inside a quoted field fails, and what follows that quote is not gathered.
* Fields are cut by one regular expression per record; nothing leaves the JVM.
* Loads of files in which every line is a sound record of its own need no positions:
  ``FileScan`` checks that in one aggregate and then reads the lines as they come, without
  a shuffle or a copy of the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ledgerlake.catalog import materialize
from ledgerlake.functions.codepages import UTF8, canonical_encoding, decode_bytes
from ledgerlake.sources.lines import positioned_lines

BLOCK_LINES = 1 << 16

RECORD_PROBLEMS = ("bad_bytes", "long_row", "short_row")


@dataclass(frozen=True)
class Dialect:
    """Separator and encoding of an extract file."""

    sep: str = ","
    encoding: str = UTF8

    def __post_init__(self):
        if len(self.sep) != 1 or self.sep in ('"', "\n", "\r"):
            raise ValueError(f"separator must be one character other than a quote or line break: {self.sep!r}")
        object.__setattr__(self, "encoding", canonical_encoding(self.encoding))


SEMICOLON_UTF8 = Dialect(";", "utf-8")
COMMA_UTF8 = Dialect(",", "utf-8")
SEMICOLON_CP1252 = Dialect(";", "cp1252")
COMMA_CP1251 = Dialect(",", "cp1251")


def _hex(ch: str) -> str:
    return "\\x{%04X}" % ord(ch)


def _literal(sep: str) -> str:
    """``sep`` as a regular expression."""
    return sep if sep.isalnum() or ord(sep) > 127 else "\\" + sep


#: What stands between quotes, doubled quotes included.
_QUOTED = '(?:[^"]++|"")*+'


def split_fields(text: Column, sep: str) -> Column:
    """The fields of one record's text, empty ones as null. A field that begins with a quote
    runs to its closing quote, with ``""`` as ``"``; text behind that is kept as it stands. Quotes
    inside other fields are text."""
    s = _hex(sep)
    raw = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(f'{s}("{_QUOTED}"[^{s}]*+|[^{s}]*+)'), 1)
    unquoted = F.transform(F.split(text, _literal(sep)), lambda f: F.nullif(f, F.lit("")))

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, f'^"({_QUOTED})"', 1)
        value = F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_replace(f, f'^"{_QUOTED}"', ""))).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.when(text.contains('"'), F.transform(raw, unquote)).otherwise(unquoted)


def count_fields(text: Column, sep: str) -> Column:
    """The number of fields of one record's text."""
    seps = F.length(text) - F.length(F.replace(text, F.lit(sep), F.lit("")))
    return F.when(text.contains('"'), F.size(split_fields(text, sep))).otherwise(seps + 1)


def ends_open(text: Column, sep: str) -> Column:
    """1 if a line that begins outside quotes ends inside a quoted field, else 0."""
    s = _hex(sep)
    closed = f'(?:(?:"{_QUOTED}"|(?!"))[^{s}]*+{s})*+'
    return F.when(text.contains('"') & text.rlike(f'^{closed}"{_QUOTED}\\z'), 1).otherwise(0)


def _with_open_state(df: DataFrame, before: WindowSpec, state: str) -> DataFrame:
    """Adds ``<state>0`` and ``<state>1``: whether a quoted field is open before each row, if none
    or one is open before the first. ``end0`` and ``end1`` say the same for after a row, by the
    state before it. Rows that end alike in both cases settle the state, and the others
    keep or turn it."""
    turned = F.coalesce(F.sum(F.when((F.col("end0") == 1) & (F.col("end1") == 0), 1).otherwise(0)).over(before), F.lit(0)) % 2
    df = df.withColumn("turned", turned)
    df = df.withColumn("settled", F.last(F.when(F.col("end0") == F.col("end1"), (F.col("end0") + F.col("turned")) % 2), True).over(before))
    states = {f"{state}{h}": (F.coalesce("settled", F.lit(h)) + F.col("turned")) % 2 for h in (0, 1)}
    return df.withColumns(states).drop("turned", "settled")


def is_foreign_header(columns: Sequence[str]) -> Column:
    """True where ``header`` repeats a name or has one that is not among ``columns``."""
    known = F.array(*[F.lit(c) for c in columns])
    return (F.size(F.array_except("header", known)) > 0) | (F.size(F.array_distinct("header")) < F.size("header"))


def is_malformed() -> Column:
    """True for a record of a scan with bad bytes, also in its header, more fields than the
    header, or an unterminated quote."""
    return F.col("bad") | F.col("bad_header") | F.col("unterminated") | (F.size("fields") > F.size("header"))


@dataclass
class ExtractScan:
    """The records of a set of extract files, and the files that failed.

    ``records``: file_name, record_no (1-based, header excluded), line_no (first
    physical line), fields, header, bad (undecodable bytes), bad_header (the same in
    the file's header), unterminated (a quote that the file never closes; the last
    field then holds the rest of its first line only), for every data record of every
    file. ``failures``: file_name, reason, one row per failed file.

    ``files``: file_name, header, record_count, and whether any of its records has bad bytes
    (``any_bad``), too many fields (``any_long``) or a quote left open (``any_open``).
    """

    records: DataFrame
    files: DataFrame
    columns: tuple[str, ...] | None = None

    def for_columns(self, columns: Sequence[str]) -> "ExtractScan":
        """The same scan, in which files fail too if their header repeats a name or has one
        that is not among ``columns``."""
        return replace(self, columns=tuple(columns))

    def judged_files(self) -> DataFrame:
        """file_name, record_count and the first ``reason`` why a file fails, null for a good one."""
        reason = F.when(F.col("any_bad"), F.lit("bad_bytes"))
        if self.columns is not None:
            reason = reason.when(is_foreign_header(self.columns), F.lit("bad_header"))
        reason = reason.when(F.col("any_open"), F.lit("unterminated_quote")).when(F.col("any_long"), F.lit("long_row"))
        return self.files.select("file_name", "record_count", reason.alias("reason"))

    @property
    def failures(self) -> DataFrame:
        return self.judged_files().where("reason IS NOT NULL").select("file_name", "reason")

    def good_records(self) -> DataFrame:
        return self.records.join(self.failures.select("file_name"), "file_name", "left_anti")

    def fields(self) -> DataFrame:
        """One row per header field of each record of each file that did not fail."""
        exploded = self.good_records().select(
            "file_name",
            "record_no",
            F.posexplode("header").alias("pos", "field_name"),
            "fields",
        )
        return exploded.select(
            "file_name",
            "record_no",
            (F.col("pos") + 1).cast("int").alias("field_no"),
            "field_name",
            F.get(F.col("fields"), F.col("pos")).alias("value"),
        )

    def wide(self, columns: list[str], keep_position: bool = False) -> DataFrame:
        """Records of good files as text columns bound to ``columns`` by header name;
        a column missing from a file's header, or from a short record, is null."""
        cols = [
            F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(c)).cast("int") - 1).alias(c)
            for c in columns
        ]
        lead = ["file_name", "record_no", "line_no"] if keep_position else []
        return self.good_records().select(*lead, *cols)

    def problems(self) -> DataFrame:
        """One row per malformed data record: file_name, line_no, problem."""
        n_fields, n_header = F.size("fields"), F.size("header")
        problem = (
            F.when(F.col("bad"), F.lit("bad_bytes"))
            .when(n_fields > n_header, F.lit("long_row"))
            .when(n_fields < n_header, F.lit("short_row"))
        )
        return (
            self.records.select("file_name", "line_no", problem.alias("problem"))
            .where(F.col("problem").isNotNull())
        )

    def checked_records(self) -> DataFrame:
        """The records, failing at write time on the first malformed one (``is_malformed``)."""
        message = F.concat(F.lit("malformed record in "), F.col("file_name"), F.lit(" at line "), F.col("line_no").cast("string"))
        return self.records.withColumn(
            "fields", F.when(is_malformed(), F.raise_error(message)).otherwise(F.col("fields"))
        )


class FileScan(ExtractScan):
    """The scan of extract files, given as ``text`` from the text source.

    ``checked_records`` reads files of one-line records straight from ``text``; only the
    other files, and the properties that tell a record's position, put lines in order.
    """

    def __init__(self, text: DataFrame, dialect: Dialect):
        self.text, self.dialect = text, dialect
        self.columns = None

    @cached_property
    def _ordered(self) -> ExtractScan:
        return scan_records(positioned_lines(self.text), self.dialect)

    @property
    def records(self) -> DataFrame:
        return self._ordered.records

    @property
    def files(self) -> DataFrame:
        return self._ordered.files

    def for_columns(self, columns: Sequence[str]) -> ExtractScan:
        return self._ordered.for_columns(columns)

    def checked_records(self) -> DataFrame:
        """``file_name``, ``header`` and ``fields`` of every record, failing at write time on
        the first malformed one."""
        file_name = F.col("_metadata.file_path")
        starts = F.col("_metadata.file_block_start") == 0
        first = self.text.where(starts).select(F.hex(F.col("value").cast("binary")).alias("line")).first()
        if first is None:
            return self._checked_in_order()
        text, bad = decode_bytes(F.col("value").cast("binary"), self.dialect.encoding)
        is_header = F.col("value").cast("binary") == F.unhex(F.lit(first["line"]))
        lines = self.text.select(
            file_name.alias("file_name"), text.alias("text"), bad.alias("bad"), is_header.alias("is_header"),
            F.when(starts, F.monotonically_increasing_id()).alias("place"),
        )
        shown = F.regexp_replace(F.regexp_replace("text", "\r$", ""), "^\\x{FEFF}", "")
        header = lines.where("is_header").select(split_fields(shown, self.dialect.sep).alias("header")).first()["header"]
        # A file is read as it comes if it begins with the same header, has it once, and
        # all its lines are sound records.
        judged = lines.groupBy("file_name").agg(
            (
                (F.min("place") == F.min(F.when(F.col("is_header"), F.col("place"))))
                & (F.count_if("is_header") == 1)
                & F.lit(header != [None])
                & ~F.max(F.col("bad") | (ends_open(F.col("text"), self.dialect.sep) == 1))
                & (F.max(count_fields(F.col("text"), self.dialect.sep)) <= len(header))
            ).alias("plain")
        )
        others = [row["file_name"] for row in judged.where("plain IS NOT TRUE").select("file_name").collect()]
        line = F.regexp_replace("text", "\r$", "")
        data = lines.where(~F.col("is_header") & (line != ""))
        if others:
            data = data.where(~F.col("file_name").isin(others))
        names = F.array(*[F.lit(name).cast("string") for name in header])
        plain = data.select("file_name", names.alias("header"), split_fields(line, self.dialect.sep).alias("fields"))
        if not others:
            return plain
        rest = FileScan(self.text.where(file_name.isin(others)), self.dialect)
        return plain.unionByName(rest._checked_in_order())

    def _checked_in_order(self) -> DataFrame:
        return self._ordered.checked_records().select("file_name", "header", "fields")


def scan_records(lines: DataFrame, dialect: Dialect, block_lines: int = BLOCK_LINES) -> ExtractScan:
    """Parse ``(file_name, line_no, line)`` byte lines into CSV records."""
    text, bad = decode_bytes(F.col("line"), dialect.encoding)
    if dialect.encoding == UTF8:
        text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    decoded = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        text.alias("text"),
        bad.alias("bad"),
    )
    line_no = F.col("line_no")
    decoded = decoded.withColumns(
        {
            "end0": ends_open(F.col("text"), dialect.sep),
            # Inside a quoted field, a line reads as if it began with its quote.
            "end1": ends_open(F.concat(F.lit('"'), "text"), dialect.sep),
            "blank": F.regexp_replace("text", "\r$", "") == "",
            "block": F.floor((line_no - 1) / F.lit(block_lines)).cast("bigint"),
        }
    )

    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = _with_open_state(decoded, before, "open")
    as_start = {h: F.col(f"open{h}") == 0 for h in (0, 1)}
    scanned = scanned.withColumns(
        {
            **{f"last{h}": F.max(F.when(as_start[h], line_no)).over(upto) for h in (0, 1)},
            **{
                f"cnt{h}": F.sum(F.when(as_start[h] & ~F.col("blank"), 1).otherwise(0)).over(upto)
                for h in (0, 1)
            },
        }
    )
    # Every later branch (block summaries, single and multi-line records, headers,
    # per-file checks) reads this one materialised copy instead of re-reading and
    # re-shuffling the input.
    scanned = materialize(scanned)

    summary = scanned.groupBy("file_name", "block").agg(
        *[F.max_by(F.when(as_start[h], F.col("end0")).otherwise(F.col("end1")), line_no).alias(f"end{h}") for h in (0, 1)],
        *[F.max(f"last{h}").alias(f"blast{h}") for h in (0, 1)],
        *[F.max(f"cnt{h}").alias(f"bcnt{h}") for h in (0, 1)],
    )
    by_block = Window.partitionBy("file_name").orderBy("block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    whole_file = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summary = _with_open_state(summary, earlier, "off").withColumnRenamed("off0", "off")
    summary = summary.withColumns(
        {
            "after": F.when(F.col("off") == 0, F.col("end0")).otherwise(F.col("end1")),
            "blast": F.when(F.col("off") == 0, F.col("blast0")).otherwise(F.col("blast1")),
            "bcnt": F.when(F.col("off") == 0, F.col("bcnt0")).otherwise(F.col("bcnt1")),
        }
    )
    summary = summary.select(
        "file_name",
        "block",
        "off",
        F.max("blast").over(earlier).alias("prev_last"),
        F.coalesce(F.sum("bcnt").over(earlier), F.lit(0)).alias("prev_cnt"),
        # The start of the record that a file leaves open.
        F.when(F.last("after").over(whole_file) == 1, F.max("blast").over(whole_file)).alias("open_start"),
    )

    off0 = F.col("off") == 0
    located = scanned.join(summary, ["file_name", "block"]).select(
        "file_name",
        "line_no",
        "text",
        "bad",
        "blank",
        "end0",
        F.when(off0, as_start[0]).otherwise(as_start[1]).alias("start"),
        F.coalesce(F.when(off0, F.col("last0")).otherwise(F.col("last1")), F.col("prev_last")).alias(
            "record_start"
        ),
        (F.col("prev_cnt") + F.when(off0, F.col("cnt0")).otherwise(F.col("cnt1"))).alias("ordinal"),
        "open_start",
    )

    single_line = F.col("start") & (F.col("end0") == 0)
    singles = located.where(single_line & ~F.col("blank")).select(
        "file_name",
        F.col("line_no").alias("record_start"),
        "ordinal",
        F.regexp_replace("text", "\r$", "").alias("text"),
        "bad",
        F.lit(False).alias("unterminated"),
    )

    # Of a record left open only the first line is kept, and its quote closed, so that
    # its fields can be counted.
    left_open = F.coalesce(F.col("record_start") == F.col("open_start"), F.lit(False))
    part = F.when(~left_open | (F.col("line_no") == F.col("record_start")), F.struct("line_no", "text"))
    joined_lines = (
        located.where(~single_line)
        .groupBy("file_name", "record_start")
        .agg(
            F.min("ordinal").alias("ordinal"),
            F.array_sort(F.collect_list(part)).alias("parts"),
            F.max("bad").alias("bad"),
            F.max(left_open).alias("unterminated"),
        )
        .select(
            "file_name",
            "record_start",
            "ordinal",
            F.concat(
                F.regexp_replace(F.array_join(F.transform("parts", lambda p: p["text"]), "\n"), "\r$", ""),
                F.when(F.col("unterminated"), F.lit('"')).otherwise(F.lit("")),
            ).alias("text"),
            "bad",
            "unterminated",
        )
    )

    records = singles.unionByName(joined_lines).withColumn("fields", split_fields(F.col("text"), dialect.sep))
    headers = scanned.where(F.col("line_no") == 1).select(
        "file_name",
        split_fields(F.regexp_replace("text", "\r$", ""), dialect.sep).alias("header"),
        F.col("bad").alias("bad_header"),
    )
    # A join by file name would bring all records of a file to one task.
    with_header = records.join(F.broadcast(headers), "file_name")

    files = with_header.groupBy("file_name").agg(
        F.first("header").alias("header"),
        F.count_if(F.col("ordinal") > 1).alias("record_count"),
        F.max("bad").alias("any_bad"),
        F.max("unterminated").alias("any_open"),
        F.max(F.size("fields") > F.size("header")).alias("any_long"),
    )

    data = with_header.where(F.col("ordinal") > 1).select(
        "file_name",
        (F.col("ordinal") - 1).alias("record_no"),
        F.col("record_start").alias("line_no"),
        "fields",
        "header",
        "bad",
        "bad_header",
        "unterminated",
    )
    return ExtractScan(records=data, files=files)
