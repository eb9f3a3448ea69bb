"""Fingerprints of texts from prefix polynomial hashes.

The prefix array of a text holds the polynomial hash of each of its prefixes, modulo two
primes. It gives the hash of any span in constant time, so two spans are compared at
once and the longest common extension of two positions is found by binary search.

A fingerprint keeps the hashes of a text's beginnings and endings at lengths that grow
by an eighth. Two fingerprints tell by the same binary search how far their texts agree
from either end. It also keeps the hashes of all spans between cuts that the text itself
chooses, about a hundred characters apart, so that equal passages are found anywhere.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (911_382_323, 972_663_749)
_INVERSES = tuple(pow(base, -1, prime) for base, prime in zip(_BASES, _PRIMES))
_powers: dict[int, np.ndarray] = {}
#: A text is cut before runs of so many characters whose hash is a multiple of the second
#: number, but not right after another such run; and within spans of the last size.
_CUT_RUN, _CUT_EVERY, _CUT_APART, _LONGEST_SPAN = 16, 64, 32, 0xFFF
#: Rows of one block of the id order, about.
BLOCK_ROWS = 100_000


def _power_table(which: int, n: int, bases: tuple[int, ...] = _BASES) -> np.ndarray:
    table = _powers.get(bases[which], np.ones(1, np.int64))
    while len(table) < n:
        table = np.concatenate([table, table * pow(bases[which], len(table), _PRIMES[which]) % _PRIMES[which]])
    _powers[bases[which]] = table
    return table


class PrefixHashes:
    """Equality of spans and longest common extensions over the code points of a text."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
        self.size, self.sums = len(points), []
        for which, prime in enumerate(_PRIMES):
            terms = points * _power_table(which, self.size)[: self.size] % prime
            self.sums.append(np.concatenate([[0], np.cumsum(terms)]) % prime)

    def spans(self, starts, ends, longest: int) -> np.ndarray:
        """One number per span ``[start, end)``, equal for equal spans, also of another
        text. ``longest`` is a size that both texts keep to: hashes are aligned by it."""
        out = np.zeros(np.shape(starts), np.int64)
        for which, prime in enumerate(_PRIMES):
            powers, sums = _power_table(which, longest + 1), self.sums[which]
            out = (out << 31) ^ ((sums[ends] - sums[starts]) % prime * powers[longest - np.asarray(starts)] % prime)
        return out

    def common_extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """How many code points from ``start`` equal those of ``other`` from
        ``other_start``, by binary search over span equality."""
        longest = max(self.size, other.size)
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            same = self.spans(start, start + middle, longest) == other.spans(other_start, other_start + middle, longest)
            low, high = (middle, high) if same else (low, middle - 1)
        return low


def _lengths(size: int) -> list[int]:
    lengths, length = [], 1
    while length <= size:
        lengths.append(length)
        length += max(1, length // 8)
    return lengths


def _span_codes(hashes: PrefixHashes) -> str:
    """Three hex digits for the length and five for the hash of each span between cuts."""
    n, sums, prime = hashes.size, hashes.sums[0], _PRIMES[0]
    inverses = _power_table(0, n + 1, _INVERSES)
    runs = max(0, n - _CUT_RUN + 1)
    found = (sums[n - runs + 1 :] - sums[:runs]) % prime * inverses[:runs] % prime if runs else np.empty(0, np.int64)
    cuts = np.flatnonzero(found % _CUT_EVERY == 0)
    cuts = [0, *cuts[np.diff(cuts, prepend=-_CUT_APART) >= _CUT_APART].tolist(), n]
    edges = np.array([at for start, end in zip(cuts, cuts[1:]) for at in range(start, end, _LONGEST_SPAN)] + [n], np.int64)
    start, end = edges[:-1], edges[1:]
    codes = (sums[end] - sums[start]) % prime * inverses[start] % prime & 0xFFFFF
    return ((end - start) << 20 | codes).astype(">u4").tobytes().hex()


def _spans_between(codes: str, start: int, end: int) -> Counter:
    """The codes of the spans that lie within ``[start, end)``, with their numbers."""
    found, at = Counter(), 0
    for i in range(0, len(codes), 8):
        size = int(codes[i : i + 3], 16)
        if start <= at and at + size <= end:
            found[codes[i : i + 8]] += 1
        at += size
    return found


@lru_cache(maxsize=2)
def fingerprint(text: str) -> str:
    """The size in hex, the hash of the whole text, four hex digits for each beginning and
    each ending, then eight for each span between cuts. Equal texts have equal fingerprints.

    The last two are kept: in a walk through texts that compares each with the next, every
    text comes up twice."""
    hashes = PrefixHashes(text)
    n, lengths = hashes.size, np.array(_lengths(hashes.size), np.int64)
    whole = hashes.sums[0][n] << 31 ^ hashes.sums[1][n]
    heads = (hashes.sums[0][lengths] ^ hashes.sums[1][lengths] >> 8) & 0xFFFF
    tails = np.zeros(len(lengths), np.int64)
    for which, prime in enumerate(_PRIMES):
        sums, start = hashes.sums[which], n - lengths
        inverses = _power_table(which, n + 1, _INVERSES)
        tails ^= ((sums[n] - sums[start]) % prime * inverses[start] % prime) >> 8 * which
    codes = (np.concatenate([heads, tails]) & 0xFFFF).astype(">u2").tobytes().hex()
    return f"{n:x}-{int(whole):016x}-{codes}-{_span_codes(hashes)}"


def likeness(one: str, other: str) -> float:
    """How much of the longer text the two share at its beginning and end and in spans
    between them, 0 to 1, as far as the fingerprints tell; 1 for equal ones."""
    if one == other:
        return 1.0
    (n, _, codes, spans), (m, _, others, other_spans) = one.split("-"), other.split("-")
    n, m = int(n, 16), int(m, 16)
    lengths, ends = _lengths(min(n, m)), []
    for at, other_at in ((0, 0), (len(codes) // 2, len(others) // 2)):
        low, high = 0, len(lengths)
        while low < high:
            middle = (low + high + 1) // 2
            i = 4 * (middle - 1)
            same = codes[at + i : at + i + 4] == others[other_at + i : other_at + i + 4]
            low, high = (middle, high) if same else (low, middle - 1)
        ends.append(lengths[low - 1] if low else 0)
    head, tail = ends
    both = _spans_between(spans, head, n - tail) & _spans_between(other_spans, head, m - tail)
    shared = head + tail + sum(int(code[:3], 16) * count for code, count in both.items())
    return min(shared, n, m) / max(n, m, 1)


def map_with_next(docs: DataFrame, function, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows ``function(id, text, next_text)`` with the text that follows in id order, the
    last being followed by the first.

    Ids are integers, null ones first; equal ids are ordered by a hash of their texts.
    Null texts count as empty. The order is cut into blocks of ids, each sorted and
    streamed by one task, which also gets the first row of the next block.
    """
    lowest = F.lit(-(1 << 63)).cast("bigint")
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), lowest).alias("doc"), F.coalesce(text_col, F.lit("")).alias("text"))
    spark = docs.sparkSession
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // BLOCK_ROWS)
    cuts = np.unique(rows.approxQuantile("doc", [i / blocks for i in range(1, blocks)], 0.1 / blocks)) if blocks > 1 else np.empty(0)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(np.float64), side="right"))

    rows = rows.withColumn("block", block_of("doc"))
    first = dict(tuple(r) for r in rows.groupBy("block").agg(F.min("doc")).collect())
    order = sorted(first)
    before = {first[block]: order[i - 1] for i, block in enumerate(order)}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.assign(ahead=0)
            extra = batch[batch["doc"].isin(before.keys())]
            extra = extra.assign(ahead=1, block=extra["doc"].map(before).astype("int32"))
            yield pd.concat([batch, extra])

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if held is not None and held.block == row.block and not held.ahead:
                    out.append(function(None if held.doc == -(1 << 63) else held.doc, held.text, row.text))
                held = row
            if out:
                yield pd.DataFrame(out)

    dealt = rows.mapInPandas(placed, "doc bigint, text string, block int, ahead int").repartition(blocks, "block")
    return dealt.sortWithinPartitions("block", "ahead", "doc", F.xxhash64("text"), "text").mapInPandas(stream, schema)
