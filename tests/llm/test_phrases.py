"""Set phrases against a plain count of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import phrases
from ledgerlake.llm.phrases import find_collocations


def plain_collocations(rows, min_count, longest=5, top=None):
    """All phrases counted one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[lang, tuple(words[i:j])] += 1
    candidates = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    inside = set()
    for (lang, words), n in candidates.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words) and n >= counts[lang, words[i:j]]:
                    inside.add((lang, words[i:j]))
    found = []
    for (lang, words), a in candidates.items():
        if (lang, words) in inside:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, " ".join(words), a, left, right, totals[lang], score))
    ranked = []
    for lang in {row[0] for row in found}:
        order = sorted((r for r in found if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, k, *row[1:]) for k, row in enumerate(order[:top], 1)]
    return sorted(ranked)


@pytest.fixture(scope="module")
def texts():
    """Invented sentences: frequent phrases among random words, with odd rows."""
    chance = random.Random(7)
    words = ["Zum", "Beispiel", "new", "york", "city", "the", "of", "a", "é", " ", "x\x85y", "-"]
    made = []
    for k in range(300):
        parts = [chance.choice(["new york city", "the new york", "a a a a", "zum beispiel", chance.choice(words)]) for _ in range(chance.randrange(30))]
        gaps = [chance.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for _ in parts]
        made.append((k, chance.choice(["en", "de", None, "und"]), "".join(p + g for p, g in zip(parts, gaps))))
    return [*made, (300, "en", None), (301, "en", ""), (302, None, " . "), (303, "fr", "new york"), (303, "fr", "new york")]


def test_phrases_match_a_plain_count(spark, texts):
    docs = spark.createDataFrame(texts, "n long, lang string, text string").repartition(3)
    for least, top in ((5, None), (2, 7)):
        got = sorted(tuple(row) for row in find_collocations(docs, min_count=least, top=top).collect())
        assert got == plain_collocations([row[1:] for row in texts], least, top=top)


def test_counts_do_not_depend_on_chunks(texts, monkeypatch):
    batch = pa.RecordBatch.from_arrays([pa.array([row[1] or "und" for row in texts]), pa.array([row[2] or "" for row in texts])], ["lang", "text"])
    everything = np.full(8, 255, np.uint8)
    counters = phrases._count_words, phrases._count_runs(lambda: everything), phrases._count_windows(5, lambda: (everything, everything))

    def counted(counter):
        found = Counter()
        for part in counter(iter([batch, batch.slice(5, 9)])):
            for *row, n in zip(*(column.to_pylist() for column in part.columns)):
                found[tuple(row)] += n
        return found

    whole = [counted(counter) for counter in counters]
    for name, size in {"_CHUNK": 50, "_ROWS": 60, "_NUMBERED": 5, "_SLICE": 7}.items():
        monkeypatch.setattr(phrases, name, size)
    assert [counted(counter) for counter in counters] == whole


def test_texts_without_words_have_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("en", ""), ("en", ".,;")], "lang string, text string")
    assert find_collocations(docs, min_count=1).count() == 0
    assert find_collocations(docs.limit(0), min_count=1).count() == 0


def test_only_triples_of_frequent_pairs_are_counted():
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array(["a b c d", "b c d. a b"])], ["lang", "text"])
    everything, nothing = np.full(8, 255, np.uint8), np.zeros(8, np.uint8)

    def counts(screen, size):
        return sorted(n for part in phrases._count_runs(lambda: screen, size)(iter([batch])) for n in part["n"].to_pylist())

    assert counts(everything, 2) == [2, 2, 2]
    assert counts(everything, 3) == [1, 2]
    assert counts(nothing, 2) == counts(nothing, 3) == []


def test_windows_begin_with_frequent_triples():
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array(["a b c d", "b c d. a b"])], ["lang", "text"])
    everything, nothing = np.full(8, 255, np.uint8), np.zeros(8, np.uint8)

    def windows(triples):
        return sorted(tuple(row.values()) for part in phrases._count_windows(4, lambda: (everything, triples))(iter([batch])) for row in part.to_pylist())

    assert windows(nothing) == []
    assert windows(everything) == [("en", "a", "b", "c", "d", 1), ("en", "b", "c", "d", None, 2)]


def test_triples_of_a_task_are_added_up(monkeypatch):
    monkeypatch.setattr(phrases, "_CHUNK", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 20), pa.array(["a b c d"] * 20)], ["lang", "text"])
    counted = phrases._count_runs(lambda: np.full(8, 255, np.uint8), 3)(iter([batch]))
    assert [n for part in counted for n in part["n"].to_pylist()] == [20, 20]


def test_short_phrases_alone(spark, texts):
    docs = spark.createDataFrame(texts, "n long, lang string, text string")
    for longest in (2, 3):
        got = sorted(tuple(row) for row in find_collocations(docs, min_count=5, longest=longest).collect())
        assert got == plain_collocations([row[1:] for row in texts], 5, longest)
