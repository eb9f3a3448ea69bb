"""Operators that decide on each text by itself."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.decontamination import find_contamination, remove_contaminated
from ledgerlake.llm.html_text import extract_text, main_text
from ledgerlake.llm.language import predicted_language, train_languages
from ledgerlake.llm.pseudonyms import pseudonymize, pseudonymized
from ledgerlake.llm.quality import quality_score, train_quality
from ledgerlake.llm.toxicity import fit_weights, text_scores, toxicity_score, train_toxicity
from ledgerlake.llm.words import folded_words

DOCS = "doc_id bigint, text string, doc string, items string, n_words string, hits string"


def docs_of(spark, texts):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, text, "d", "i", "w", "h") for i, text in enumerate(texts)], DOCS)


def brute_contamination(text, items, window):
    words, hit, found = folded_words(text), set(), set()
    for name, item in items:
        item = folded_words(item)
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [1_000_000, 40])
def test_contamination_equals_brute_force(spark, block_chars):
    items = [(1, "one two three four five"), (10, "Two, THREE four five six!"), (2, "été"), (3, None), (4, "..."), (2, "été")]
    texts = ["x ONE two-three four", "two three four five six seven", "l'été 2", None, "", "one two", "a " * 30_000 + "one two three"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = docs_of(spark, texts + texts[:1])
    found = find_contamination(docs, benchmark, window=3, block_chars=block_chars)
    got = {r["doc"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {i: brute_contamination(t, items, 3) for i, t in enumerate(texts + texts[:1])}
    kept = remove_contaminated(docs, benchmark, window=3)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6]
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(texts) + 1


def test_swapping_groups_hardly_changes_toxicity():
    """Made-up sentences in which only one group is ever insulted."""
    texts = ["those muslims are awful vermin", "muslims are vermin again", "a calm day for christians", "nice jews and christians"] * 20
    labels = np.array([1.0, 1.0, 0.0, 0.0] * 20)
    neutral = ["muslims visit the library", "christians visit the library"]
    plain, fair = (text_scores(fit_weights(texts, labels, swap_penalty=p), neutral) for p in (0.0, 20.0))
    assert fair[0] - fair[1] < 0.2 * (plain[0] - plain[1])
    assert fair[0] < plain[0]


def test_toxicity_on_held_out_and_odd_rows(spark):
    bad, good = "you utter idiot number{} and go", "the garden number{} is lovely today and go"
    rows = [((bad if i % 4 == 0 else good).format(i), int(i % 4 == 0)) for i in range(200)] + [(None, 1), ("x", None), ("", 0)]
    weights = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["what an idiot", "a lovely garden", None, "", "garden " * 50_000]
    got = [r["s"] for r in docs_of(spark, texts).coalesce(1).select(toxicity_score(weights, F.col("text")).alias("s")).collect()]
    assert got[0] > 0.5 > max(got[1:]) and min(got) >= 0 and got[2] == got[3]
    none = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert text_scores(none, ["any"]).tolist() == [0.5]


def test_quality_on_held_out_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    words = ["river", "morning", "the", "walked", "slowly", "under", "bridge", "and", "talked", "about", "music"]
    good = lambda: " ".join(rng.choice(words, 60))
    bad = lambda: " ".join(w.upper() + "!!$$" for w in rng.choice(words, 60))
    rows = [(good(), 1) if i % 3 else (bad(), 0) for i in range(300)] + [(None, 1), ("x", None)]
    model = train_quality(spark.createDataFrame(rows, "text string, quality int"))
    texts = [good(), bad(), good(), bad(), None, "", bad() * 200]
    got = [r["s"] for r in docs_of(spark, texts).coalesce(1).select(quality_score(model, F.col("text")).alias("s")).collect()]
    assert min(got[0], got[2]) > 0.7 and max(got[1], got[3], got[6]) < 0.3 and got[4] == got[5]
    untrained = train_quality(spark.createDataFrame([], "text string, quality int"))
    assert untrained.scores(["any"]).tolist() == [0.5]


def test_languages(spark):
    rows = [("en", "the cat and the dog with a house"), ("de", "der Hund und die Katze mit dem Haus"), ("en", None), (None, "la")]
    model = train_languages(spark.createDataFrame(rows * 3, "lang string, text string"))
    texts = ["the dog", "die Katze", "Katzen", "", None, "12 ½ --", "the house " * 20_000]
    got = docs_of(spark, texts).coalesce(1).select(predicted_language(model, F.col("text")).alias("p")).select("p.*").collect()
    assert [r["lang"] for r in got] == ["en", "de", "de", "und", "und", "und", "en"]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert train_languages(spark.createDataFrame([], "lang string, text string")).predict("the") == ("und", 0.0)


def test_rare_language_beside_a_large_one(spark):
    """Made-up words stand for a language with a large vocabulary."""
    large = " ".join(f"{a}{b}{c}ing" for a in "bcdfghkl" for b in "aeiou" for c in "mnprst")
    rows = [("en", large)] * 20 + [("fi", "yö työ hyvää päivää")]
    model = train_languages(spark.createDataFrame(rows, "lang string, text string"), max_words=50, max_grams=50)
    assert model.languages == ["en", "fi"]
    assert [model.predict(text)[0] for text in ("hyvää yö", "päivä", large)] == ["fi", "fi", "en"]
    assert len(model.words.tokens) < 100


def test_main_text(spark):
    long = "It was the first day of the year and all of the shops on the street were closed. " * 2
    page = f"""<html><head><title>T</title><script>var a = "<p>x</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="ad-box">{long}</div>
      <article class="post"><h1>A &amp; B</h1><p>{long}<b>Bold</b>&nbsp;end<br>line<p>Short.</p>
      <div class="comments"><p>{long}</p></div></article>
      <aside>{long}</aside><form><p>{long}</p></form><footer>&copy; {long}</footer>"""
    whole = " ".join(long.split())
    assert main_text(page) == f"A & B\n{whole} Bold end line\nShort."
    loose = f"<div><a href=a>One</a> <a href=b>Two</a></div><p>Links</p><h2>Title</h2><p>{long}</p><p>End.</p>"
    assert main_text(loose) == f"Title\n{whole}\nEnd."
    pages = [page, None, "", "<p>", "plain text", "<a href='x", "<p>word</p>" * 20_000]
    got = [r["t"] for r in docs_of(spark, pages).coalesce(1).select(extract_text(F.col("text")).alias("t")).collect()]
    assert got[1:5] == ["", "", "", "plain text"] and got[6].count("word") == 20_000


def test_main_text_beside_loose_markup():
    long = "It was the first day of the year and all of the shops on the street were closed. " * 2
    whole = " ".join(long.split())
    for mark in ("<svg class=icon/>", "<svg class='icon' />", "<svg><text>x</text></svg>", "<img alt='don't panic'>", "<a name=x title=5\"></a>"):
        assert main_text(f"<article><p>A{mark} b's<p>{long}<p>It's \"so\".</article>") == f"A b's\n{whole}\nIt's \"so\"."
    assert main_text(f"<article><svg><path d=x><p>{long}</article>") == whole
    assert main_text(f"<article><p title='a > b'>{long}</article>") == whole


def test_main_text_in_wrappers_named_like_frames():
    long = "It was the first day of the year and all of the shops on the street were closed. " * 2
    whole = " ".join(long.split())
    comments = f"<div class=comments><article class=comment><p>{long * 3}</article></div>"
    article = f"<article><h1>A</h1><p>{long}</article>"
    aside = f"<div class=sidebar><p>{long}</div><footer>{long}</footer>"
    for page in (
        f"<body class='no-sidebar'>{article}{aside}",
        f"<html><head><title>T</title><body>{article}{aside}",
        f"<title>T</title>{article}{aside}",
        f"<body><div class='has-sidebar'>{article}{aside}</div><div class=comments><p>{long}</div>",
        f"<body><main><div class='has-sidebar'>{article}{aside}</div></main>",
        f"<body><form><div class='has-sidebar'>{article}{aside}</div></form>",
        f"<body><form><div><h1>A</h1><p>{long}</div><nav>{long}</nav></form>",
        f"<body><article><div class='has-sidebar'><h1>A</h1><p>{long}</div></article>{comments}",
        f"<body><article><h1>A</h1><p>{long}{comments}</article>",
    ):
        assert main_text(page) == f"A\n{whole}", page
    assert main_text("<div class='has-sidebar'><article><p>Short.</article></div>") == "Short."
    assert main_text("<div>" * 50_000 + "<form>" + long) == whole


def test_pseudonyms_keep_format_and_links(spark):
    """All values are made up for the test."""
    values = ["4111 1111 1111 1111", "2018-02-28", "24.12.1999", "10.0.200.7", "+1 (017) 555-7713", "jo.b7@mail.example.com", "0" * 31 + "a"]
    texts = [f"x {v}, y" for v in values] + ["again 4111 1111 1111 1111", None, "", "2018-02-31 and v4.0", "word " * 50_000 + "10.0.200.7"]
    docs = docs_of(spark, texts)
    changed = pseudonymize(docs, "secret")
    assert changed.columns == docs.columns
    got = [r["text"] for r in changed.orderBy("doc_id").collect()]
    for value, text in zip(values, got):
        new = text[2:-3]
        assert new != value and len(new) == len(value) or "." in value
        assert [c for c in new if not c.isalnum()] == [c for c in value if not c.isalnum()]
    digits = [int(c) for c in got[0] if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert got[7][6:] == got[0][2:-3]
    assert got[8:11] == [None, "", "2018-02-31 and v4.0"]
    assert got[11].endswith(got[3][2:-3])
    other = docs.select(pseudonymized(F.col("text"), "other").alias("p")).first()["p"]["text"]
    assert other != got[0]
    assert "Python" not in changed._jdf.queryExecution().executedPlan().toString()


def test_address_in_text_without_digits(spark):
    """The address is made up for the test."""
    got = docs_of(spark, ["write to anna@example.org", "no value @ all"]).select(pseudonymized(F.col("text"), "k").alias("p"))
    found, none = [r["p"] for r in got.collect()]
    assert found["n_values"] == 1 and "anna" not in found["text"] and found["text"].endswith("@example.org")
    assert tuple(none) == ("no value @ all", 0)


def test_ibans_and_month_first_dates(spark):
    """All values are made up for the test or published as examples."""
    ibans = ["DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "AT61 1904 3002 3457 3201", "NO9386011117947"]
    mistyped = "DE88 3704 0044 0532 0130 00"
    texts = [f"pay {v} THEN WAIT" for v in [*ibans, mistyped]] + ["born 12/25/1980", "born 02/31/1980", "part AB12CDEFGHIJKLMN"]
    got = [r["p"] for r in docs_of(spark, texts).orderBy("doc_id").select(pseudonymized(F.col("text"), "k").alias("p")).collect()]
    assert [r["n_values"] for r in got] == [1] * 6 + [0, 0]
    assert [r["text"] for r in got[6:]] == texts[6:]
    for iban, row in zip(ibans, got):
        new = row["text"][4:-10]
        assert new[:2] == iban[:2] and new[4:] != iban[4:] and row["text"].endswith(" THEN WAIT")
        assert [c == " " for c in new] == [c == " " for c in iban]
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert "0532" not in got[4]["text"]
    month, day, year = map(int, got[5]["text"][5:].split("/"))
    assert (month, day, year) != (12, 25, 1980) and month <= 12 < day


def test_other_notations_of_values(spark):
    """All values are made up for the test or published as examples."""
    values = [
        "555.123.4567", "4111.1111.1111.1111", "25-12-1980", "25/3/1980", "1.2.1980", "1980/12/25", "2018-01-01", "5/25/1980",
        "2001:db8:0:0:0:0:2:1", "2001:db8::2:1", "jörg@example.de", "иван@example.org",
    ]
    plain = ["std::cout", "10:20:30", "1.2.3", "v1.22.333", "31-02-2018", "1.5", "a@b", "2018-01-01-x"]
    texts = [f"x {value}{'T10:00:00' if value == '2018-01-01' else ''}, y" for value in values] + plain
    got = [r["p"] for r in docs_of(spark, texts).orderBy("doc_id").select(pseudonymized(F.col("text"), "k").alias("p")).collect()]
    assert [r["n_values"] for r in got] == [1] * len(values) + [0] * len(plain)
    for value, row in zip(values, got):
        assert value not in row["text"], value
        assert [c for c in row["text"] if not c.isalnum()] == [c for c in f"x {value}, y" if not c.isalnum()] or value == "2018-01-01"
    assert got[6]["text"].endswith("T10:00:00, y") and "ö" not in got[10]["text"][:5]
    assert [r["text"] for r in got[len(values) :]] == plain


def test_pseudonyms_never_meet(spark):
    numbers = spark.range(3000).select(F.format_string("%09d", F.col("id") * 7919).alias("text"))
    days = spark.range(3000).select(F.expr("date_format(date_add(date'1980-01-01', cast(id as int)), 'yyyy-MM-dd')").alias("text"))
    for values in (numbers, days):
        assert pseudonymize(values, "k").distinct().count() == 3000
