"""Operators that compare documents with each other."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import fingerprints
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.fingerprints import PrefixHashes, fingerprint, likeness, map_with_next
from ledgerlake.llm.mixing import mix_sources, plan_mix
from ledgerlake.llm.near_duplicates import choose_bands, drop_near_duplicates, join_near_duplicates
from ledgerlake.llm.repeats import remove_repeats


def random_texts(seed=3):
    """Documents with copies, edited copies and shared passages."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(60)) for _ in range(n)]
    base, passage, texts = words(80), words(25), []
    for i in range(12):
        edited = list(base)
        for _ in range(i % 5):
            edited[rng.randrange(80)] = "new"
        texts.append(" ".join(edited))
        texts.append(" ".join(words(20) + passage + words(10)))
    return texts + ["same same same " * 30, "a b", "a b", "", " \n", None, None]


def docs_of(spark, texts):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size bigint, node string, doc string")


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (101, 100), (7, 7), (200, 100), (50, 50), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 200: 100}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_bands_reach_their_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 512
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.999, 20)


@pytest.mark.parametrize("block_sets", [512, 3])
def test_near_duplicates_equal_brute_force(spark, block_sets):
    texts = random_texts()
    grams = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    near = [{j for j in range(len(texts)) if j != i and g & grams[j] and len(g & grams[j]) >= 0.8 * len(g | grams[j])} for i, g in enumerate(grams)]
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in near[i])]) for i in range(len(texts))]
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in join_near_duplicates(docs, block_sets=block_sets).collect()}
    assert got == {i: (classes[i], len(near[i])) for i in range(len(texts))}
    if block_sets > 3:
        kept = drop_near_duplicates(docs.union(docs.limit(2)))
        assert kept.columns == docs.columns
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(classes))
        assert join_near_duplicates(docs.limit(0)).count() == 0
        nameless = docs.limit(3).withColumn("doc_id", F.lit(None).cast("bigint"))
        assert join_near_duplicates(nameless).where("class_id is null").count() == 3


@pytest.mark.parametrize("group_words", [1_000_000, 60])
def test_repeats_equal_brute_force(spark, group_words):
    texts, window = random_texts(), 20
    first, want = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        spans = [tuple(words[q : q + window]) for q in range(len(words) - window + 1)]
        gone = {k for q, span in enumerate(spans) if first.setdefault(span, i) < i for k in range(q, q + window)}
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    docs = docs_of(spark, texts)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs, window=window, group_words=group_words).collect()}
    assert got == want and any(removed for _, removed, _ in want.values())
    if group_words > 60:
        assert remove_repeats(docs.limit(0)).count() == 0
        nameless = docs.limit(2).withColumn("doc_id", F.lit(None).cast("bigint")).union(docs.limit(2))
        assert remove_repeats(nameless, window=window).agg(F.sum("n_removed")).first()[0] == 0


def test_mix_reaches_targets(spark):
    texts = ["w " * (i % 40 + 1) for i in range(3000)] + [None, "", "w " * 40_000]
    rows = [(i, t, ["a", "b", None, "c"][i % 4], "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, target string")
    planned = plan_mix(docs, (5, 2, 1)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies").toPandas()
    assert len(planned) == len(texts) and planned["copies"].max() <= 3
    by = planned.assign(taken=planned["size"] * planned["copies"]).groupby("source", dropna=False)
    sums = by.agg({"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (sums["size"] == sums["source_size"]).all()
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1e-3
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all()
    small = sums[sums["size"] < 30_000]
    assert (abs(small["taken"] / small["target"] - 1) < 0.02).all()
    # A source is off by half its longest document at most, and a step of the shares.
    assert (abs(sums["taken"] - sums["target"]) <= by["size"].max() / 2 + sums["source_size"] / 100).all()
    mixed = mix_sources(docs, (5, 2, 1))
    assert mixed.columns == docs.columns and mixed.count() == planned["copies"].sum()
    assert plan_mix(docs.limit(0), (5, 2, 1)).count() == 0


def test_targets_share_the_excess_again(spark):
    texts = {"a": 10, "b": 100, "c": 1000, None: 5}
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(texts.items())], "doc_id bigint, text string, source string")
    got = {r["source"]: r["target"] for r in plan_mix(docs, (5, 2, 1)).select("doc.source", "target").collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 770.0, None: 15.0}


def test_prefix_hashes_and_likeness():
    one, other = PrefixHashes("xx the same words, then this"), PrefixHashes("the same words, then that")
    assert one.common_extension(3, other, 0) == len("the same words, then th")
    text = "".join(random.Random(5).choices("abcdefgh ", k=5000))
    assert likeness(fingerprint(text), fingerprint(text)) == 1 and fingerprint("") == fingerprint("")
    assert 0.8 < likeness(fingerprint(text), fingerprint(text[:2400] + "X" + text[2400:])) < 1
    assert likeness(fingerprint(text), fingerprint(text[::-1] + "!")) < 0.01


def test_likeness_counts_the_middle():
    text = "".join(random.Random(6).choices("abcdefgh ", k=20_000))
    assert likeness(fingerprint("X" + text[1:-1] + "X"), fingerprint(text)) > 0.95
    edited = "Y".join(text[i : i + 2000] for i in range(0, len(text), 2000))
    assert 0.85 < likeness(fingerprint("Y" + edited + "Y"), fingerprint(text)) < 1
    assert len(fingerprint("long " * 40_000)) < 2000


def test_texts_are_hashed_once_in_a_walk(monkeypatch):
    hashed = []
    monkeypatch.setattr(fingerprints, "PrefixHashes", lambda text: hashed.append(text) or PrefixHashes(text))
    texts = [f"text number {i} of a walk" for i in range(5)]
    for text, following in zip(texts, texts[1:]):
        fingerprint(text), fingerprint(text + following), fingerprint(following)
    assert len(hashed) == len(set(hashed)) == 9


def test_next_documents(spark):
    texts = ["a", "bé", None, "", "long " * 40_000, "f"]
    docs = docs_of(spark, texts).repartition(3)
    show = lambda doc, text, following: {"doc": doc, "text": text, "following": following}
    schema = "doc bigint, text string, following string"
    got = {r["doc"]: (r["text"], r["following"]) for r in map_with_next(docs, show, schema).collect()}
    plain = [t or "" for t in texts]
    assert got == {i: (t, plain[(i + 1) % len(plain)]) for i, t in enumerate(plain)}
    assert map_with_next(docs.limit(0), show, schema).count() == 0
    assert map_with_next(docs.where("doc_id = 0"), show, schema).first()["following"] == "a"
    repeated = docs.union(docs).withColumn("doc_id", F.expr("nullif(doc_id, 1)"))
    assert map_with_next(repeated, show, schema).count() == 2 * len(texts)


def test_pipeline_keeps_clean_documents(spark, tmp_dir):
    """Made-up insults stand for toxic documents."""
    fine = [" ".join(f"{w}{i}" for w in "the river runs past our quiet house every morning while birds sing".split()) for i in range(60)]
    texts = fine + [f"you stupid idiot clown {i} shut up now" for i in range(20)] + [fine[0], "bench mark question with exactly these words", None]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 80)) for i in range(80)], "doc_id bigint, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, "Bench mark question, with exactly these words")], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, tmp_dir)
        assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 82]
    assert corpus_pipeline.run(spark, tmp_dir).count() > 0


@pytest.mark.parametrize("labels", [[], [(99, 1)], [(2, 1)]])
def test_without_usable_labels_no_document_is_toxic(spark, tmp_dir, labels):
    docs = spark.createDataFrame([(0, "a calm day"), (1, ""), (2, None)], "doc_id bigint, text string")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, tmp_dir).count() == 3
