"""Mixes sources to target weights by repeating and thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.catalog import staged

#: No source is repeated more often than this.
MAX_REPEATS = 3
#: Steps in which a source's share of extra copies is set.
SHARE_STEPS = 4096


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources in code point order, null last, take the ``weights`` in turn and share the
    total of all sizes by them. A target stops at ``max_repeats`` times its source, and
    the rest is shared anew among the others. In order of size per weight, the sources
    that stop come first, so running sums find the final share at once. The windows see
    one row per source.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.select("source", "source_size", F.element_at(cycle, place % len(weights) + 1).alias("weight"))
    limit = F.col("source_size") * max_repeats
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(total) - F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + limit
    shares = ranked.select("*", limit.alias("limit"), (left / F.sum("weight").over(rest)).alias("share"))
    stops = F.col("limit") <= F.col("weight") * F.col("share")
    first_open = F.min(F.when(~stops, F.struct((F.col("limit") / F.col("weight")).alias("at"), "share"))).over(total)
    return shares.select(
        "source", "source_size", F.when(stops, F.col("limit").cast("double")).otherwise(F.col("weight") * first_open["share"]).alias("target")
    )


def extra_shares(steps: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats``, how often every document of the source is taken, and
    ``extra``: those whose draw is below it are taken once more.

    ``steps (source, step, size)`` holds the words of each source by draw. ``extra`` is near the
    fraction of the source's rate. It is the step at which the words taken so far come
    nearest to the target, so that a few long documents don't carry a source far off.
    """
    so_far = Window.partitionBy("source").orderBy("step")
    sums = steps.select("source", F.col("step") + 1, F.sum("size").over(so_far)).toDF("of", "end", "words")
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    wanted = F.col("target") - F.col("repeats") * F.col("source_size")
    reached = targets.withColumn("repeats", repeats).join(sums, F.col("source").eqNullSafe(F.col("of")))
    nearest = reached.groupBy("source", "source_size", "target", "repeats").agg(F.min(F.struct(F.abs(F.col("words") - wanted).alias("off"), "end")).alias("n"))
    return nearest.select("source", "source_size", "target", "repeats", F.when(F.col("n.off") < wanted, F.col("n.end")).otherwise(0).alias("extra"))


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``(doc, size, source_size, target, copies)``: each row of ``docs`` whole, as a
    struct, with how often the mix takes it.

    A source's rate is its target over its size in words. A document is taken
    ``floor(rate)`` times, and once more with a probability equal to the fraction,
    decided by a hash of its id, text and ``seed``: reruns agree, and rows repeated
    whole are decided alike. The fraction is adjusted to the sizes that the hashes draw, so a source
    misses its target by little more than half a document. The stored shares of the sources tell
    Spark how small their table is, so that documents are not shuffled to meet it. Null texts have
    size 0; a source without words has target 0 and is not taken. A null source is a source of its own.
    """
    size, source = word_count(F.col(text_col)), F.col(source_col)
    step = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(SHARE_STEPS)).cast("int")
    steps = staged(docs.groupBy(source.alias("source"), step.alias("step")).agg(F.sum(size).alias("size")), "source-steps")
    sizes = steps.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = staged(extra_shares(steps, source_targets(sizes, weights, max_repeats)), "source-shares").withColumnRenamed("source", "of")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"), source.alias("source"), step.alias("step"))
    joined = rows.join(shares, F.col("source").eqNullSafe(F.col("of")))
    copies = F.col("repeats") + F.when(F.col("step") < F.col("extra"), 1).otherwise(0)
    return joined.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...], **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan_mix`` takes it."""
    planned = plan_mix(docs, weights, **options).where("copies > 0")
    return planned.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
