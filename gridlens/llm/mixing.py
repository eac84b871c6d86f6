"""Mixing sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.texts import small_side
from gridlens.session import stored

WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MAX_REPEATS = 3  # a source's target is at most this many times its size


def n_words(text: str = "text") -> Column:
    """Words of a text (runs without ASCII white space; null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``target`` for each row of ``sizes`` (source, source_size), one row for each source.

    The targets sum to all sizes and follow the weights, but none is above
    ``max_repeats`` times its source's size.  Sources are capped in the order of
    size per weight; the first one that fits its share of what is left, and all
    after it, share that rest by weight.
    """
    every, in_order = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    most = max_repeats * F.col("source_size")
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(every) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    ranked = sizes.withColumn("weight", weight).withColumn("level", level)
    fits = F.when(most >= F.col("level") * F.col("weight"), F.col("level"))
    return ranked.withColumn("level", F.first(fits, ignorenulls=True).over(by_room.rowsBetween(Window.unboundedPreceding, 0))).select(
        "source", "source_size", F.coalesce(F.col("level") * F.col("weight"), most).cast("double").alias("target"))


def _chance(seed: Column, key: Column) -> Column:
    """A number from 0 to 1 that depends on the seed and the document alone."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(2**53))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seeds: int = 32) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source, ...).

    Returns ``doc`` (the row as it came), size, source_size, target and copies.
    A source is taken target / source_size times: every document the whole part
    of that, and once more with a chance equal to the fraction, drawn from a hash
    of doc_id and text, so that reruns agree.  Of ``seeds`` such draws each source
    uses the one whose words come nearest its target, as one long document can
    be a large part of a small source.  A null source is a source of its own;
    documents without words have size 0 and follow their source's rate; a
    source without any word is taken once.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    sizes = stored(docs.select("source", n_words().alias("size"), key), "sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = small_side(targets.select(F.col("source").alias("same_source"), "source_size", "target", rate.alias("rate")))
    same, extra = F.col("source").eqNullSafe(F.col("same_source")), F.col("rate") - F.floor("rate")
    draws = [F.sum(F.when(_chance(F.lit(i), F.col("key")) < extra, F.col("size")).otherwise(0)).alias(f"draw{i}") for i in range(seeds)]
    drawn = sizes.join(targets, same).groupBy("same_source", "source_size", "target", "rate").agg(*draws)
    off = [F.struct(F.abs(F.col(f"draw{i}") - extra * F.col("source_size")), F.lit(i).alias("seed")) for i in range(seeds)]
    chosen = small_side(drawn.select("same_source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    return docs.select(whole, "source", n_words().alias("size"), key).join(chosen, same).select(
        "doc", "size", "source_size", "target", (F.floor("rate") + (_chance(F.col("seed"), F.col("key")) < extra).cast("long")).alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    taken = mix(docs, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
