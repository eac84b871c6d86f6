"""Document fingerprints that tell how much two versions differ: invertible Bloom lookup sketches.

A sketch adds the digest of each paragraph into three of its cells.  One sketch
subtracted from another keeps only what differs, and a cell that holds a single
digest gives it away; taking it out of its other cells frees more of them.  If
that gets stuck the sketch was too small, and larger ones are made from the digests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.texts import small_side
from gridlens.operators.ranking import numbered

BEGINNINGS = (32, 256)  # a longer paragraph also gives digests of its first so many characters
WIDTH = 8  # cells in each of the three thirds of a fingerprint
PART = 8  # a larger sketch has a part like a fingerprint for so many digests
RETRIES = 12  # layouts tried for a part, one in ten or so is unlucky; the digests of a part that is too full are compared as they are
BUCKET = 256  # neighbouring ids read together
_LOW = (1 << 20) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _marked(value: Column) -> Column:
    """A hash whose lowest 20 bits check the others."""
    top = value.bitwiseAND(F.lit(~_LOW))
    return top.bitwiseOR(F.xxhash64(top).bitwiseAND(F.lit(_LOW)))


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs (lines) and their beginnings; an empty text has one."""
    def begun(lines: Column, n: int) -> Column:
        return F.transform(F.filter(lines, lambda x: F.length(x) > n), lambda x: _marked(F.xxhash64(F.lit(n), F.left(x, F.lit(n)))))

    def of(lines: Column) -> Column:
        return F.array_distinct(F.concat(F.transform(lines, lambda x: _marked(F.xxhash64(x))), *[begun(lines, n) for n in BEGINNINGS]))
    return _let(F.split(text, "\n"), of)


def _placed(key: Column, seed: Column) -> Column:
    """A digest with the cells it belongs into, one of each third, as bits of ``at``."""
    def bits(spot: Column) -> Column:
        one = lambda third: F.call_function("shiftleft", F.lit(1 << (third * WIDTH)), F.shiftrightunsigned(spot, 20 * third).bitwiseAND(F.lit(WIDTH - 1)).cast("int"))
        return one(0).bitwiseOR(one(1)).bitwiseOR(one(2))
    return F.struct(key.alias("key"), _let(F.xxhash64(seed, key), bits).alias("at"))


def _toggle(cell: Column, place: Column, placed: Column) -> Column:
    """A cell after every digest that belongs there went in or, if it was in, out."""
    return F.aggregate(placed, cell, lambda x, k: F.when(F.getbit(k["at"], place) == 1, x.bitwiseXOR(k["key"])).otherwise(x))


def cells(keys: Column, seed: Column | None = None) -> Column:
    """The sketch of some digests: the exclusive or of those in each cell."""
    return _let(F.transform(keys, lambda k: _placed(k, F.lit(0) if seed is None else seed)), lambda placed: F.transform(
        F.sequence(F.lit(0), F.lit(3 * WIDTH - 1)), lambda i: _toggle(F.lit(0).cast("long"), i, placed)))


def subtract(one: Column, two: Column) -> Column:
    """What two sketches don't share; equal digests cancel."""
    return F.zip_with(one, two, lambda a, b: a.bitwiseXOR(b))


def peel(left: Column, seed: Column | None = None) -> Column:
    """The digests by which two sketches differ, from their difference ``left``; null if they can't all be told."""
    def without(state: Column, single: Column) -> Column:
        cleared = F.transform(state["cells"], lambda x, i: _toggle(x, i, single))
        return F.struct(cleared.alias("cells"), F.concat(state["found"], F.transform(single, lambda k: k["key"])).alias("found"), (F.size(single) > 0).alias("going"))

    def step(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda x: (x != 0) & (_marked(x) == x)))
        placed = F.transform(alone, lambda x: _placed(x, F.lit(0) if seed is None else seed))
        return F.when(state["going"], _let(placed, lambda single: without(state, single))).otherwise(state)
    start = F.struct(left.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * WIDTH)), start, step,
                       lambda s: F.when(F.forall(s["cells"], lambda x: x == 0), s["found"]))


def differing(one: Column, two: Column, one_cells: Column, two_cells: Column) -> Column:
    """How many digests two texts don't share: from their fingerprints, or else from larger sketches in parts."""
    parts = F.greatest(F.ceil((F.size(one) + F.size(two)) / PART), F.lit(1))
    own = lambda keys, number: F.filter(keys, lambda k: F.pmod(F.xxhash64(F.lit(-1), k), parts) == number)

    def told(a: Column, b: Column) -> Column:
        attempt = lambda seed: F.array_size(peel(subtract(cells(a, seed), cells(b, seed)), seed))
        tried = F.aggregate(F.sequence(F.lit(1), F.lit(RETRIES)), F.lit(None).cast("int"), lambda n, seed: F.coalesce(n, attempt(seed)))
        return F.coalesce(tried, F.size(F.array_except(a, b)) + F.size(F.array_except(b, a)))
    part = lambda i: _let(own(one, i), lambda a: _let(own(two, i), lambda b: told(a, b)))
    larger = F.aggregate(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1), F.lit(0), lambda n, i: n + part(i))
    return F.coalesce(F.array_size(peel(subtract(one_cells, two_cells))), larger)


def likeness(one: str, two: str) -> Column:
    """From 0 (nothing in common) to 1 (equal): the share of digests in common; the columns hold ``keys`` and ``cells``."""
    a, b = F.col(one), F.col(two)
    return 1 - differing(a["keys"], b["keys"], a["cells"], b["cells"]) / (F.size(a["keys"]) + F.size(b["keys"]))


def sketch(text: Column) -> Column:
    """A text's ``keys`` (digests) and ``cells`` (fingerprint)."""
    return _let(digests(text), lambda k: F.struct(k.alias("keys"), cells(k).alias("cells")))


def written(sketched: str) -> Column:
    """The fingerprint as text: its cells in hexadecimal."""
    return F.lower(F.concat_ws("", F.transform(F.col(sketched)["cells"], lambda x: F.lpad(F.hex(x), 16, "0"))))


def with_next(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the row after each, by descending doc_id, as struct ``name``; after the last comes the first.

    Only ids in the same bucket are ordered together; a bucket's last row gets the
    first of the next bucket.  Rows of one doc_id follow a hash of their text; null is last.
    """
    columns = docs.columns
    place = F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("hash"))
    rows = docs.withColumn("_at", place).withColumn("_bucket", F.floor(F.col("_at.id") / BUCKET))
    whole = F.struct(*[F.col(f"`{c}`") for c in columns])
    heads = numbered(rows.groupBy("_bucket").agg(F.max("_at").alias("_at")), [F.desc("_bucket")])
    before = heads.select(F.col("_bucket").alias("_before"), ((F.col("place") + 1) % F.col("places")).alias("place"))
    after = small_side(heads.join(before, "place").select("_before", "_at"))
    firsts = rows.join(after, "_at").select(F.col("_before").alias("_bucket"), whole.alias("_first")).dropDuplicates(["_bucket"])
    inside = rows.withColumn(name, F.lead(whole).over(Window.partitionBy("_bucket").orderBy(F.desc("_at"))))
    return inside.join(firsts, "_bucket", "left").select(*columns, F.coalesce(name, "_first").alias(name))


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every row of ``docs`` (doc_id, text) and of an edited version of it.

    The edited text has its last half replaced by as much of the next document's
    beginning.  ``near_edited`` and ``near_next`` say how like the text's fingerprint is to
    that of the edited text and of the next document.  Null is an empty text; equal texts have equal fingerprints.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("own", sketch(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left(F.col("next.text"), half))
    both = with_next(own, "next").select("doc_id", F.length("text").cast("long").alias("n_chars"), "own",
                                         F.col("next.own").alias("next"), edited.alias("text"))
    both = both.select("doc_id", "n_chars", "own", "next", F.sha2("text", 256).alias("edited_sha256"), sketch(F.col("text")).alias("edited"))
    return both.select("doc_id", "n_chars", "edited_sha256", written("own").alias("fingerprint"), written("edited").alias("edited_fingerprint"),
                       likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
