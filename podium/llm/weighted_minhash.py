"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text is a set of word shingles weighted by how often they occur. Each shingle
draws a gamma-based sample from its hash: a quantised weight and a score whose
smallest value wins. Two texts pick the same winner with the chance that their
weights overlap, so the share of equal picks estimates the generalised Jaccard
similarity: summed minima over summed maxima of the weights. Occurrences of a
shingle are dealt to slots by their hash, and the shares of shingles compete
within each slot. So a shingle's part of the signature follows its weight, and
a text needs no more samples than it has shingles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLOT_BITS = 7


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it in `body`."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _uniform(bits: Column) -> Column:
    """The low 32 bits as a number between 0 and 1."""
    return (bits.bitwiseAND(0xFFFFFFFF) + 0.5) / 2.0**32


def _sample(term: Column, weight: Column | None = None) -> Column:
    """A term's slot, score and sample in one number: the smallest of a slot wins it. No weight means 1."""

    def draw(h: Column) -> Column:
        a, b, c = (F.get(h, F.lit(i)) for i in range(3))
        r = -F.log(_uniform(a) * _uniform(F.shiftrightunsigned(a, 32)))
        scale = F.log(-F.log(_uniform(b) * _uniform(F.shiftrightunsigned(b, 32))))
        return F.struct(r.alias("r"), scale.alias("c"), _uniform(c).alias("beta"))

    def pick(d: Column) -> Column:
        number = lambda t: (F.shiftleft(term, 64 - _SLOT_BITS)
                            + F.shiftleft(((d["c"] - d["r"] * (t - d["beta"] + 1) + 128) * 2.0**33).cast("long"), 16)
                            + F.xxhash64(term, t).bitwiseAND(0xFFFF))
        # The logarithm of weight 1 is 0, and so is the quantised weight.
        return number(F.lit(0).cast("long")) if weight is None else _let(F.floor(F.log(weight) / d["r"] + d["beta"]), number)

    return _let(_let(F.array(*(F.xxhash64(term, F.lit(i)) for i in range(3))), draw), pick)


def _counted(s: Column, body: Callable[[Column, Column], Column]) -> Column:
    """`body` of each distinct value of the sorted array `s` and the number of times it occurs."""
    starts = F.filter(F.transform(s, lambda x, i: F.when((i == 0) | (x != F.get(s, i - 1)), i)), lambda i: i.isNotNull())
    return _let(starts, lambda at: F.transform(at, lambda i, k: body(F.get(s, i), F.coalesce(F.get(at, k + 1), F.size(s)) - i)))


def _shares(shingle: Column, count: Column) -> Column:
    """Samples of a shingle's shares: its first occurrence has the slot of its own hash, each other one a slot by its number.

    The share in another slot is a term of its own, with the slot in its low bits.
    """
    low = (1 << _SLOT_BITS) - 1
    home = shingle.bitwiseAND(low)
    term = lambda slot: F.when(slot == home, shingle).otherwise(F.xxhash64(shingle, slot).bitwiseAND(~low) + slot)
    terms = F.transform(F.sequence(F.lit(0), count - 1), lambda k: F.when(k == 0, shingle).otherwise(
        _let(F.xxhash64(shingle, k).bitwiseAND(low), term)))
    return F.when(count == 1, F.array(_sample(shingle))).otherwise(
        _let(F.sort_array(terms), lambda t: _counted(t, lambda x, n: _sample(x, n.cast("double")))))


def signature(text: Column, shingle: int = 5) -> Column:
    """The winners of a text's slots: an array of numbers that hold slot and sample. Empty without words.

    Words are what ASCII white space parts. A text of fewer words than a
    shingle is one shingle.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = _let(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(shingle))))).otherwise(F.array().cast("array<long>")))

    terms = lambda s: F.flatten(_counted(s, _shares))
    slot = lambda x: F.shiftrightunsigned(x, 64 - _SLOT_BITS)
    winners = lambda p: F.filter(p, lambda x, i: (i == 0) | (slot(x) != slot(F.get(p, i - 1))))
    return F.transform(_let(F.sort_array(_let(F.sort_array(hashes), terms)), winners),
                       lambda x: (slot(x) * 65536 + x.bitwiseAND(0xFFFF)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two signatures, 0 to 1. Two empty ones are alike."""
    slots = lambda s: F.transform(s, lambda x: F.shiftright(x, 16))
    filled = F.size(F.array_union(slots(a), slots(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def signature_text(s: Column) -> Column:
    """A signature as hex digits, six for each filled slot."""
    return F.array_join(F.transform(s, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def with_next(rows: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add `next`: a struct of the `columns` of the row that follows by `order`; after the last comes the first.

    Rows are cut into ranges of `order` at values that the column holds, and
    each range also gets the rows that open the one after it. So every range is
    ordered by itself. Nulls come last; rows of equal order follow by `columns`.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(2**63 - 1))
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.select(key.alias("key")).agg(
        F.min("key"), F.percentile_approx("key", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges + 1000)).first()
    edges = sorted({found[0], *found[1]}) if found[0] is not None else [0]
    # Two short searches instead of one through all edges.
    step = int(len(edges) ** 0.5) + 1
    groups = F.array(*(F.array(*map(F.lit, edges[i:i + step])) for i in range(0, len(edges), step)))
    before = lambda values, k: F.size(F.filter(values, lambda e: e <= k)) - 1
    place = _let(before(F.array(*map(F.lit, edges[::step])), F.col("_key")),
                 lambda g: g * step + before(F.get(groups, g), F.col("_key")))
    opens = F.array_contains(F.get(groups, F.floor(F.col("_range") / step).cast("int")), F.col("_key"))
    placed = (rows.withColumn("_key", key).withColumn("_range", place)
              .withColumn("_at", F.explode(F.when(opens, F.array(
                  F.struct(F.col("_range").alias("range"), F.lit(0).alias("after")),
                  F.struct(F.pmod(F.col("_range") - 1, F.lit(len(edges))).alias("range"), F.lit(1).alias("after"))))
                  .otherwise(F.array(F.struct(F.col("_range").alias("range"), F.lit(0).alias("after")))))))
    following = F.lead(F.struct(*columns)).over(
        Window.partitionBy("_at.range").orderBy("_at.after", "_key", *columns))
    return placed.withColumn("next", following).where("_at.after = 0").drop("_key", "_range", "_at")


def compare_versions(rows: DataFrame) -> DataFrame:
    """Fingerprint `text` and `edited`, two versions of each document, and tell how alike they are.

    near_edited compares a document's versions, near_next its text with that of
    the document with the next doc_id. A null text counts as empty. Only
    signatures move between tasks, not texts.
    """
    sign = lambda c: signature(F.coalesce(c, F.lit("")))
    signed = rows.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                         F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                         sign("text").alias("own"), sign("edited").alias("changed"))
    own, changed = F.col("own"), F.col("changed")
    return with_next(signed, "doc_id", ["own"]).select(
        "doc_id", "n_chars", "edited_sha256", signature_text(own).alias("fingerprint"),
        signature_text(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next.own")).alias("near_next"))
