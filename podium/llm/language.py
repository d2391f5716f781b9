"""Language identification that weighs several pieces of evidence by Bayes' rule.

The text gives a likelihood per language from its byte triples. The language
that the markup declares and the one that the address names count as much as
they have proved right over all rows. The prior comes from the host: the
languages of its pages, smoothed towards those of its domain, and these towards
those of all rows. All counts are grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CELLS = 4096
# Languages whose ids are thinned out before they are ranked; their number bounds a broadcast table.
_MOST_FREQUENT = 10_000
# Hosts whose priors are broadcast, some 10 MB.
_FEW_HOSTS = 50_000
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def _triples(texts: list[str]) -> Iterator[np.ndarray]:
    """Cells of each text's byte triples that end in a letter."""
    for text in texts:
        b = np.frombuffer(b"  " + text.lower().encode(), np.uint8)
        # In place: a long text takes a few times its size.
        cells = b[:-2] * np.int32(961)
        cells += b[1:-1] * np.int32(31)
        cells += b[2:]
        cells %= _CELLS
        yield cells[_LETTER[b[2:]]]


@dataclass
class LanguageModel:
    """Languages, and the logarithm of each byte triple's share in each of them.

    `usual` has three figures per language: the mean log share of a text's
    triples, its variance between texts, and the variance within a text.
    """

    languages: list[str]
    log_share: np.ndarray
    usual: np.ndarray

    def mean_log_shares(self, text: str) -> list[float] | None:
        """The mean log share of the text's triples in each language, and their number; none without letters."""
        cells = next(_triples([text]))
        return [*self.log_share[:, cells].mean(1, dtype=np.float64).tolist(), float(len(cells))] if len(cells) else None


def fit_languages(docs: DataFrame, max_documents: int = 1000, max_chars: int = 20_000) -> LanguageModel:
    """Learn from a bounded sample of each language's documents with doc_id, text and lang.

    At most `max_documents` of a language, chosen by a hash of the id, and the
    first `max_chars` characters of each. A language needs 5 documents.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    # Of a frequent language only ids with a small hash are ranked: about twice as many as are wanted.
    enough = 2 * max_documents + 100
    frequent = (known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n")).where(F.col("n") > enough)
                .orderBy(F.desc("n"), "lang").limit(_MOST_FREQUENT))
    few = known.select("lang", "doc_id").join(F.broadcast(frequent), "lang", "left").where(
        F.col("n").isNull() | ((F.xxhash64("doc_id") / 2.0**64 + 0.5) * F.col("n") < enough)).select("lang", "doc_id").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = few.withColumn("rank", rank).where(F.col("rank") <= max_documents).select("lang", "doc_id")
    rows = (known.select("lang", "doc_id", F.substring("text", 1, max_chars).alias("text"))
            .join(F.broadcast(ids), ["lang", "doc_id"]).groupBy("lang", "doc_id").agg(F.min("text").alias("text")))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        texts = [np.bincount(c, minlength=_CELLS) for c in _triples(group["text"].tolist()) if len(c)]
        cells, means, within = sum(texts, np.zeros(_CELLS, np.int64)), [], []
        for own in texts:
            # Each text is judged by the others.
            others = cells - own + 0.5
            logs, share = np.log(others / others.sum()), own / own.sum()
            means.append(share @ logs)
            within.append(share @ logs**2 - means[-1] ** 2)
        usual = [np.mean(means), np.var(means), np.mean(within)] if texts else []
        return pd.DataFrame({"lang": group["lang"].iloc[:1].tolist(), "n": [len(texts)], "cells": [cells], "usual": [usual]})

    found = sorted(rows.groupBy("lang").applyInPandas(count, "lang string, n long, cells array<long>, usual array<double>")
                   .where("n >= 5").collect())
    counts = np.array([r.cells for r in found]).reshape(-1, _CELLS)
    return LanguageModel([r.lang for r in found], np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)).astype(np.float32),
                         np.array([r.usual for r in found]).reshape(-1, 3))


def identify(rows: DataFrame, model: LanguageModel, text: str, declared: Column | None = None,
             address: Column | None = None, host: Column | None = None, domain: Column | None = None,
             weight: int = 60, smoothing: float = 10.0) -> DataFrame:
    """`rows` with columns language, confidence (0 to 1) and usual.

    The text counts as `weight` triples at most, since triples are not independent.
    usual tells whether its triples are about as likely as those of other texts
    in the language; if not, it may be in one that the model does not know.
    `declared` and `address` hold language codes; nulls and codes that the model
    does not know say nothing. `host` and `domain` group rows for the prior;
    nulls share a group. A text without letters, null included, has no
    language, confidence 0 and is not usual. Columns of `rows` may have any names but these three.
    """
    languages = model.languages
    if not languages:
        return rows.withColumns({"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "usual": F.lit(False)})

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array((model.mean_log_shares(t.as_py()) for t in texts), pa.list_(pa.float64()))

    # Not free to be repeated, so that filters on its result don't run it twice.
    shares = shares.asNondeterministic()
    n = range(len(languages))
    triples = F.get("_shares", F.lit(len(languages)))
    code = lambda c: F.when(F.col(c).isin(languages), F.col(c)).otherwise("")
    given = {"_declared": declared, "_address": address, "_host": host, "_domain": domain}
    rows_in = rows.select(F.struct("*").alias("_row"), shares(F.coalesce(F.col(text), F.lit(""))).alias("_shares"),
                          *(F.coalesce(c if c is not None else F.lit(""), F.lit("")).alias(k) for k, c in given.items()))
    rows_in = rows_in.withColumns({
        "_declared": code("_declared"), "_address": code("_address"),
        "_text": F.when(F.col("_shares").isNotNull(), F.array(*(F.get("_shares", F.lit(i)) * F.least(triples, F.lit(weight)) for i in n)))})
    seen = (rows_in.where("_text IS NOT NULL")
            .groupBy("_domain", "_host", "_declared", "_address",
                     F.expr("array_position(_text, array_max(_text)) - 1").cast("int").alias("_best")).count().checkpoint())

    def said(column: str) -> Column:
        """Log chance of the code in `column`, per language that the text suggests."""
        table = np.ones((len(languages) + 1, len(languages)))
        for value, best, count in seen.groupBy(column, "_best").agg(F.sum("count")).collect():
            table[languages.index(value) if value else -1, best] += count
        logs = np.log(table / table.sum(0))
        pairs = [x for v, row in zip([*languages, ""], logs) for x in (F.lit(v), F.array(*map(F.lit, row.tolist())))]
        return F.create_map(*pairs)[F.col(column)]

    tally = lambda name: F.array(*(F.sum(F.when(F.col("_best") == i, F.col("count")).otherwise(0)) for i in n)).alias(name)
    everywhere = seen.agg(tally("all")).first()["all"]
    total = sum(x or 0 for x in everywhere) + len(languages)
    share = F.array(*(F.lit(((x or 0) + 1) / total) for x in everywhere))
    smooth = lambda counts, above: F.transform(counts, lambda x, i: (x + smoothing * F.get(above, i)) / (
        F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b) + smoothing))
    domains = seen.groupBy("_domain").agg(tally("_counts")).select("_domain", smooth(F.col("_counts"), share).alias("_above"))
    hosts = (seen.groupBy("_domain", "_host").agg(tally("_counts")).join(domains, "_domain")
             .select("_domain", "_host", smooth(F.col("_counts"), F.col("_above")).alias("_prior")))
    # A table of few hosts goes to every task, so that texts stay where they are; a larger one is joined by shuffling.
    if seen.select("_domain", "_host").distinct().count() <= _FEW_HOSTS:
        hosts = F.broadcast(hosts)
    scored = (rows_in.join(hosts, ["_domain", "_host"], "left").withColumns({"_d": said("_declared"), "_a": said("_address")})
              .withColumn("_score", F.when(F.col("_text").isNotNull(), F.array(*(
                  F.get("_text", F.lit(i)) + F.get("_d", F.lit(i)) + F.get("_a", F.lit(i)) + F.log(F.get("_prior", F.lit(i)))
                  for i in n)))))
    best = F.array_max("_score")
    odds = reduce(Column.__add__, (F.exp(F.get("_score", F.lit(i)) - best) for i in n))
    chosen = (F.array_position("_score", best) - 1).cast("int")
    names = F.array(*map(F.lit, languages))
    # Triples overlap, so three of them count as one.
    least = F.array(*(mean - 4 * F.sqrt(between + 0.0025 + 3 * within / triples) for mean, between, within in model.usual.tolist()))
    return scored.select("_row.*",
                         F.get(names, chosen).alias("language"), F.coalesce(1 / odds, F.lit(0.0)).alias("confidence"),
                         F.coalesce(F.get("_shares", chosen) > F.get(least, chosen), F.lit(False)).alias("usual"))
