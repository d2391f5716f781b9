"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Anchors meet all rows in cells of bounded size, where inner products are taken
block by block. A cell passes on only what can still matter: its best positives
per anchor and, once the positives are known, its best negatives below each of
them. Those few pairs are shuffled by anchor and sorted by falling score, so one
pass over the stream finds every answer: a positive opens a window, and the
negatives that follow fill it. No anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

# Anchors whose scores against a cell are held at once.
_ANCHORS_AT_ONCE = 256
_PAIRS = "anchor_id long, id long, score long"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def is_finite_vector(vector: str) -> Column:
    """Whether a vector and all its components are known and finite."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = vectors.flatten().to_numpy()
    return out


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of whole-number rows, as long as they fit 64 bits."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2**53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's number and its scores against all rows."""
    widest = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for t in (anchors, rows))
    left, right = _matrix(anchors["vector"], widest), _matrix(rows["vector"], widest)
    for start in range(0, len(left), _ANCHORS_AT_ONCE):
        yield from enumerate(inner_products(left[start:start + _ANCHORS_AT_ONCE], right), start)


def _table(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Pairs of an anchor with ids and scores."""
    size = [len(ids) for _, ids, _ in parts]
    return pa.table({"anchor_id": np.repeat(np.array([a for a, *_ in parts], np.int64), size),
                     "id": np.concatenate([np.empty(0, np.int64), *(ids for _, ids, _ in parts)]),
                     "score": np.concatenate([np.empty(0, np.int64), *(scores for *_, scores in parts)])})


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` best rows; of equal scores the smaller id is better."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


def best_positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Each anchor's `k` best rows of its label in a cell, itself left out."""
    ids, labels, parts = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    own, label = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    for i, scores in _scores(anchors, rows) if len(ids) and len(own) else ():
        same = np.flatnonzero((labels == label[i]) & (ids != own[i]))
        top = same[_best(ids[same], scores[same], k)]
        parts.append((own[i], ids[top], scores[top]))
    return _table(parts)


def best_negatives(anchors: pa.Table, rows: pa.Table, k: int, least: int) -> pa.Table:
    """Each anchor's `k` best rows of other labels in a cell, below each of its positives.

    `least` is the smallest share of the positive's score, in percent.
    """
    ids, labels, parts = rows["id"].to_numpy(), rows["label"].to_numpy(), []
    own, label, bounds = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["bounds"].to_pylist()
    for i, scores in _scores(anchors, rows) if len(ids) and len(own) else ():
        high, low = max(bounds[i]), min(bounds[i])
        near = np.flatnonzero((labels != label[i]) & (scores <= high) & (scores >= -(-least * low // 100)))
        near = near[np.lexsort((ids[near], -scores[near]))]
        falling = -scores[near]
        # For each positive, the first rows that don't score above it.
        starts = np.searchsorted(falling, [-b for b in set(bounds[i])])
        top = near[np.unique(np.concatenate([np.arange(s, min(s + k, len(near))) for s in starts]))]
        parts.append((own[i], ids[top], scores[top]))
    return _table(parts)


def fill_windows(batches: Iterator[pa.RecordBatch], k: int, least: int) -> Iterator[pa.RecordBatch]:
    """The `k` first negatives of every positive, from pairs sorted by anchor and falling score.

    At equal scores a positive comes before the negatives. Only an anchor's open windows are kept.
    """
    here, windows = None, []
    for batch in batches:
        found = []
        for anchor, score, is_negative, other in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != here:
                here, windows = anchor, []
            if not is_negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < k and 100 * score >= least * w[1]]
            for window in windows:
                window[2] += 1
                found.append((anchor, window[0], window[2], other, window[1], score))
        columns = list(zip(*found)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256, id_column: str = "vec_id", label_column: str = "label",
                   vector_column: str = "embedding", cell_rows: int = 1 << 13) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score at most as high.

    Anchors are the rows whose id is divisible by `every`. An anchor's positives
    are the `positives` best other rows of its label by inner product. For each,
    up to `negatives` rows of another label are returned, best first, that score
    between `least` percent of the positive's score and all of it. Ties go to the
    smaller id. Components x count as floor(scale * x); scores must fit 64 bits.

    Rows without an id or a label take no part, nor do vectors that are null or
    hold null or non-finite components. Rows that repeat an id count once, the
    one with the smallest label and then vector. A vector shorter than another
    counts as ending in zeros. Other columns don't matter.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & is_finite_vector(vector_column))
            .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), whole.alias("vector"))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").checkpoint())
    n = rows.count()
    wide, tall = n // cell_rows + 1, n // every // cell_rows + 1
    slot = lambda size: F.pmod(F.xxhash64("id"), F.lit(size)).cast("int")
    each = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    held = rows.select("*", slot(wide).alias("wide"), each(tall).alias("tall")).groupBy("wide", "tall")

    def in_cells(anchors: DataFrame, pick) -> DataFrame:
        asked = anchors.select("*", slot(tall).alias("tall"), each(wide).alias("wide"))
        # New names tell the columns of both sides apart, which come from the same rows.
        asked = asked.toDF(*asked.columns).groupBy("wide", "tall")
        return asked.cogroup(held).applyInArrow(pick, _PAIRS)

    anchors = rows.where(F.col("id") % every == 0)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    chosen = (in_cells(anchors, lambda a, r: best_positives(a, r, positives))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place").checkpoint())
    bounds = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("bounds"))
    below = in_cells(anchors.join(bounds, "id"), lambda a, r: best_negatives(a, r, negatives, least))
    pairs = (chosen.withColumn("is_negative", F.lit(False)).unionByName(below.withColumn("is_negative", F.lit(True)))
             .select("anchor_id", "score", "is_negative", "id"))
    return (pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
            .mapInArrow(lambda batches: fill_windows(batches, negatives, least), _FOUND))
