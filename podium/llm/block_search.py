"""Exact nearest vectors by inner product, a block of rows at a time.

Vectors are whole numbers and lie in blocks of neighbouring ids. A block keeps
its vectors side by side, its forward index, and the largest and smallest value
of each component. From these a query knows what the block can score at most.
It visits blocks by falling bound, and stops when the next bound lies below its
k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import ensure_checkpoint_dir

BLOCK_ROWS = 512
# Below any score.
_NONE = np.iinfo(np.int64).min


def exact_type(*vectors: np.ndarray) -> type:
    """The fastest type in which inner products of whole-number rows are exact."""
    largest = [int(np.abs(v).max(initial=0)) for v in vectors]
    return np.float64 if largest[0] * largest[1] * vectors[0].shape[1] < 2**53 else np.int64


def best_in_blocks(queries: np.ndarray, own: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
                   k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query: its number, and the scores and ids of its `k` best rows in `blocks`.

    A block is (row keys, ids, vectors). `own` holds each query's row key, which
    it doesn't find. Of equal scores the smaller id is better.
    """
    high, low = (np.array([f(v, axis=0) for *_, v in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = [np.empty(0, queries.dtype) for _ in queries]
    ids = [np.empty(0, np.int64) for _ in queries]
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = order[active, turn]
        worst = np.array([scores[q][k - 1] if len(scores[q]) >= k else _NONE for q in active], queries.dtype)
        going = bounds[active, block] >= worst
        active, block = active[going], block[going]
        for b in np.unique(block):
            keys, block_ids, vectors = blocks[b]
            asking = active[block == b]
            for q, found in zip(asking, queries[asking] @ vectors.T):
                found = np.where(keys == own[q], queries.dtype.type(_NONE), found)
                top = found >= (np.partition(found, -k)[-k] if len(found) > k else _NONE)
                top &= found > _NONE
                both, names = np.r_[scores[q], found[top]], np.r_[ids[q], block_ids[top]]
                best = np.lexsort((names, -both))[:k]
                scores[q], ids[q] = both[best], names[best]
    yield from zip(range(len(queries)), scores, ids)


def nearest(vectors: DataFrame, every: int, k: int, scale: int = 256, id_column: str = "vec_id",
            vector_column: str = "embedding", cell_rows: int = 1 << 13) -> DataFrame:
    """The `k` rows with the highest inner product for each row whose id is divisible by `every`.

    Returns query_id, rank (from 1), vec_id and score. Components x count as
    floor(scale * x), and scores must fit 64 bits. A query doesn't find its own
    row, but finds others that repeat its id. Rows without an id take no part,
    nor do vectors that are null or hold null or non-finite components.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & F.forall(
        vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                values = np.floor(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([part.column(0).to_numpy().tobytes()]), pa.array([values.astype(np.int64).tobytes()])],
                    names=["block", "ids", "vectors"])
                block += 1

    rows = vectors.where(usable).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    blocks = (rows.repartitionByRange("id").sortWithinPartitions("id")
              .mapInArrow(build, "block long, ids binary, vectors binary").checkpoint())
    n = blocks.agg(F.sum(F.length("ids") / 8)).first()[0] or 0
    # Row groups meet query groups in cells. Both come from the same blocks, so a group of queries is a group of blocks too.
    wide, tall = int(n // cell_rows) + 1, int(n // every // cell_rows) + 1
    all_of = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    held = blocks.select("*", F.pmod(F.xxhash64("block"), F.lit(wide)).cast("int").alias("wide"), all_of(tall).alias("tall"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids, values in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(ids, np.int64)
                asks = np.flatnonzero(ids % every == 0)
                chosen = np.frombuffer(values, np.int64).reshape(len(ids), -1)[asks]
                if len(asks):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([asks.tobytes()]), pa.array([ids[asks].tobytes()]), pa.array([chosen.tobytes()])],
                        names=["block", "rows", "ids", "vectors"])

    asked = (blocks.mapInArrow(pick, "block long, rows binary, ids binary, vectors binary")
             .select("*", F.pmod(F.xxhash64("block"), F.lit(tall)).cast("int").alias("tall"), all_of(wide).alias("wide")))

    def search(asks: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        names = ["query_row", "query_id", "vec_id", "score"]
        if asks.empty or group.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in names})
        row_key = lambda block, rows: block * BLOCK_ROWS + rows
        table = []
        for block, ids, values in zip(group["block"], group["ids"], group["vectors"]):
            ids = np.frombuffer(ids, np.int64)
            table.append((row_key(block, np.arange(len(ids))), ids, np.frombuffer(values, np.int64).reshape(len(ids), -1)))
        own = np.concatenate([row_key(b, np.frombuffer(r, np.int64)) for b, r in zip(asks["block"], asks["rows"])])
        query_ids = np.frombuffer(b"".join(asks["ids"]), np.int64)
        queries = np.frombuffer(b"".join(asks["vectors"]), np.int64).reshape(len(own), -1)
        kind = exact_type(queries, np.concatenate([v for *_, v in table]))
        queries, table = queries.astype(kind), [(keys, ids, v.astype(kind)) for keys, ids, v in table]
        found = [pd.DataFrame({"query_row": own[q], "query_id": query_ids[q], "vec_id": ids, "score": scores.astype(np.int64)})
                 for q, scores, ids in best_in_blocks(queries, own, table, k)]
        return pd.concat(found)[names]

    hits = asked.groupBy("wide", "tall").cogroup(held.groupBy("wide", "tall")).applyInPandas(
        search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
