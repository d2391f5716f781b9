"""Groups of near-copies by the bit distance of their SimHash fingerprints.

Documents link when their fingerprints differ in few bits; a group is all that
links reach. Candidates come from the generalised pigeonhole principle: if the
64 bits are cut into m parts with allowances that add up to `distance - m + 1`,
then two fingerprints within `distance` bits agree in some part up to that
part's allowance. An allowance of -1 leaves a part out.

Correlated bits share a part, so that the other parts stay selective, and
dynamic programming picks the allowances with the fewest estimated candidates.
Every fingerprint is filed under its parts and looked up under all values that
its parts' allowances reach. A place with very many fingerprints is cut into
blocks, each met by all look-ups, and only links that join two groups leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.words import slices
from podium.operators.components import component_roots
from podium.session import ensure_checkpoint_dir

BITS = 64


def simhash(text: str, shingle: int, seed: int = 42, run: int = 1 << 15) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    """
    # On bytes, lower() changes A-Z only, and split() cuts at ASCII white space only.
    words = text.encode().lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, last + 1, run):
        part = words[at:min(at + run, last + 1) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if last else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last + 1, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_key, bits): a hash and the fingerprint of every text, as signed 64-bit integers.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.array([simhash(t, shingle) for t in batch.column(2).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bits.view("<i8"))],
                                             names=["doc_id", "text_key", "bits"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, text_key long, bits long")


def bit_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have both of two bits set, for each pair of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS)), pa.array(both.ravel().astype(np.int64))],
                                         names=["cell", "n"])

    cells = prints.select("bits").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for cell, n in cells:
        both[cell] = n
    return prints.count(), both.reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, m: int) -> list[list[int]]:
    """Cut the bits into `m` parts of like width, each grown by the bit most correlated with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(p * (1 - p)) + 1e-9
    tie = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    for i in range(m):
        part = [left.pop(int(np.argmax(tie[np.ix_(left, left)].sum(1))))]
        while len(part) < BITS * (i + 1) // m - BITS * i // m:
            part.append(left.pop(int(np.argmax(tie[np.ix_(left, part)].sum(1)))))
        parts.append(sorted(part))
    return parts


def allowances(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Allowances of -1 or more, one per part, that add up to `total` at the least cost.

    `costs[i][t + 1]` is the cost of allowance t in part i.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for allowed, more in enumerate(part, -1):
                step[spent + allowed] = min(step.get(spent + allowed, (float("inf"), [])), (cost + more, [*chosen, allowed]))
        best = step
    return best[total]


def plan_parts(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The (bits, allowance) of each part to look up, at the least estimated work.

    Work is look-ups plus candidates. Two fingerprints agree in a bit with the
    chance that the bit's frequency gives; correlation within a part only
    lowers the number of its values, which all cuts share alike.
    """
    p = np.diag(both) / max(n, 1)
    differ = 2 * p * (1 - p)
    plans = []
    for m in range(2, distance + 2):
        parts = correlated_parts(n, both, m)
        costs = []
        for part in parts:
            within = np.zeros(distance + 1)
            within[0] = 1.0
            for d in differ[part]:
                within = within * (1 - d) + np.concatenate([[0], within[:-1]]) * d
            probes = np.cumsum([comb(len(part), t) for t in range(distance + 1)])
            # A look-up is a shuffled row; a candidate is one comparison in a vector.
            costs.append([0.0, *(n * probes + 0.01 * n * n * np.cumsum(within))])
        cost, chosen = allowances(costs, distance - m + 1)
        plans.append((cost, [(part, t) for part, t in zip(parts, chosen) if t >= 0]))
    return min(plans, key=lambda x: x[0])[1]


def _flips(part: list[int], allowed: int) -> np.ndarray:
    """The bit patterns that change up to `allowed` bits of the part."""
    return np.array([sum(1 << b for b in bits) for t in range(allowed + 1) for bits in combinations(part, t)], "<u8")


def near_links(prints: DataFrame, distance: int, crowded: int = 1 << 14) -> DataFrame:
    """(a, b): links between distinct fingerprints that join all those within `distance` bits of each other.

    Not every such pair is listed, but each pair's ends are connected by the
    links. A place where more than `crowded` fingerprints are filed is cut into
    blocks of about that size.
    """
    n, both = bit_agreement(prints)
    parts = plan_parts(n, both, distance)
    masks = [np.uint64(sum(1 << b for b in part)) for part, _ in parts]
    flips = [_flips(part, allowed) for part, allowed in parts]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each fingerprint under its own places (probe 0) and under those that it looks up (probe 1)."""
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                bits = whole.column(0).slice(start, 2000).to_numpy().view("<u8")
                for i, (mask, change) in enumerate(zip(masks, flips)):
                    for probe, places in ((0, bits & mask), (1, ((bits & mask)[:, None] ^ change[None]).ravel())):
                        filed = np.repeat(bits, len(places) // len(bits))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(places), i, np.int8)), pa.array(places.view("<i8")),
                             pa.array(np.full(len(places), probe, np.int8)), pa.array(filed.view("<i8"))],
                            names=["part", "place", "probe", "bits"])

    filed = prints.select("bits").mapInArrow(file, "part byte, place long, probe byte, bits long")
    mask_of = F.element_at(F.array(*(F.lit(int(m.view("<i8"))) for m in masks)), F.col("part") + 1)
    # Each fingerprint is filed once per part, so at most parts * n / limit places are crowded.
    limit = max(crowded, n // 20_000)
    full = (prints.select(F.explode(F.array(*(F.lit(i).cast("byte") for i in range(len(parts))))).alias("part"), "bits")
            .groupBy("part", F.col("bits").bitwiseAND(mask_of).alias("place")).count()
            .where(F.col("count") > limit)
            .select("part", "place", F.ceil(F.col("count") / limit).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    blocks = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).when(F.col("probe") == 0, F.array(own)).otherwise(
        F.sequence(F.lit(0), F.col("blocks") - 1))
    keys = ["part", "place", "block"]
    placed = (filed.join(F.broadcast(full), ["part", "place"], "left")
              .select("part", "place", F.explode(blocks).alias("block"), "probe", "bits")
              .repartition(*keys).sortWithinPartitions(*keys, "probe"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare what is looked up at a place with what is filed there; rows come sorted, filed ones first."""
        here, held = None, np.empty(0, "<u8")
        for batch in batches:
            part, place, block, probe, bits = (batch.column(i).to_numpy() for i in range(5))
            bits = bits.view("<u8")
            new = np.flatnonzero((np.diff(part) != 0) | (np.diff(place) != 0) | (np.diff(block) != 0)) + 1
            starts, ends = np.r_[0, new], np.r_[new, len(bits)]
            looked = starts + np.add.reduceat(probe == 0, starts)
            # Most places hold one fingerprint that only looks itself up, or none.
            alone = (looked == starts) | ((ends - starts == 2) & (looked == starts + 1) & (bits[starts] == bits[ends - 1]))
            alone[[0, -1]] = False
            found: list[np.ndarray] = []
            for g in np.flatnonzero(~alone):
                start, at, end = starts[g], looked[g], ends[g]
                if (key := (part[start], place[start], block[start])) != here:
                    here, held = key, np.empty(0, "<u8")
                if at > start:
                    held = np.r_[held, bits[start:at]]
                    root = np.arange(len(held))
                if not len(held):
                    continue
                step = max(1, (1 << 20) // len(held))
                for i in range(at, end, step):
                    asked = bits[i:min(i + step, end)]
                    apart = np.bitwise_count(asked[:, None] ^ held[None])
                    near, own = apart <= distance, (apart == 0).any(1)
                    for j in np.flatnonzero(near.sum(1) > own):
                        groups = np.unique(root[near[j]])
                        if len(groups) > 1 or not own[j]:
                            # Links to one member of each group that is still apart join them all.
                            found.append(np.c_[np.full(len(groups), asked[j]), held[groups]])
                            root[np.isin(root, groups)] = groups[0]
            pairs = np.concatenate(found) if found else np.empty((0, 2), "<u8")
            pairs = np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, i]).view("<i8")) for i in (0, 1)],
                                             names=["a", "b"])

    return placed.mapInArrow(link, "a long, b long").distinct()


def fingerprint_roots(rows: DataFrame, distance: int) -> DataFrame:
    """(bits, root): one fingerprint of each group, for all fingerprints in `rows`."""
    prints = rows.select("bits").distinct()
    roots = component_roots(near_links(prints, distance)).withColumnRenamed("node", "bits")
    return prints.join(roots, "bits", "left").select("bits", F.coalesce("root", "bits").alias("root"))


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Fingerprint every text and group those that links of up to `distance` differing bits connect.

    One row per row of `docs`: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of the group. A null text counts as empty;
    texts without words have fingerprint 0 and link like others. Letters A-Z
    count as small. Repeated rows are all kept. A null id is never the
    smallest. An empty table gives an empty answer.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    first = rows.groupBy("bits").agg(F.min("doc_id").alias("first"))
    labelled = fingerprint_roots(rows, distance).join(first, "bits")
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = labelled.join(smallest, "root").select("bits", "component_id")
    return rows.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The rows of `docs` with only one of each group: that with the smallest id, null ids last.

    Texts count as in `simhash_groups`. Columns may have any names and stay as
    they are. An empty table gives an empty answer.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, shingle, id_column, text_column).checkpoint()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    firsts = rows.groupBy("bits").agg(F.min(order).alias("first"))
    kept = (fingerprint_roots(rows, distance).join(firsts, "bits").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.coalesce("first.doc_id", F.lit(0)).alias("_id"), F.col("first.text_key").alias("_text_key"),
                    F.col("first.doc_id").isNull().alias("_no_id")))
    keys = ["_id", "_text_key", "_no_id"]
    keyed = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("_id"),
                        F.xxhash64(text_column).alias("_text_key"), F.col(id_column).isNull().alias("_no_id"))
    # Rows that repeat an id and a text are one document.
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    return keyed.join(kept, keys, "left_semi").withColumn("_number", number).where("_number = 1").select("_row.*")
