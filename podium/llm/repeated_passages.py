"""Passages that repeat across documents: seeded on winnowed anchors and extended both ways.

Winnowing picks anchors, short runs of words, such that every passage of the
threshold length holds one, and equal passages hold the same one. Documents
meet at equal anchors. There each anchor is extended to the left and right:
every passage of the threshold length around it is looked up among those of
documents with a smaller id. Passages found so are cut together to maximal
repeats, which are removed; the first document keeps its text.

Anchors first travel bare, to find those that several documents hold; most
stand in one only. The shared ones then travel with 64-bit hashes of the
passages around them, not with text. Documents of one map task that agree around an anchor share a row, so a passage
that most documents hold sends few rows per map task. Passages around an anchor
that stands in very many places meet by their own hash instead, so that a
common phrase spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.words import slices

_ODD = 0x9E3779B97F4A7C15
# Ids are shifted to be positive and stored with the high byte first, so that places sort by document.
_PLACE = np.dtype([("doc", ">u8"), ("text", "<i2"), ("start", "<i4")])
_SHIFT = np.uint64(1 << 63)
_HOLDER = np.dtype([("doc", "<i8"), ("text", "<i2")])
_WINDOW_BYTES = 8
_ANCHOR_ROWS = "anchor long, around binary, places binary"
# An anchor with this many different surroundings in one of so many documents is common.
_COMMON_ROWS, _COMMON_SAMPLE = 128, 64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x % 2**64, np.uint64)])
                 for x in (_ODD, pow(_ODD, -1, 2**64)))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, and the place of each text's first word (one more at the end)."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.r_[True, space]))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(data))
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:len(data)])]
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, np.cumsum([0, *(len(r) + 1 for r in raw)]))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words."""
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_ODD) + hashes[i:i + len(total)]
    return _mixed(total)


def run_hashes(text: str, size: int) -> np.ndarray:
    """Hash of each run of `size` words of one text."""
    hashes, _ = word_hashes([text])
    return _runs(hashes, size) if len(hashes) >= size else np.empty(0, np.uint64)


def _binary(data: bytes, sizes: np.ndarray) -> pa.Array:
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all spans, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _anchored(texts: list[str], length: int, seed: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all runs of `length` words, and the passages among them in groups of neighbours with one anchor.

    Returns the hashes, the first word of each passage, each group's first passage, size and
    anchor, and the text and place in it where each group starts. A passage around one of the
    `common` anchors is a group of its own, with its own hash as the anchor.
    """
    hashes, first = word_hashes(texts)
    hashes = np.r_[hashes, np.zeros(length, np.uint64)]
    grams, windows = _runs(hashes, seed), _runs(hashes, length)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    start = np.flatnonzero(np.arange(len(doc)) + length <= first[doc + 1])
    least, at = grams[start], start.copy()
    for i in range(1, length - seed + 1):
        other = grams[start + i]
        lower = other <= least
        least, at = np.where(lower, other, least), np.where(lower, start + i, at)
    moved = np.diff(at, prepend=-1) != 0
    head = np.flatnonzero(moved)
    parted = np.repeat(np.isin(least[head], common), np.diff(np.r_[head, len(start)]))
    head = np.flatnonzero(moved | parted)
    anchor = np.where(parted, windows[start], least)[head]
    text = doc[start[head]]
    return windows, start, head, np.diff(np.r_[head, len(start)]), anchor, text, start[head] - first[text]


def anchor_holders(doc_ids: np.ndarray, keys: np.ndarray, texts: list[str], length: int, seed: int,
                   common: np.ndarray) -> pa.RecordBatch:
    """Each anchor of the texts, and the documents that hold it."""
    *_, anchor, text, _ = _anchored(texts, length, seed, common)
    order = np.lexsort((text, anchor))
    anchor, text = anchor[order], text[order]
    other = np.diff(anchor, prepend=anchor[:1]) != 0
    other[:1] = True
    once = other | (np.diff(text, prepend=-1) != 0)
    anchor, text, new = anchor[once], text[once], np.flatnonzero(other[once])
    size = np.diff(np.r_[new, len(anchor)])
    # In the order of the texts, since equal neighbours take little room in a shuffle.
    order = np.argsort(text[new], kind="stable")
    new, size = new[order], size[order]
    of = text[_spans(new, size)]
    holders = np.empty(len(of), _HOLDER)
    holders["doc"], holders["text"] = doc_ids[of], keys[of]
    return pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64)), _binary(holders.tobytes(), size * _HOLDER.itemsize)],
                                      names=["anchor", "holders"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text_key, anchor) for anchors that several documents hold. Rows come sorted by anchor."""
    # Holders of the last anchor so far: two that had their answer, or all texts of its only document.
    last, held, told = np.empty(0, np.int64), np.empty(0, _HOLDER), 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.binary_length(batch.column(1)).to_numpy() // _HOLDER.itemsize
        anchor = np.r_[last, np.repeat(batch.column(0).to_numpy(), size)]
        holder = np.concatenate([held, np.frombuffer(b"".join(batch.column(1).to_pylist()), _HOLDER)])
        head = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        several = np.minimum.reduceat(holder["doc"], head) != np.maximum.reduceat(holder["doc"], head)
        shared = np.repeat(several, np.diff(np.r_[head, len(anchor)]))
        shared[:told] = False
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(x[shared])) for x in (holder["doc"], holder["text"], anchor)],
            names=["doc", "text_key", "anchor"])
        held = holder[head[-1]:]
        held = held[[held["doc"].argmin(), held["doc"].argmax()]] if several[-1] else np.unique(held)
        last, told = np.repeat(anchor[-1:], len(held)), 2 if several[-1] else 0


def anchor_rows(doc_ids: np.ndarray, keys: np.ndarray, texts: list[str], length: int, seed: int,
                common: np.ndarray, shared: np.ndarray | None = None) -> pa.RecordBatch:
    """Anchors of the texts: hash, hashes of the passages around it, and where it stands, smallest doc id first.

    Each passage around one of the `common` anchors makes a row with its own hash as the anchor.
    If `shared` is given, only anchors in it make rows.
    """
    windows, start, head, size, anchor, text, at = _anchored(texts, length, seed, common)
    if shared is not None:
        met = np.isin(anchor, shared)
        head, size, anchor, text, at = (x[met] for x in (head, size, anchor, text, at))
    place = np.empty(len(head), _PLACE)
    place["doc"], place["text"], place["start"] = doc_ids[text].view(np.uint64) ^ _SHIFT, keys[text], at
    # The first and last passage of a row hold all its words.
    same = _mixed(anchor + _mixed(windows[start[head]] + _mixed(windows[start[head + size - 1]])))
    order = np.lexsort((place["doc"], same))
    new = np.flatnonzero(np.r_[True, np.diff(same[order]) != 0]) if len(order) else order
    one = order[new]
    around = windows[start[_spans(head[one], size[one])]].view(np.uint8).reshape(-1, 8)[:, :_WINDOW_BYTES]
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor[one].view(np.int64)),
         _binary(around.tobytes(), size[one] * _WINDOW_BYTES),
         _binary(place[order].tobytes(), np.diff(np.r_[new, len(order)]) * _PLACE.itemsize)],
        names=["anchor", "around", "places"])


def _later_copies(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Word ranges that a document with a smaller id holds too. Rows come sorted by anchor and places."""
    here, seen = None, {}
    for batch in batches:
        anchors, around, places = batch.column(0).to_numpy(), batch.column(1), batch.column(2)
        # An anchor of one row with one place meets nothing. The outer rows may go on in other batches.
        near = np.r_[True, anchors[1:] == anchors[:-1]] | np.r_[anchors[1:] == anchors[:-1], True]
        rows = np.flatnonzero(near | (pc.binary_length(places).to_numpy() > _PLACE.itemsize))
        found: list[np.ndarray] = []
        ranges: list[tuple[int, int]] = []
        for i in rows.tolist():
            if anchors[i] != here:
                here, seen = anchors[i], {}
            data, place = around[i].as_py(), np.frombuffer(places[i].as_py(), _PLACE)
            first = int(place["doc"][0])
            # The first row that holds a passage also names the smallest document with it.
            owner = [seen.setdefault(data[j:j + _WINDOW_BYTES], first) for j in range(0, len(data), _WINDOW_BYTES)]
            if len(place) == 1 and set(owner) == {first}:
                continue
            at = 0
            for own, run in groupby(owner):
                size = len(list(run))
                later = place[place["doc"] != own]
                if len(later):
                    found.append(later)
                    ranges += [(at, at + size - 1 + length)] * len(later)
                at += size
        place = np.concatenate(found) if found else np.empty(0, _PLACE)
        start, end = np.array(ranges, np.int32).reshape(-1, 2).T + place["start"]
        doc = (place["doc"].astype(np.uint64) ^ _SHIFT).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (doc, place["text"], start, end)],
                                         names=["doc", "text_key", "start", "end"])


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Whole rows, packed so that their columns may have any names, by document."""
    return docs.select(F.struct("*").alias("_row"), _doc_key(id_column).alias("_doc"), _text_key(text_column).alias("_text_key"))


def repeated_ranges(docs: DataFrame, length: int, seed: int, id_column: str, text_column: str) -> DataFrame:
    """(doc, text_key, start, end): word ranges of documents that also stand in one with a smaller id."""

    texts = (docs.where(F.col(text_column).isNotNull())
             .select(_doc_key(id_column).alias("doc"), _text_key(text_column).alias("text_key"), F.col(text_column).alias("text")))

    def each(make: Callable[..., pa.RecordBatch], rows: DataFrame, common: np.ndarray, schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 4_000_000):
                yield make(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist(), length, seed, common)

        return rows.mapInArrow(run, schema)

    # The sample only decides where passages meet. An anchor beyond the limit has less than a task's share of rows.
    sample = texts.where(F.pmod(F.xxhash64("doc", "text_key"), F.lit(_COMMON_SAMPLE)) == 0)
    found = (each(anchor_rows, sample, np.empty(0, np.uint64), _ANCHOR_ROWS).groupBy("anchor").count()
             .where(F.col("count") >= _COMMON_ROWS).orderBy(F.desc("count"), "anchor").limit(1 << 16).collect())
    common = np.array([r.anchor for r in found], np.int64).view(np.uint64)
    shared = (each(anchor_holders, texts, common, "anchor long, holders binary").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_shared_anchors, "_doc long, _text_key short, anchor long")
              .groupBy("_doc", "_text_key").agg(F.collect_list("anchor").alias("_anchors")))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4_000_000):
            batch = batch.filter(pc.is_valid(batch.column("_anchors")))
            if batch.num_rows:
                yield anchor_rows(batch.column("_doc").to_numpy(), batch.column("_text_key").to_numpy(),
                                  pc.struct_field(batch.column("_row"), [text_at]).to_pylist(), length, seed, common,
                                  pc.list_flatten(batch.column("_anchors")).to_numpy().view(np.uint64))

    text_at = docs.columns.index(text_column)
    # Whole rows, as in the join that cuts the texts: so Spark moves them once for both.
    return (_keyed(docs, id_column, text_column).join(shared, ["_doc", "_text_key"], "left")
            .mapInArrow(anchors, _ANCHOR_ROWS)
            .repartition("anchor").sortWithinPartitions("anchor", "places")
            .mapInArrow(lambda batches: _later_copies(batches, length), "doc long, text_key short, start int, end int"))


def _doc_key(column: str):
    # A null id counts as the largest.
    return F.coalesce(F.col(column).cast("long"), F.lit(2**63 - 1))


def _text_key(column: str):
    # Tells apart rows that share an id but not a text.
    return F.hash(column).bitwiseAND(0x7FFF).cast("short")


@F.arrow_udf(T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType()))
def _without(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Each text without its word ranges; one without any stays as it is."""
    rows = []
    for text, start, end in zip(texts, starts, ends):
        text = text.as_py()
        words = (text or "").encode().split()
        removed = np.zeros(len(words) + 1, np.int32)
        if start.as_py():
            np.add.at(removed, start.values.to_numpy(), 1)
            np.add.at(removed, end.values.to_numpy(), -1)
        gone = np.cumsum(removed)[:-1] > 0
        n = int(gone.sum())
        if n:
            text = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode()
        rows.append({"text": text, "n_words": len(words), "n_removed": n})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = 13, seed: int = 5, id_column: str = "doc_id",
                   text_column: str = "text", report: str = "repeats") -> DataFrame:
    """Remove passages of `length` words or more that a document with a smaller id holds too.

    Returns the rows of `docs` with the text shortened, and a column named by `report`
    with n_words (before) and n_removed. Other columns may have any names. Words are what ASCII white space
    parts. A text that loses words is joined by single spaces again; any other
    stays as it is, null included. Rows with the same id do not shorten each
    other. A null id counts as the largest.
    """
    ranges = (repeated_ranges(docs, length, seed, id_column, text_column)
              .groupBy("doc", "text_key").agg(F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))
              .withColumnsRenamed({"doc": "_doc", "text_key": "_text_key"}))
    cut = _keyed(docs, id_column, text_column).join(ranges, ["_doc", "_text_key"], "left").withColumn(
        "_cut", _without(F.col("_row")[text_column], "_starts", "_ends"))
    return cut.select(*(F.col("_cut.text").alias(c) if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns),
                      F.struct("_cut.n_words", "_cut.n_removed").alias(report))
