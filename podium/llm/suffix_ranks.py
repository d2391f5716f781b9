"""Removal of byte strings that occur more than once in a corpus, found by prefix doubling.

Positions are ranked by the bytes that follow them: two have the same rank if
those are equal. Spark sorts ranks with their positions, and a position whose
neighbours rank otherwise is unique and leaves. Each round doubles the length: a
position's new rank pairs its own with that of the position further on. Rounds end
once the length reaches the threshold; every position still left begins a repeat.

The first round needs few positions. Of all ranks inside a string of threshold
length, the smallest stands for the string. Equal strings have it in the same
place, so where it is unique, no string around it repeats; and where all bytes
around it are equal too, every string there repeats. What lies between, mostly
the ends of repeats, goes on to the next round. Equal texts are reduced to one
before all this, and a rank that many positions of one task share leaves that
task once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.words import slices

_ODD = 0x9E3779B97F4A7C15
# Positions ranked at once, and the longest prefix that the first round may rank.
_CHUNK, _FIRST_LENGTH = 1 << 20, 128
_KEY = ["key", "key2"]
# A run of positions travels as one number: its start, its length, and these marks.
_REPEATED, _OPEN, _COUNT_BITS = 1, 2, 22


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x % 2**64, np.uint64)])
                 for x in (_ODD, pow(_ODD, -1, 2**64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Names:
    """64-bit names for strings of bytes; equal strings have equal names."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(21, len(data).bit_length()))
        self.sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:len(data)])]

    def ranks(self, length: int) -> np.ndarray:
        """Names of the `length` bytes from each position on."""
        n = max(len(self.sums) - length, 0)
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverse[:n])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def doubled(rank: np.ndarray, step: int) -> np.ndarray:
    """Ranks of longer strings: each position's rank paired with that of the position `step` on."""
    return _mixed(rank[:len(rank) - step] * np.uint64(_ODD) + rank[step:])


def smallest_places(rank: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each `width` neighbouring ranks stands; of equal ones the first."""
    least, at, size = rank, np.arange(len(rank), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        keep = least[:-step] <= least[step:]
        least, at = np.where(keep, least[:-step], least[step:]), np.where(keep, at[:-step], at[step:])
        size += step
    return at


def _rounds(length: int) -> list[int]:
    """The lengths to rank by, at least two, each at most twice the one before."""
    lengths = [-(-length // 2), length]
    while lengths[0] > _FIRST_LENGTH:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


class Texts:
    """Texts of one batch side by side, in pieces of bounded size."""

    def __init__(self, keys: pa.Array, keys2: pa.Array, texts: list[str]):
        raw = [t.encode() for t in texts]
        self.keys, self.keys2 = keys.to_numpy(), keys2.to_numpy()
        self.data = np.frombuffer(b"".join(raw), np.uint8)
        self.first = np.cumsum([0, *map(len, raw)])

    def pieces(self, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Offsets, and bytes up to where the last string of `length` ends."""
        for offset in range(0, len(self.data) - length + 1, _CHUNK):
            yield offset, self.data[offset:offset + _CHUNK + length - 1]

    def locate(self, at: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Places within their texts, and the keys of these."""
        text = np.searchsorted(self.first, at, "right") - 1
        return at - self.first[text], {"key": self.keys[text], "key2": self.keys2[text]}


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns.values())), names=list(columns))


def first_ranks(texts: Texts, first: int, length: int) -> Iterator[pa.RecordBatch]:
    """The smallest rank by `first` bytes inside each string of `length`: a row per run of strings that share it.

    `around` names all bytes of the run's strings.
    """
    for offset, part in texts.pieces(length):
        names = Names(part)
        rank = names.ranks(first)
        least = smallest_places(rank, length - first + 1)
        at = np.arange(len(least)) + offset
        end = texts.first[np.searchsorted(texts.first, at, "right")]
        inside = np.flatnonzero(at + length <= end)
        # A run ends where another place holds the smallest rank, or with its text.
        head = np.flatnonzero((np.diff(least[inside], prepend=-1) != 0) | (np.diff(inside, prepend=-2) != 1))
        count, begin = np.diff(np.r_[head, len(inside)]), inside[head]
        start, keys = texts.locate(at[begin])
        around = names.spans(begin, begin + count - 1 + length)
        sent, marks = _settled(rank[least[begin]], around, at[begin])
        yield _batch(rank=sent.view(np.int64), around=around.view(np.int64), run=(start << _COUNT_BITS | count) << 2 | marks, **keys)


def _settled(rank: np.ndarray, around: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks for runs whose rank repeats among these, and ranks to deal them by.

    Only the first run of a rank goes where runs of other tasks meet it. The others are
    marked here and dealt at random, so that a very common rank doesn't fill one task.
    """
    def groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, one, group, n = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
        return n[group] > 1, np.isin(np.arange(len(values)), one, assume_unique=True)

    shared, leads = groups(rank)
    whole, first = groups(_mixed(rank * np.uint64(_ODD) + around))
    scattered = _mixed(around + at.astype(np.uint64) * np.uint64(_ODD))
    return np.where(shared & ~leads, scattered, rank), _REPEATED * whole + _OPEN * (shared & (leads | first))


def next_ranks(texts: Texts, starts: np.ndarray, known: np.ndarray, before: int, now: int) -> Iterator[pa.RecordBatch]:
    """Ranks by `now` bytes at the given positions.

    A position is -1 where no answer is needed: the string is `known` to repeat, or does so here and is sent once.
    """
    for offset, part in texts.pieces(now):
        here = slice(*np.searchsorted(starts, [offset, offset + _CHUNK]))
        if here.start < here.stop:
            rank = doubled(Names(part).ranks(before), now - before)[starts[here] - offset]
            rank, one, n = np.unique(rank, return_index=True, return_counts=True)
            order = np.argsort(one)
            one, n = one[order], n[order]
            start, keys = texts.locate(starts[here][one])
            yield _batch(rank=rank[order].view(np.int64), start=np.where((n > 1) | known[here][one], -1, start).astype(np.int32), **keys)


def positions(runs: pa.Array, unique: pa.Array, first: np.ndarray, marks: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the runs with one of `marks` that aren't known to be unique, and whether each is known to repeat.

    Positions count over all texts side by side, which begin at `first`.
    """
    lengths = lambda lists: lists.value_lengths().fill_null(0).to_numpy()
    run = runs.flatten().to_numpy()
    start, count = (run >> 2 + _COUNT_BITS) + np.repeat(first, lengths(runs)), (run >> 2) % (1 << _COUNT_BITS)
    order = np.argsort(start)
    order = order[run[order] & marks > 0]
    start, count, known = start[order], count[order], run[order] & _REPEATED > 0
    found, known = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count), np.repeat(known, count)
    gone = unique.flatten().to_numpy() + np.repeat(first, lengths(unique))
    stays = ~np.isin(found, gone, assume_unique=True) if len(gone) else slice(None)
    return found[stays], known[stays]


def with_neighbours(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches of sorted rows, with where each row equals the one before it in the first column, the first two, and so on.

    Each array has one entry more, for the row after the batch.
    """
    def compare(batch: pa.RecordBatch, before: list | None, after: list | None) -> list[np.ndarray]:
        same, found = True, []
        for i in range(depth):
            values = batch.column(i).to_numpy()
            same = same & np.r_[before is not None and before[i] == values[0], values[1:] == values[:-1],
                                after is not None and after[i] == values[-1]]
            found.append(same)
        return found

    ends = lambda batch, row: [batch.column(i)[row].as_py() for i in range(depth)]
    held, before = None, None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield held, compare(held, before, ends(batch, 0))
                before = ends(held, -1)
            held = batch
    if held is not None:
        yield held, compare(held, before, None)


def marked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose rank is shared, from rows sorted by rank and surroundings.

    A run repeats as a whole if its surroundings are shared too. It stays open if
    the rank also stands in others: then it may repeat in part, or show that they do.
    """
    for batch, (rank, around) in with_neighbours(batches, 2):
        other = rank & ~around
        run = batch.column(2).to_numpy() | _REPEATED * (around[1:] | around[:-1]) | _OPEN * (other[1:] | other[:-1])
        yield _batch(run=run, key=batch.column(3), key2=batch.column(4)).filter(pa.array(run & (_REPEATED | _OPEN) > 0))


def unique_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions that share their rank with no other, from rows sorted by rank."""
    for batch, (rank,) in with_neighbours(batches, 1):
        alone = ~(rank[1:] | rank[:-1]) & (batch.column(1).to_numpy() >= 0)
        yield batch.select(["start", *_KEY]).filter(pa.array(alone))


def repeated_positions(texts: DataFrame, length: int) -> DataFrame:
    """Find where strings of `length` bytes begin that occur more than once in `texts` (key, key2, text, copies), all different.

    Adds `runs`, which hold all their positions, and `unique`, positions in these that don't begin one.
    """
    first, *later = _rounds(length)
    # Every step reads the same columns, so that Spark shuffles the texts once for all.
    columns = [*_KEY, "text", "copies"]

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4_000_000):
            yield from first_ranks(Texts(batch.column(0), batch.column(1), batch.column(2).to_pylist()), first, length)

    runs = (texts.select(columns).mapInArrow(seed, "rank long, around long, run long, key long, key2 long")
            .repartition("rank").sortWithinPartitions("rank", "around").mapInArrow(marked_runs, "run long, key long, key2 long"))
    found = texts.join(runs.groupBy(*_KEY).agg(F.collect_list("run").alias("runs")), _KEY, "left")
    single = None
    for before, now in zip([first, *later], later):
        left = _with_unique(found, single).where(F.col("runs").isNotNull()).select(*columns, "runs", "unique")

        def rerank(batches: Iterator[pa.RecordBatch], before: int = before, now: int = now) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 4_000_000):
                some = Texts(batch.column(0), batch.column(1), batch.column(2).to_pylist())
                yield from next_ranks(some, *positions(batch.column(4), batch.column(5), some.first[:-1], _OPEN), before, now)

        new = (left.mapInArrow(rerank, "rank long, start int, key long, key2 long")
               .repartition("rank").sortWithinPartitions("rank").mapInArrow(unique_positions, "start int, key long, key2 long"))
        single = new if single is None else single.unionByName(new)
    return _with_unique(found, single)


def _with_unique(found: DataFrame, single: DataFrame | None) -> DataFrame:
    if single is None:
        return found.withColumn("unique", F.lit(None).cast("array<int>"))
    return found.join(single.groupBy(*_KEY).agg(F.collect_list("start").alias("unique")), _KEY, "left")


def _cutter(length: int):
    kind = T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])

    @F.arrow_udf(kind)
    def cut(texts: pa.Array, copies: pa.Array, runs: pa.Array, unique: pa.Array) -> pa.Array:
        """Each text without the strings that begin at its repeated positions; a text with copies repeats as a whole."""
        rows = []
        for i, (text, n) in enumerate(zip(texts.to_pylist(), copies.to_pylist())):
            raw = text.encode()
            if n > 1 and len(raw) >= length:
                rows.append((b"", len(raw), len(raw), 1))
                continue
            starts, _ = positions(runs.slice(i, 1), unique.slice(i, 1), np.zeros(1, np.int64), _REPEATED | _OPEN) if runs[i].is_valid else ((), ())
            if not len(starts):
                rows.append((raw, len(raw), 0, 0))
                continue
            change = np.zeros(len(raw) + 1, np.int32)
            change[starts] += 1
            change[starts + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            rows.append((np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(raw), int(gone.sum()),
                         int((gone & ~np.r_[False, gone[:-1]]).sum())))
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, [pa.binary(), *[pa.int64()] * 3])],
                                          names=kind.names)

    return cut


def remove_repeated_bytes(docs: DataFrame, length: int = 200, text_column: str = "text",
                          finish: Callable[[Column], Column] = lambda kept: kept) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also begins anywhere else.

    Texts count as UTF-8; a string may lie in one document twice, also
    overlapping, but never reaches across documents. All strings are judged before
    anything is removed. Returns the rows of `docs`, with `repeats` in place of the
    text: kept (the bytes left, which may end within a character), n_bytes
    (before), n_removed and n_spans, the number of removed runs. A null text counts as
    empty. Rows that repeat a text are copies of each other. Other columns stay,
    except one named `repeats`.

    `finish` is applied to `kept` once per distinct text, before results return to
    the rows, so that a caller who needs a digest doesn't move the bytes.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "repeats")]
    keyed = docs.select(F.struct(*others).alias("row"), text.alias("text"), F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2"))
    texts = keyed.groupBy(*_KEY).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    cut = repeated_positions(texts, length).select(*_KEY, _cutter(length)("text", "copies", "runs", "unique").alias("cut"))
    found = cut.select(*_KEY, F.struct(finish(F.col("cut.kept")).alias("kept"), "cut.n_bytes", "cut.n_removed", "cut.n_spans").alias("repeats"))
    return keyed.select("row", *_KEY).join(found, _KEY).select("row.*", "repeats")
