"""Repeated byte strings against a search over all of them."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from podium.llm import suffix_ranks
from podium.llm.suffix_ranks import remove_repeated_bytes

SCHEMA = "doc_id long, text string, key string, repeats int"


def _texts():
    rng = random.Random(6)
    draw = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz éß") for _ in range(n))
    shared, long = draw(45), draw(3000)
    texts = [draw(200) + shared[rng.randrange(15):rng.randrange(25, 46)] + draw(rng.randrange(60)) for _ in range(60)]
    edited = long[:1000] + "#" + long[1001:2000] + "##" + long[2000:]
    return [*texts, long, edited, draw(500) + long[300:340] + draw(200), long, "", None, "short", "short", "ab" * 100, "a" * 19, "a" * 20, "a" * 21,
            "a" * 90 + draw(30), shared, shared[:20], draw(30) * 3]


def _expected(texts, length):
    raw = [(t or "").encode() for t in texts]
    counts = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if counts[r[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        yield bytes(b for b, g in zip(r, gone) if not g), len(r), int(gone.sum()), spans


@pytest.mark.parametrize("length,first", [(20, 128), (33, 5)])
def test_same_as_a_search_over_all_strings(spark, monkeypatch, length, first):
    monkeypatch.setattr(suffix_ranks, "_FIRST_LENGTH", first)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, f"k{i}", 1) for i, t in enumerate(texts)], SCHEMA)
    found = remove_repeated_bytes(docs, length).orderBy("doc_id")
    assert found.columns == ["doc_id", "key", "repeats"]
    rows = found.collect()
    for row, text, expected in zip(rows, texts, _expected(texts, length), strict=True):
        assert row.key == f"k{row.doc_id}"
        assert (bytes(row.repeats.kept), *row.repeats[1:]) == expected, text
    assert sum(r.repeats.n_removed for r in rows) > 3000


def test_long_texts_are_ranked_in_pieces(monkeypatch):
    texts = [t for t in _texts() if t]
    keys = pa.array(range(len(texts)), pa.int64())

    def positions():
        some = suffix_ranks.Texts(keys, keys, texts)
        runs = pa.concat_tables(pa.Table.from_batches([b]) for b in suffix_ranks.first_ranks(some, 10, 20)).to_pylist()
        starts = np.arange(len(some.data) - 19)
        starts = starts[starts + 20 <= some.first[np.searchsorted(some.first, starts, "right")]]
        sent = {r["rank"] for b in suffix_ranks.next_ranks(some, starts, starts < 0, 10, 20) for r in b.to_pylist()}
        return Counter((r["key"], (r["run"] >> 24) + i) for r in runs for i in range((r["run"] >> 2) % (1 << 22))), sent

    whole = positions()
    monkeypatch.setattr(suffix_ranks, "_CHUNK", 64)
    assert positions() == whole and set(whole[0].values()) == {1}


def test_equal_neighbours_are_seen_across_batches():
    rows = [[(1, 1), (2, 1)], [(2, 1)], [], [(2, 2), (3, 1)], [(4, 4), (4, 4)], [(5, 1)]]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*b)) or [(), ()])], names=["a", "b"]) for b in rows]
    same = [s for _, s in suffix_ranks.with_neighbours(iter(batches), 2)]
    assert [[list(map(bool, x)) for x in s] for s in same] == [
        [[False, False, True], [False, False, True]], [[True, True], [True, False]],
        [[True, False, False], [False, False, False]], [[False, True, False], [False, True, False]], [[False, False], [False, False]]]


def test_a_common_rank_is_dealt_to_many_tasks():
    passage = "".join(random.Random(1).choices("abcdefghij", k=25))
    texts = [f"{i:020d}{passage}{i * 7:020d}" for i in range(500)]
    keys = pa.array(range(500), pa.int64())
    batch = next(suffix_ranks.first_ranks(suffix_ranks.Texts(keys, keys, texts), 10, 20))
    counts = Counter(batch.column("rank").to_pylist())
    assert max(counts.values()) == 1
    marks = np.array(batch.column("run").to_pylist()) & 3
    assert (marks > 0).sum() >= 1000


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
