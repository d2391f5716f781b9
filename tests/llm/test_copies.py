"""Near-copies, repeated passages and fingerprints against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podium.llm import repeated_passages, simhash_groups, weighted_minhash

SCHEMA = "doc_id long, text string, bits string, _doc int"


def _texts(seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    base, shared = draw(300), draw(20)
    texts = [" ".join(base)] * 3
    for _ in range(40):  # near-copies, in a dense group
        copy = list(base)
        copy[rng.randrange(300)] = "other"
        texts.append(" ".join(copy))
    texts += [" ".join(draw(40) + shared + draw(40)) for _ in range(20)]
    return texts + ["", None, "one", "one two\tthree", "a a a a a a a a a a a a a a a a a", "é è ç"]


def _docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0], (5, "another text with a known id", "x", 1), (None, "no id", "x", 1)], SCHEMA)


def test_groups_join_all_fingerprints_within_four_bits(spark):
    docs = _docs(spark)
    found = simhash_groups.simhash_groups(docs).collect()
    prints = {int(r.fingerprint, 16) for r in found}
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (a ^ b).bit_count() <= 4)
            changed |= least < group[a]
            group[a] = min(group[a], least)
    first = {}
    for r in found:
        if r.doc_id is not None:
            key = group[int(r.fingerprint, 16)]
            first[key] = min(first.get(key, r.doc_id), r.doc_id)
    assert len(found) == docs.count()
    assert all(r.component_id == first.get(group[int(r.fingerprint, 16)]) for r in found)
    kept = simhash_groups.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_crowded_places_are_cut_without_losing_links(spark):
    prints = simhash_groups.fingerprints(_docs(spark), 4).select("bits").distinct()
    from podium.operators.components import component_roots
    whole, cut = (set(map(tuple, component_roots(simhash_groups.near_links(prints, 4, crowded=n)).collect()))
                  for n in (1 << 14, 3))
    assert whole == cut


@pytest.mark.parametrize("common", [128, 1])
def test_repeats_of_earlier_documents_go_and_all_else_stays(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "_COMMON_ROWS", common)
    monkeypatch.setattr(repeated_passages, "_COMMON_SAMPLE", 64 if common > 1 else 1)
    docs = _docs(spark)
    rows = [(r.doc_id if r.doc_id is not None else 2**63, r.text) for r in docs.collect()]
    first = {}
    windows = lambda text: [tuple(text.encode().split()[i:i + 13]) for i in range(len(text.encode().split()) - 12)]
    for doc, text in rows:
        for w in windows(text or ""):
            first[w] = min(doc, first.get(w, doc))
    expected = Counter()
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = {i + j for i, w in enumerate(windows(text or "")) if first[w] < doc for j in range(13)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode() if gone else text
        expected[doc, kept, len(words), len(gone)] += 1
    found = repeated_passages.remove_repeats(docs)
    assert found.columns == [*docs.columns, "repeats"]
    assert expected == Counter((2**63 if r.doc_id is None else r.doc_id, r.text, *r.repeats) for r in found.collect())


def test_passages_around_a_common_anchor_meet_by_their_own_hash():
    texts = [" ".join([*(f"a{i}-{n}" for n in range(8)), "one phrase of twelve words that all of these texts hold in common", *(f"b{i}-{n}" for n in range(8))])
             for i in range(300)]
    rows = lambda common: repeated_passages.anchor_rows(
        np.arange(300), np.zeros(300, np.int16), texts, 13, 5, np.array(common, np.int64).view(np.uint64))
    counts = Counter(rows([]).column("anchor").to_pylist())
    spread = Counter(rows([a for a, n in counts.items() if n > 1]).column("anchor").to_pylist())
    assert max(counts.values()) == 300 and max(spread.values()) == 1
    assert {len(x) % 8 for x in rows([]).column("around").to_pylist()} == {0}


@pytest.mark.parametrize("rows_per_batch", [1, 3, 1000])
def test_anchors_of_several_documents_are_found_across_batches(rows_per_batch):
    rng = random.Random(rows_per_batch)
    held = sorted((rng.randrange(60), [(rng.randrange(4), rng.randrange(2)) for _ in range(rng.randrange(1, 3))]) for _ in range(120))
    docs = {a: {d for b, hs in held if a == b for d, _ in hs} for a, _ in held}
    rows = [{"anchor": a, "holders": np.array(hs, repeated_passages._HOLDER).tobytes()} for a, hs in held]
    schema = pa.schema([("anchor", pa.int64()), ("holders", pa.binary())])
    batches = [pa.RecordBatch.from_pylist(rows[i:i + rows_per_batch], schema) for i in range(0, len(rows), rows_per_batch)]
    found = [(r["anchor"], r["doc"], r["text_key"]) for b in repeated_passages._shared_anchors(iter(batches)) for r in b.to_pylist()]
    assert set(found) == {(a, *h) for a, hs in held for h in hs if len(docs[a]) > 1}


def test_signatures_estimate_weighted_similarity(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    left = [rng.choice(words) for _ in range(2000)]
    rows = [(share, " ".join(left), " ".join(left[:share * 20] + [rng.choice(words) for _ in range(2000 - share * 20)]))
            for share in (0, 25, 50, 75, 100)]
    sign = lambda c: weighted_minhash.signature(F.coalesce(c, F.lit("")))
    for share, near in spark.createDataFrame(rows, "share int, a string, b string").select(
            "share", weighted_minhash.likeness(sign("a"), sign("b"))).collect():
        assert abs(near - share / (200 - share)) < 0.16
    odd = spark.createDataFrame([("", None), ("a", "a"), ("a", "")], "a string, b string").select(
        weighted_minhash.likeness(sign("a"), sign("b")))
    assert [r[0] for r in odd.collect()] == [1.0, 1.0, 0.0]


def test_repeated_lines_count_by_their_weight_in_signatures(spark):
    rng = random.Random(8)
    draw = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shingles = lambda t: Counter(zip(*(t.split()[i:] for i in range(5))))
    lines = " one line that stands here often" * 150
    rows = [(draw(n) + lines, draw(n) + lines[:len(lines) // part]) for n in (300, 900) for part in (1, 2)]
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", weighted_minhash.likeness(
        weighted_minhash.signature(F.col("a")), weighted_minhash.signature(F.col("b")))).collect()
    for a, b, near in found:
        a, b = shingles(a), shingles(b)
        assert abs(near - (a & b).total() / (a | b).total()) < 0.16


def test_next_row_wraps_and_nulls_come_last(spark):
    ids = [7, 3, 3, 12, None, -4, *range(20, 60)]
    rows = spark.createDataFrame([(i, f"t{i}-{n}") for n, i in enumerate(ids)], "id long, text string")
    found = {r.text: r.next.text for r in weighted_minhash.with_next(rows, "id", ["text"]).collect()}
    order = [t for _, t in sorted(((2**63 if i is None else i), f"t{i}-{n}") for n, i in enumerate(ids))]
    assert found == dict(zip(order, order[1:] + order[:1]))


def test_versions_are_compared_with_each_other_and_with_the_next_document(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(1, text, text, 1), (2, text, None, 2), (3, None, "", 3), (5, "é b", text, 4)]
    found = weighted_minhash.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, own int"))
    assert sorted((r.doc_id, r.n_chars, r.near_edited, r.near_next) for r in found.collect()) == [
        (1, len(text), 1.0, 1.0), (2, len(text), 0.0, 0.0), (3, 0, 1.0, 0.0), (5, 3, 0.0, 0.0)]
    assert {r.edited_sha256 == hashlib.sha256((e or "").encode()).hexdigest() and (r.fingerprint == r.edited_fingerprint) == (r.near_edited == 1)
            for r in found.collect() for i, _, e, _ in rows if i == r.doc_id} == {True}


def test_extra_columns_stay_whatever_their_names(spark):
    names = ["_row", "row", "_doc", "_id", "_number", "_text_key", "_no_id", "_cut", "_starts", "repeats", "_host", "_prior",
             "_text", "_score", "language", "_language", "confidence", "n"]
    words = "the of and that with this from have been which their would".split()
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", "s", 0) + tuple(f"{n}{i}" for n in names) for i in range(20)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *(f"`{n}` string" for n in names)]))
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        found = {r[0]: tuple(r)[5:] for r in kept.collect()}
        assert found and all(found[i] == rows[i][5:] for i in found)


def test_empty_table(spark):
    none = _docs(spark).limit(0)
    assert simhash_groups.simhash_groups(none).count() == 0
    assert simhash_groups.drop_near_copies(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert weighted_minhash.with_next(none, "doc_id", ["text"]).count() == 0
