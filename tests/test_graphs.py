"""Graph analyses against plain-Python union-find and a dense linear solve."""

import os
import re
import unicodedata

import numpy as np
import pytest

from podium import jobs
from podium.operators.components import component_labels
from podium.sources.tables import read_athlete_entries

VALID = re.compile(r"[0-9]{4} (Summer|Winter)")
STRENGTH = {"Gold": 3, "Silver": 2, "Bronze": 1}


def union_find_classes(pairs_by_key):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in pairs_by_key.values():
        members = list(members)
        for m in members:
            find(m)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in parent:
        groups.setdefault(find(m), []).append(m)
    return {m: (min(g), len(g)) for g in groups.values() for m in g}


def medal_rows(rows):
    return [r for r in rows if r.games and VALID.fullmatch(r.games) and r.medal in STRENGTH
            and r.event is not None and r.noc is not None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_medalist_components(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    keys = {}
    for r in medal_rows(read_athlete_entries(spark, folder).collect()):
        keys.setdefault((r.games, r.event, r.noc, r.medal), set()).add(r.athlete_id)
    expected = union_find_classes(keys)
    got = {r.athlete_id: (r.component_id, r.component_size)
           for r in jobs.co_medalist_components(spark, folder).collect()}
    assert got == expected


def normalise(name):
    return " ".join(unicodedata.normalize("NFKC", name).casefold().replace('"', "").split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_resolution(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    keys = {}
    for r in read_athlete_entries(spark, folder).collect():
        if r.games and VALID.fullmatch(r.games) and r.name and r.sex and r.noc:
            keys.setdefault((normalise(r.name), r.sex, r.noc), set()).add(r.athlete_id)
    expected = union_find_classes(keys)
    got = {r.athlete_id: (r.person_id, r.person_size)
           for r in jobs.athlete_identity_resolution(spark, folder).collect()}
    assert got == expected


def test_identity_normalisation_links_variants(spark, tmp_path):
    from pyspark.sql import functions as F
    from podium.plans import graphs
    # Invented names: one person spelled three ways, and a different person.
    names = [(1, "Anna  Berg"), (2, "ANNA BERG"), (3, "Anna Berg"), (4, "Anne Berg")]
    base = read_athlete_entries(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).limit(1)
    rows = None
    for athlete_id, name in names:
        one = base.withColumn("athlete_id", F.lit(athlete_id).cast("long")).withColumn(
            "name", F.lit(name)).withColumn("sex", F.lit("F")).withColumn("noc", F.lit("ABC")).withColumn(
            "games", F.lit("2000 Summer"))
        rows = one if rows is None else rows.unionByName(one)
    got = {r.athlete_id: (r.person_id, r.person_size)
           for r in graphs.athlete_identity_resolution(rows).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_rivalry_rank_solves_the_linear_system(spark, sf001):
    best = {}
    for r in medal_rows(read_athlete_entries(spark, sf001).collect()):
        key = (r.games, r.event)
        best.setdefault(key, {})
        best[key][r.noc] = max(best[key].get(r.noc, 0), STRENGTH[r.medal])
    nodes = sorted({noc for e in best.values() for noc in e})
    index = {noc: i for i, noc in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for event in best.values():
        for a, la in event.items():
            for b, lb in event.items():
                if lb > la:
                    w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        if out[a] > 0:
            m[:, a] = w[a, :] / out[a]
        else:
            m[:, a] = 1.0 / n
    s = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {r.noc: r.score for r in jobs.noc_rivalry_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for noc, i in index.items():
        assert abs(got[noc] - s[i]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_a_long_chain_of_groups_is_one_component(spark):
    rows = [(m, g) for g in range(300) for m in (g, g + 1)] + [(1000, 999)]
    found = component_labels(spark.createDataFrame(rows, "member long, place long"), "member", ["place"])
    assert {(r.member, r.label) for r in found.collect()} == {(m, 0) for m in range(301)} | {(1000, 1000)}
