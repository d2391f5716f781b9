"""Hard negatives against a plain search over all pairs."""

import math
import random

import pytest

from podium.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def _brute(rows, every, positives, negatives, least):
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        kept[vec_id] = min(row, kept.get(vec_id, row))
    found = set()
    for anchor in (i for i in kept if i % every == 0):
        label, vector = kept[anchor]
        order = sorted((-sum(a * b for a, b in zip(vector, other)), i, other_label)
                       for i, (other_label, other) in kept.items() if i != anchor)
        for p_score, positive, _ in [x for x in order if x[2] == label][:positives]:
            fits = [(s, i) for s, i, other in order if other != label and least * -p_score <= 100 * -s <= 100 * -p_score]
            found |= {(anchor, positive, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("cell_rows,size", [(1 << 13, 1.0), (40, 1.0), (40, 1e7)])
def test_same_as_a_search_over_all_pairs(spark, cell_rows, size):
    rng = random.Random(4)
    # Coarse components make many ties; every vector also has a very large one where `size` is.
    draw = lambda: [rng.choice([0.0, 0.25, 0.5, -0.25]) for _ in range(5)] + [size]
    rows = [(i, draw(), rng.randrange(3), "x", 1) for i in range(-20, 300)]
    rows += [rows[40], (50, draw(), 1, "x", 1), (301, None, 1, "x", 1), (310, [0.5, None], 1, "x", 1), (None, draw(), 1, "x", 1),
             (320, draw(), None, "x", 1), (330, [math.nan, 1.0], 1, "x", 1), (340, [math.inf], 1, "x", 1), (350, [], 1, "x", 1), (360, [0.5], 2, "x", 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), 10, 5, 5, 80, cell_rows=cell_rows).collect()
    expected = _brute(rows, 10, 5, 5, 80)
    assert len(found) == len(expected) > 100
    assert set(map(tuple, found)) == expected


def test_one_label_or_no_rows(spark):
    rows = [(i, [0.5, 0.25], 1, "x", 1) for i in range(20)]
    assert hard_negatives(spark.createDataFrame(rows, SCHEMA), 10).count() == 0
    assert hard_negatives(spark.createDataFrame([], SCHEMA), 10).count() == 0
