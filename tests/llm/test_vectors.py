"""Hard negatives and near-duplicate vectors, against comparing all pairs."""

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from dealscope.llm.hard_negatives import hard_negatives
from dealscope.llm.near_vectors import near_vectors


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, label long, vector array<double>")


def _odd_rows():
    return [(9001, None, [1.0, 2.0]), (9050, 1, None), (9100, 1, [1.0, None]), (9150, 2, [math.nan, 1.0]),
            (9200, 2, [math.inf, 1.0]), (9250, 1, []), (9300, 3, [0.0] * 9), (9350, 1, [0.5])]


def _mined(rows):
    """The same by sorting all rows for every anchor."""
    rows = [(i, l, [math.floor(256 * x) for x in v]) for i, l, v in rows
            if l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, own, q in (r for r in rows if r[0] % 50 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(q, v)), i, l) for i, l, v in rows)
        for minus, p, _ in [r for r in ranked if r[2] == own and r[1] != a][:5]:
            fit = [r for r in ranked if r[2] != own and -50 * minus <= -100 * r[0] <= -95 * minus][:3]
            out.update((a, p, k, n, -minus, -s) for k, (s, n, _) in enumerate(fit, 1))
    return out


@pytest.mark.parametrize("blocks", [8192, 37])
def test_hard_negatives_equal_a_full_sort(spark, monkeypatch, blocks):
    monkeypatch.setattr("dealscope.llm.hard_negatives.BLOCK_ROWS", blocks)
    monkeypatch.setattr("dealscope.llm.hard_negatives.ANCHOR_BLOCK", blocks)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    # Rounded to tenths, so that many scores are ties.
    rows = [(int(i), int(rng.integers(4)), (centres[i % 4] + rng.normal(size=6) * 0.6).round(1).tolist()) for i in range(700)]
    rows += _odd_rows()
    found = hard_negatives(_vectors(spark, rows).withColumn("score", F.lit("own column")), F.col("id") % 50 == 0).collect()
    assert len(found) == len(set(found)) > 50
    assert {tuple(r) for r in found} == _mined(rows)


def test_no_hard_negatives_in_an_empty_table(spark):
    assert hard_negatives(_vectors(spark, []), F.col("id") % 50 == 0).collect() == []


def _groups(rows, cosine):
    """Linked ids of each id, by comparing all pairs."""
    good = [(i, l, np.array(v) / np.linalg.norm(v)) for i, l, v in rows
            if l is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    return {(a, b) for a, k, u in good for b, l, v in good if a != b and k == l and len(u) == len(v) and u @ v >= cosine}


def _crowd(rng):
    """Made-up vectors: lone ones, pairs, a crowd of near copies and one of exact copies."""
    rows, centre = [], rng.normal(size=24)
    for i in range(600):
        near = 0.02 * rng.normal(size=24) * np.linalg.norm(centre)
        vector = centre + near if i % 3 == 0 else rows[-1][2] + near if i % 3 == 2 else rng.normal(size=24)
        rows.append((i, int(i % 3 == 1 and i % 2), np.array(vector)))
    copies = rng.normal(size=24)
    return [(i, l, v.tolist()) for i, l, v in rows] + [(1000 + i, 0, copies.tolist()) for i in range(40)]


@pytest.mark.parametrize("block, spread", [(256, 64), (20, 2)])
def test_near_vectors_are_those_of_all_pairs(spark, monkeypatch, block, spread):
    monkeypatch.setattr("dealscope.llm.near_vectors.BLOCK", block)
    monkeypatch.setattr("dealscope.llm.near_vectors.SPREAD", spread)
    rows = _crowd(np.random.default_rng(5)) + [r for r in _odd_rows() if r[1] != 1 or not r[2]]
    want = _groups(rows, 0.98)
    found = {r.id: r for r in near_vectors(_vectors(spark, rows).withColumn("class", F.lit("own column"))).collect()}
    assert found.keys() == {r[0] for r in rows}
    true = {i: sum(a == i for a, _ in want) for i in found}
    assert all(r.n_links <= true[i] for i, r in found.items())
    assert sum(r.n_links for r in found.values()) >= 0.97 * len(want) > 10_000
    assert {r.component_id for i, r in found.items() if i >= 1000 and i < 2000} == {1000}
    assert sum(found[a].component_id == found[b].component_id for a, b in want) >= 0.99 * len(want)
    assert found[9150].n_links == found[9300].n_links == 0 and found[9300].component_id == 9300


def test_no_near_vectors_in_an_empty_table(spark):
    assert near_vectors(_vectors(spark, [])).collect() == []
