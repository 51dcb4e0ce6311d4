"""What users arrange themselves: preparation steps, ranking space, label tables,
result sheets to import."""

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealscope.errors import ConfigError, DataError
from dealscope.operators import prepare
from dealscope.operators.classify import classify
from dealscope.operators.columns import drop_constant_columns
from dealscope.operators.kmeans import rank_in_space
from dealscope.operators.steps import Step, run_steps
from dealscope.plans import exports, text
from dealscope.sources.files import results_column, write_csv


@pytest.fixture(scope="module")
def numbers(spark):
    rows = [(1, 0.0, None, 7.0), (2, 4.0, 6.0, 7.0), (3, -2.0, 2.0, None), (4, 1.0, 4.0, 7.0)]
    return spark.createDataFrame(rows, "id long, a double, b double, same double")


def _add(n):
    return lambda rows, features: rows.withColumns({c: F.col(c) + n for c in features})


def _times(n):
    return lambda rows, features: rows.withColumns({c: F.col(c) * n for c in features})


def test_steps_run_by_number_whatever_their_order(numbers):
    steps = [Step(_times(10)), Step(_add(1), 5), Step(_times(0), 7, enabled=False), Step(_add(99), 3), Step(_times(2), 3),
             Step(lambda rows, _: rows.fillna(0.0), 1), Step(lambda rows, _: rows.drop("same"), 2)]
    got, features = run_steps(numbers, ["a", "b", "same"], steps)
    assert features == ["a", "b"]
    assert {tuple(r) for r in got.collect()} == {(1, 10, 10), (2, 90, 130), (3, -30, 50), (4, 30, 90)}
    got, features = run_steps(numbers, ["a"], [Step(lambda rows, _: rows.withColumn("c", F.col("a") ** 2), 1, adds=("c",))])
    assert features == ["a", "c"]


@pytest.mark.parametrize("step", [lambda rows, _: rows.filter("id > 9"), lambda rows, _: rows.select("id"), lambda rows, _: rows])
def test_steps_must_leave_rows_features_and_no_gaps(numbers, step):
    with pytest.raises(DataError):
        run_steps(numbers, ["a", "b"], [Step(step, 1)])


def test_library_steps_fit_in_a_chain(numbers):
    steps = [Step(prepare.minmax_scale, 3), Step(lambda rows, f: prepare.impute(rows, f, "median"), 2),
             Step(lambda rows, _: drop_constant_columns(rows, keep=["id"]), 1)]
    got, features = run_steps(numbers, ["a", "b", "same"], steps)
    assert {r.id: (round(r.a, 6), r.b) for r in got.collect()} == {1: (0.333333, 0.5), 2: (1, 1), 3: (0, 0), 4: (0.5, 0.5)}


def test_ranking_spaces(spark):
    rng = np.random.default_rng(4)
    x = rng.random((60, 2)) * [1, 5]
    of = rng.integers(0, 3, 60)
    rows = [(int(c) if i > 5 else None, float(a), float(b)) for i, (c, (a, b)) in enumerate(zip(of, x))]
    df = spark.createDataFrame(rows, "cluster int, a double, b double")
    means = np.array([((x - x.mean(0)) / x.std(0))[6:][of[6:] == c].mean(0) for c in range(3)])
    for space, ideal in (("mixed", x.mean(0)), ("consistent", 0)):
        got = {r.label: (r.distance_to_ideal, r.cluster_class) for r in rank_in_space(df, ["a", "b"], "cluster", space).collect()}
        away = np.linalg.norm(means - ideal, axis=1)
        assert {c: r for c, (_, r) in got.items()} == {int(c): r for r, c in enumerate(away.argsort())}
        assert np.allclose([got[c][0] for c in range(3)], away)
    with pytest.raises(ConfigError):
        rank_in_space(df, ["a"], "cluster", "other")


def test_weights_move_the_ranking_in_the_mixed_space_only(spark):
    rows = [(i, float(x + i % 3 * 0.01), float(y)) for i, (x, y) in enumerate([(0, 9), (10, 0), (1, 1)] * 20)]
    df = spark.createDataFrame(rows, "id long, x double, y double")

    def classes(weight, space):
        found = classify(df, ["x", "y"], {"x": weight}, k=3, restarts=3, space=space).classes.collect()
        return {r.id: r.cluster_class for r in found}

    assert classes(1.0, "consistent") == classes(9.0, "consistent")
    light, heavy = classes(1.0, "mixed"), classes(9.0, "mixed")
    assert light != heavy
    assert len(set(zip(light.values(), heavy.values()))) == 3  # the same rows are together


def test_own_labels_set_the_score_range(spark, sf001):
    default = {r.text_id: r.score for r in text.sense_sentiment(spark, sf001).collect()}
    same = text.own_label_sentiment(spark, sf001, {k: str(k) for k in range(-5, 6)}).collect()
    assert {r.text_id: r.score for r in same} == default
    names = {-2: "Hostile", -1: "Unhappy", 0: "Neutral", 1: "Happy"}
    rows = text.own_label_sentiment(spark, sf001, names).collect()
    turned = {r.text_id: r.score for r in text.own_label_sentiment(spark, sf001, {-1: "bad", 2: "good"}).collect()}
    for r in rows:  # scores are linear in both ends
        assert r.label == names[round(min(1, max(-2, round(r.score, 9))))]
        assert r.score + turned[r.text_id] == pytest.approx(0.6 * default[r.text_id], abs=1e-9)
    assert len({r.label for r in rows}) > 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_interactions_equal_a_count_by_hand(spark, folder, sf001, odd_dir):
    root = sf001 if folder == "sf0.01" else odd_dir
    texts = spark.read.parquet(f"{root}/opinion_texts.parquet").select("text_id", "customer_id", "source", "created_at").collect()
    scores = {r.text_id: r.score for r in text.lexicon_sentiment(spark, root).collect()}
    last, want = max(t.created_at for t in texts).date(), Counter()
    edges = [(0, 18), (18, 45), (45, 81), (81, 126), (126, 180)]
    for t in texts:
        score = scores[t.text_id]
        sign = "pos" if score > 1e-9 else "neg" if score < -1e-9 else None
        name = {"chat": "chat", "email": "email", "tweet": "tweets"}.get(t.source)
        family = "num_support_req" if t.source == "support_ticket" else name and sign and f"num_{sign}_{name}"
        for b, (low, high) in enumerate(edges, 1):
            if family and t.customer_id is not None and low <= (last - t.created_at.date()).days <= high:
                want[t.customer_id, f"{family}_time_bckt{b}"] += 1
    got = text.text_interaction_job(spark, root).collect()
    assert {r.account_id for r in got} == {t.customer_id for t in texts} - {None} and len(got) == len({r.account_id for r in got})
    assert {(r.account_id, c): n for r in got for c, n in r.asDict().items() if c != "account_id" and n} == want


def test_headers_of_result_sheets():
    names = {"": None, "_c0": None, "Unnamed: 0": None, "cluster_class_name": None, "EarliestYear": "earliest_year", "ID": "id",
             "Distance-To Centroid": "distance_to_centroid", "% of time product sold": "percent_of_time_product_sold"}
    assert {h: results_column(h) for h in names} == names


def test_each_export_lands_once(spark, tmp_path):
    def sheet(name, rows):
        df = spark.createDataFrame(rows, "n string, a string, b string, c string, d string, e string")
        write_csv(df.toDF("", "ID", "qfi_overall", "cluster_class", "cluster_class_name", "pred_run_date"), str(tmp_path / name), encoding="ISO-8859-1")
        return {name: str(tmp_path / name)}

    out, types = str(tmp_path / "out"), {"id": "long", "cluster_class": "int"}
    first = sheet("june", [("0", "1", "0.1234567890123", "2", "Swing", "6/1/26"), ("1", "2", None, None, None, None)])
    exports.import_exports(spark, first, "2026-06-30", out, ["qfi_overall"], types)
    both = first | sheet("july", [("0", "3", "5", "2", "SWING", "7/1/26"), ("1", "4", "6", "0", "Best", "7/1/26")])
    for _ in range(2):
        got = {r.id: r for r in exports.import_exports(spark, both, "2026-07-31", out, ["qfi_overall"], types).collect()}
        assert exports.import_exports(spark, both, "2026-07-31", out, ["qfi_overall"], types).count() == len(got) == 4
    assert [got[i].qfi_overall for i in (1, 2, 3)] == [0.1234567890123, 0.0, 5.0]
    assert got[1].class_id == got[3].class_id != got[4].class_id and got[2].class_id is None
    assert got[2].pred_run_date == dt.date(2026, 6, 30) and got[4].pred_run_date == dt.date(2026, 7, 1)
    assert "cluster_class_name" not in got[1] and len(got[1]) == 6
