import pytest

from dealscope.errors import ConfigError
from dealscope.operators import prepare
from dealscope.operators.columns import (constant_columns, drop_named_columns, keep_numeric_columns,
                                         stage_feature_columns)


def test_constant_columns_worked_example(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 1.0, None), (2, 0.0, None, None), (3, 0.0, 3.0, None), (4, 0.0, None, None), (5, 0.0, None, None)],
        "c1 long, c2 double, c3 double, c4 double")
    assert constant_columns(df) == ["c2", "c4"]
    nan = spark.createDataFrame([(5.0,), (float("nan"),), (None,)], "x double")
    assert constant_columns(nan) == ["x"]


def test_impute_methods(spark):
    df = spark.createDataFrame([(1, None), (2, 30.0), (3, None)], "id long, x double")
    assert [r.x for r in prepare.impute(df, ["x"], "zeros").orderBy("id").collect()] == [0.0, 30.0, 0.0]
    assert [r.x for r in prepare.impute(df, ["x"], "mean").orderBy("id").collect()] == [30.0, 30.0, 30.0]
    med = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)], "id long, x double")
    assert prepare.impute(med, ["x"], "median").filter("id = 5").first().x == 3.0
    with pytest.raises(ConfigError):
        prepare.impute(df, ["x"], "mode")


def test_scaling_edge_cases(spark):
    df = spark.createDataFrame([(1, 2.0, 7.0, None), (2, 4.0, 7.0, None), (3, None, 7.0, None)],
                               "id long, a double, c double, n double")
    mm = {r.id: r for r in prepare.minmax_scale(df, ["a", "c", "n"]).collect()}
    assert (mm[1].a, mm[2].a, mm[3].a) == (0.0, 1.0, None)
    assert mm[1].c == 0.0 and mm[1].n is None
    rn = {r.id: r for r in prepare.range_normalize(df, ["a", "c"], 1, 100).collect()}
    assert (rn[1].a, rn[2].a, rn[1].c) == (1.0, 100.0, None)
    z = {r.id: r for r in prepare.zscore_scale(df, ["a", "c"]).collect()}
    assert (z[1].a, z[2].a, z[1].c) == (-1.0, 1.0, 0.0)


def test_grouped_statistics_stay_within_group(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (2, 1, 10.0), (3, 2, 100.0), (4, 2, 300.0)], "id long, g int, x double")
    out = {r.id: r.x for r in prepare.minmax_scale(df, ["x"], ["g"]).collect()}
    assert out == {1: 0.0, 2: 1.0, 3: 0.0, 4: 1.0}


def test_weights_multiply_repeats_and_skip_nulls(spark):
    catalog = spark.createDataFrame([("a", 2.0), ("a", 3.0), ("b", None), ("A", 10.0), ("zz", 4.0)],
                                    "feature_name string, final_wt double")
    factors = prepare.weight_factors(catalog, ["a", "b", "c"])
    assert factors == {"a": 6.0, "b": 1.0, "c": 1.0}


def test_ideal_row_and_denormalize(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, 8.0)], "id long, x double")
    with_ideal = prepare.append_ideal(df, ["x"])
    ideal = with_ideal.filter("is_ideal").collect()
    assert len(ideal) == 1 and ideal[0].id is None and ideal[0].x == 4.0
    bounds = prepare.minmax_bounds(df, ["x"])
    back = prepare.denormalize(prepare.minmax_scale(df, ["x"]), bounds, ["x"])
    assert sorted(r.x for r in back.collect()) == [1.0, 3.0, 8.0]


def test_column_selection(spark):
    df = spark.createDataFrame([(1, "a", True, 2.5)], "n long, s string, b boolean, d double")
    assert keep_numeric_columns(df).columns == ["n", "d"]
    assert drop_named_columns(df, ["S", "s", "missing"]).columns == ["n", "b", "d"]
    cols = ["stage", "qty"] + [f"num_days_ss{i}" for i in range(1, 11)]
    assert stage_feature_columns(cols, 9) == ["qty"] + [f"num_days_ss{i}" for i in range(1, 10)]
    assert stage_feature_columns(cols, 1) == ["qty", "num_days_ss1"]
