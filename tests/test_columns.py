"""Flattening nested tables and choosing groups of columns."""

import pytest

from dealscope.errors import ConfigError
from dealscope.operators.columns import flatten
from dealscope.plans.reports import interaction_group_stats, selected_groups


def test_lists_combine_and_empty_ones_keep_the_row(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, named_struct('x', 1, 'y', 'a'), array(named_struct('p', 1), named_struct('p', 2)), array(named_struct('q', 'u'), named_struct('q', 'v'))),
        (2, NULL, array(), NULL) AS t(id, one, many, more)""")
    got = {tuple(r) for r in flatten(df).collect()}
    assert flatten(df).columns == ["id", "one_x", "one_y", "many_p", "more_q"]
    assert got == {(1, 1, "a", p, q) for p in (1, 2) for q in "uv"} | {(2, None, None, None, None)}


def test_groups_are_included_or_ignored():
    groups = {"a": ["a1"], "b": ["b1"]}
    assert selected_groups(groups) == groups
    assert selected_groups(groups, include=["a", "none"]) == {"a": ["a1"]}
    assert selected_groups(groups, ignore=["a", "B"]) == {"b": ["b1"]}
    with pytest.raises(ConfigError):
        selected_groups(groups, include=["a"], ignore=["b"])


def test_totals_of_a_family(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 4.0), (None, float("nan"))], "f_time_bckt1 double, f_time_bckt2 double")
    got = {r.column_name: (r.group_name, r.min, r.max, r["median"]) for r in interaction_group_stats(df).collect()}
    assert got == {"f_time_bckt1": ("f", 1.0, 2.0, 1.5), "f_time_bckt2": ("f", 4.0, 4.0, 4.0), "f": ("f", 0.0, 6.0, 1.0)}
