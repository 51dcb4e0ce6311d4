from pyspark.sql import functions as F

from dealscope.functions.numeric import bounded_index
from dealscope.operators.indexes import stage_duration_index
from dealscope.plans import stage_durations

from .conftest import duck, rows_equal


def test_index_formula_worked_examples(spark):
    df = spark.createDataFrame([(5.579, 3.0, 8.0), (5.579767005, 3.0, 8.0), (4.0, 4.0, 4.0), (None, 1.0, 2.0)],
                               "x double, lo double, hi double")
    out = df.select(bounded_index(F.col("x"), F.col("lo"), F.col("hi")).alias("q2"),
                    bounded_index(F.col("x"), F.col("lo"), F.col("hi"), zero_range_value=1.0).alias("q3")).collect()
    assert out[0].q2 == 52.0642
    assert out[1].q2 == 52.084
    assert out[2].q2 == 0.0 and out[2].q3 == 1.0
    assert out[3].q2 is None


def test_matches_sql(spark, sf001):
    got = stage_durations.index_stage_durations(spark, sf001)
    want = duck(sf001).execute(stage_durations.STAGE_DURATION_INDEX_SQL).fetchall()
    rows_equal(got, want)


def test_inclusion_is_exact_and_groups_are_per_product_and_stage(spark):
    rows = [
        (1, "o1", "P", "S1", "NO", 2.0), (2, "o2", "P", "S1", "NO", 4.0), (3, "o3", "P", "S1", "NO", 10.0),
        (4, "o4", "P", "S1", "no", 100.0), (5, "o5", "P", "S1", " NO", 100.0), (6, "o6", "P", "S1", None, 100.0),
        (7, "o7", "P", "S2", "NO", 5.0), (8, "o8", "P", "S2", "NO", None), (9, "o9", "Q", "S1", "NO", None),
    ]
    df = spark.createDataFrame(rows, "stage_fact_pk long, opportunity_id string, product_code string, "
                                     "stage_name string, exclude_from_stats string, stage_duration_in_days double")
    out = {r.stage_fact_pk: r for r in stage_duration_index(df).collect()}
    assert set(out) == {1, 2, 3, 7, 8, 9}
    assert out[1].min == 2.0 and out[1].max == 10.0 and out[1].median == 4.0
    assert out[1].s_qfi == 1.0 and out[3].s_qfi == 100.0
    assert out[2].s_qfi == round(99 * 2 / 8, 4) + 1
    assert out[7].s_qfi == 1.0 and out[8].s_qfi is None
    assert out[9].min is None and out[9].s_qfi is None


def test_job_writes_back(spark, sf0001, tmp_path):
    out = str(tmp_path / "stage_facts")
    got = stage_durations.stage_duration_index_job(spark, sf0001, out)
    stored = spark.read.parquet(out)
    source = spark.read.parquet(f"{sf0001}/stage_facts.parquet")
    assert stored.count() == source.count()
    assert got.count() == source.filter("exclude_from_stats = 'NO'").count()
    assert got.filter("s_qfi IS NULL OR s_qfi < 1 OR min IS NULL").count() == 0
    excluded = stored.filter("exclude_from_stats IS NULL OR exclude_from_stats <> 'NO'")
    assert excluded.filter("s_qfi IS NOT NULL").count() == 0
