"""Jobs run again on new data, and small rules that once went wrong."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from dealscope.operators.kmeans import fit_kmeans
from dealscope.operators.web import GEO_KEY
from dealscope.plans import exports, nightly, web
from dealscope.sources.files import write_csv
from dealscope.streaming import visits as streaming


@pytest.fixture()
def folder(spark, sf0001, tmp_path):
    """A folder with the tables of the smallest data set and chosen visits."""
    def make(name, keep):
        root = tmp_path / name
        root.mkdir()
        for table in os.listdir(sf0001):
            if table != "web_visits.parquet":
                os.symlink(os.path.join(sf0001, table), root / table)
        spark.read.parquet(f"{sf0001}/web_visits.parquet").filter(keep).write.parquet(f"{root}/web_visits.parquet")
        return str(root)
    return make


def test_web_features_of_half_the_visits_then_all(spark, folder, tmp_path):
    last = F.col("server_date") == F.lit("2026-06-30").cast("date")
    half, whole = folder("half", (F.col("idvisit") % 2 == 0) | last), folder("whole", F.lit(True))
    once = web.web_activity_feature_job(spark, whole, str(tmp_path / "once")).drop("record_set_id").collect()
    before = {tuple(r)[:-1]: r.record_set_id for r in web.web_activity_feature_job(
        spark, half, str(tmp_path / "store")).select(*GEO_KEY, "record_set_id").distinct().collect()}
    again = web.web_activity_feature_job(spark, whole, str(tmp_path / "store"))
    date = again.agg(F.max("date_processed")).first()[0]
    rows = again.filter(F.col("date_processed") == date)
    assert sorted(map(str, rows.drop("record_set_id").collect())) == sorted(map(str, once))
    ids = {tuple(r)[:-1]: r.record_set_id for r in again.select(*GEO_KEY, "record_set_id").distinct().collect()}
    assert len(set(ids.values())) == len(ids) == again.select(*GEO_KEY, "record_set_id").distinct().count()
    assert before.items() <= ids.items()


def test_recount_drops_visitors_without_recent_visits(spark, folder, tmp_path):
    root, store = folder("visits", F.lit(True)), str(tmp_path / "features")
    visits = spark.read.parquet(f"{root}/web_visits.parquet")
    web.recount_visitor_features(spark, root, visits.withColumn("visitor_id", F.concat(F.lit("a"), "visitor_id")), store)
    got = web.recount_visitor_features(spark, root, visits, store).collect()
    assert sorted(map(str, got)) == sorted(map(str, web.visitor_features(spark, root, visits).collect()))


def test_clusters_of_text_groups_are_not_empty(spark):
    rows = [(i, "open" if i % 2 else "won", float(i % 7), float(i % 3)) for i in range(300)] + [(999, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id long, stage string, x double, y double")
    fit = fit_kmeans(df, ["x", "y"], k=5, group_col="stage", restarts=3)
    centers = {s: [(c.x, c.y) for c in fit.centers.collect() if c.stage == s] for s in ("open", "won")}
    assert {s: len(set(c)) for s, c in centers.items()} == {"open": 5, "won": 5}
    for stage, own in centers.items():
        near = {min(own, key=lambda c: (c[0] - x) ** 2 + (c[1] - y) ** 2) for _, s, x, y in rows if s == stage}
        assert near == set(own)


def test_imported_results_are_appended(spark, tmp_path):
    sheet = spark.createDataFrame([(1, "", "6/1/26")], "Id long, `Qfi Overall` string, `Pred Run Date` string")
    write_csv(sheet, str(tmp_path / "sheet"), encoding="ISO-8859-1")
    for times in (1, 2):
        got = exports.import_results(spark, str(tmp_path / "sheet"), "2026-06-30", str(tmp_path / "results"), ["qfi_overall"])
        assert got.count() == times


def test_a_half_written_batch_is_landed_once_when_replayed(spark, sf0001, tmp_path):
    visits = spark.read.parquet(f"{sf0001}/web_visits.parquet").limit(200)
    ranges = spark.read.parquet(f"{sf0001}/ip_ranges.parquet")
    whole, cut = (str(tmp_path / x / "landing") for x in ("whole", "cut"))
    streaming.land_batch(visits, 0, ranges, whole, f"{whole}-bad")
    part = spark.read.parquet(whole).filter("action_pos = 1 and idvisit % 3 = 0")
    part.write.partitionBy("server_date", "batch_id").parquet(cut)
    for _ in range(2):
        streaming.land_batch(visits, 0, ranges, cut, f"{cut}-bad")
    streaming.land_batch(visits, 1, ranges, cut, f"{cut}-bad")  # resent later
    for suffix in ("", "-bad"):
        got, want = (sorted(map(str, spark.read.parquet(p + suffix).collect())) for p in (cut, whole))
        assert got == want and got


def test_a_step_counts_as_done_with_all_its_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "landing"))
    assert nightly._done(spark, [str(tmp_path / "landing")])
    assert not nightly._done(spark, [str(tmp_path / "landing"), str(tmp_path / "quarantine")])
