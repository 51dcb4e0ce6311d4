import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealscope.errors import DataError, SourceError
from dealscope.operators.updates import extend_from_catalog, keyed_update, reset_column
from dealscope.plans.indexes import export_run
from dealscope.sources.files import read_banner_csv, read_csv, read_visit_files, write_csv
from dealscope.streaming import visits as streaming


def test_keyed_update_writes_nulls_and_never_inserts(spark):
    target = spark.createDataFrame([(1, "NO", 5.0), (2, "NO", 6.0)], "k long, flag string, v double")
    upd = spark.createDataFrame([(2, "YES", None), (99, "YES", 1.0)], "k long, flag string, v double")
    got = {r.k: (r.flag, r.v) for r in keyed_update(target, upd, "k").collect()}
    assert got == {1: ("NO", 5.0), 2: ("YES", None)}
    with pytest.raises(DataError):
        keyed_update(target, upd.unionByName(upd), "k")


def test_reset_and_extend(spark):
    df = spark.createDataFrame([(1, "a")], "id long, Qty string")
    assert reset_column(df, "s", None).schema["s"].dataType.simpleString() == "double"
    out, added = extend_from_catalog(df, ["QTY", "New_One", "new_one", None])
    assert added == ["new_one"] and out.columns == ["id", "Qty", "new_one"]


def test_csv_round_trip(spark, tmp_path):
    # Made-up text with separators, quotes, line breaks, accents and blanks
    # at either end.
    rows = [(1, 'a, "quoted"', "línea\nnueva", None), (2, "", None, 1.5e-7), (3, None, "x", 2.0),
            (4, " NO", "tail ", float("inf")), (5, "  ", "\tx\t", -0.0)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c double")
    path = str(tmp_path / "out")
    write_csv(df, path)
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_banner_csv(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes("Exported by the CRM on 2026-06-30\nid,name,day\n1,Jos\xe9,2026-01-02\n2,,\n".encode("latin-1"))
    df = read_banner_csv(spark, str(path), spark.createDataFrame([], "id long, name string, day date").schema)
    assert sorted(df.collect()) == [(1, "José", dt.date(2026, 1, 2)), (2, None, None)]
    with pytest.raises(SourceError):
        read_banner_csv(spark, str(tmp_path / "missing.csv"), df.schema)


def test_visit_files_reject_broken_files(spark, tmp_path):
    good = tmp_path / "in" / "a.json"
    good.parent.mkdir()
    good.write_text('[\n{"idvisit": 1, "visitor_id": "ab"},\n{"idvisit": 2, "visitor_id": null}\n]')
    schema = spark.createDataFrame([], "idvisit long, visitor_id string").schema
    assert sorted(read_visit_files(spark, str(good.parent), schema).collect()) == [(1, "ab"), (2, None)]
    (tmp_path / "in" / "b.json").write_text('[{"idvisit": 3,')
    with pytest.raises(SourceError, match="b.json"):
        read_visit_files(spark, str(good.parent), schema)


def test_visit_files_are_read_without_a_cached_copy(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "visits")
    spark.createDataFrame([('[\n{"idvisit": 1},\n{"idvisit": 2}\n]',)], "value string").write.option("compression", "gzip").text(path)
    schema = spark.createDataFrame([], "idvisit long").schema
    monkeypatch.setattr(type(spark.range(1)), "cache", None)
    assert sorted(r.idvisit for r in read_visit_files(spark, path, schema).collect()) == [1, 2]


def test_export_replaces_only_its_run_date(spark, tmp_path):
    path = str(tmp_path / "classes")
    a = spark.createDataFrame([(1, 0), (2, 1)], "id long, cluster_class int")
    export_run(a, dt.date(2026, 6, 30), path)
    export_run(a.limit(1), dt.date(2026, 6, 30), path)
    out = export_run(a, dt.date(2026, 7, 1), path)
    counts = {r.pred_run_date: r["count"] for r in out.groupBy("pred_run_date").count().collect()}
    assert counts == {dt.date(2026, 6, 30): 1, dt.date(2026, 7, 1): 2}


def test_stream_lands_late_copies_once(spark, tmp_path):
    schema = ("idvisit long, visitor_id string, visitor_type string, visit_ip string, server_date date, "
              "server_timestamp timestamp_ntz, visit_count long, matching_key string, matched_status string, "
              "actions array<struct<type:string,url:string,page_title:string,time_spent:int>>, "
              "custom struct<device:string,browser:string,resolution:string>, loaded_at timestamp_ntz")
    ts = dt.datetime(2026, 1, 1)

    def visit(i, ip, day):
        return (i, "AB", "new", ip, day, ts, 1, None, None, [("a", "u", "p", 1)], None, ts)
    b1 = spark.createDataFrame([visit(1, "1.2.3.4", dt.date(2026, 1, 1)), visit(2, "bad", dt.date(2026, 1, 1))], schema)
    b2 = spark.createDataFrame([visit(1, "1.2.3.4", dt.date(2026, 1, 1)), visit(3, "1.2.3.5", dt.date(2025, 1, 1))],
                               schema)
    ranges = spark.createDataFrame([(0, 4294967295, "d", "i", "c", "k", 1.0, 2.0)],
                                   "ip_from long, ip_to long, domain string, isp string, city string, country string, "
                                   "latitude double, longitude double")
    src, land, quar, ck = (str(tmp_path / n) for n in ("src", "land", "quar", "ck"))
    b1.write.parquet(f"{src}/b1")
    streaming.start_visit_landing(spark, f"{src}/*", b1.schema, ranges, land, quar, ck).awaitTermination()
    b2.write.parquet(f"{src}/b2")
    streaming.start_visit_landing(spark, f"{src}/*", b1.schema, ranges, land, quar, ck).awaitTermination()
    landed = streaming.landed_rows(spark, land)
    assert sorted(r.idvisit for r in landed.collect()) == [1, 3]
    assert landed.filter(F.col("visitor_id") != "ab").count() == 0
    assert [r.idvisit for r in spark.read.parquet(quar).collect()] == [2]
