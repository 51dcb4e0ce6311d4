import datetime as dt
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from dealscope.functions.ids import hex_to_decimal
from dealscope.operators import web


def test_bucket_offsets_and_dates(spark):
    assert web.bucket_offsets(30, (10, 15, None, 25, 30)) == [0, 3, 7, 13, 21, 30]
    assert web.bucket_offsets(180, (10, 15, 20, 25, 30)) == [0, 18, 45, 81, 126, 180]
    df = spark.createDataFrame([(dt.date(2024, 1, 30),)], "a date")
    starts = [df.select(s).first()[0] for _, s, _ in web.recency_buckets(F.col("a"), 30, (10, 15, None, 25, 30))]
    assert starts == [dt.date(2024, 1, 27), dt.date(2024, 1, 23), dt.date(2024, 1, 17), dt.date(2024, 1, 9),
                      dt.date(2023, 12, 31)]


def test_edge_dates_count_in_both_buckets(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 27),)], "d date")
    arr = df.select(web.bucket_membership(F.col("d"), F.lit(dt.date(2024, 1, 30)), 30, (10, 15, None, 25, 30))
                    ).first()[0]
    assert [b for b in arr if b] == [1, 2]
    arr = df.select(web.bucket_membership(F.col("d"), F.lit(dt.date(2024, 1, 30)), 30, (10, 15, None, 25, 30),
                                          "half_open")).first()[0]
    assert [b for b in arr if b] == [1]


def test_hex_ids(spark):
    df = spark.createDataFrame([("ffffffffffffffff",), ("00FF",), ("xyz",), ("1" * 17,)], "v string")
    assert [r[0] for r in df.select(hex_to_decimal(F.col("v"))).collect()] == ["18446744073709551615", "255", None,
                                                                               None]


def test_flatten_keeps_empty_and_null_lists(spark):
    schema = ("idvisit long, visitor_id string, actions array<struct<type:string,url:string,page_title:string,"
              "time_spent:int>>, custom struct<device:string,browser:string,resolution:string>")
    df = spark.createDataFrame([(1, "a", [("t", "u", "p", 1), ("t2", "u2", "p2", 2)], None), (2, "b", [], None),
                                (3, "c", None, ("d", "b", "r"))], schema)
    out = web.flatten_nested(df).collect()
    assert len(out) == 4
    assert [r.actions_page_title for r in out if r.idvisit == 1] == ["p", "p2"]
    flat = {(r.idvisit, r.action_pos) for r in web.flatten_actions(df, ["idvisit"]).collect()}
    assert flat == {(1, 1), (1, 2), (2, 0), (3, 0)}


def test_range_join_handles_wide_ranges_and_gaps(spark):
    ranges = spark.createDataFrame([(0, 9, "a"), (20, 5_000_000, "wide"), (5_000_001, 5_000_001, "one")],
                                   "ip_from long, ip_to long, domain string")
    ips = spark.createDataFrame([(5,), (15,), (3_000_000,), (5_000_001,), (None,)], "ip_number long")
    got = {r.ip_number: r.domain for r in web.ip_geo_lookup(ips, ranges, columns={"domain": "domain"}).collect()}
    assert got == {5: "a", 15: None, 3_000_000: "wide", 5_000_001: "one", None: None}


def test_upsert_replaces_matching_keys_only(spark):
    old = spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0), (None, 1, 3.0)], "v string, d int, x double")
    new = spark.createDataFrame([("a", 1, 9.0), (None, 1, 8.0), ("c", 2, 7.0)], "v string, d int, x double")
    got = sorted((r.v or "", r.d, r.x) for r in web.upsert(old, new, ["v", "d"]).collect())
    assert got == [("", 1, 8.0), ("a", 1, 9.0), ("b", 1, 2.0), ("c", 2, 7.0)]


def test_landing_with_a_large_range_table_moves_whole_visits_once(spark):
    visits = spark.createDataFrame(
        [(i, "AB", "new", ip, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), 1, None, None, [("a", "u", "p", 1)])
         for i, ip in ((1, "0.0.0.5"), (1, "0.0.0.5"), (2, "0.0.0.5"), (3, "0.0.0.50"))],
        "idvisit long, visitor_id string, visitor_type string, visit_ip string, server_date date, server_timestamp timestamp_ntz, "
        "visit_count long, matching_key string, matched_status string, "
        "actions array<struct<type:string,url:string,page_title:string,time_spent:int>>")
    ranges = spark.createDataFrame([(0, 9, "d", None, "c", "k", 1.0, 2.0)],
                                   "ip_from long, ip_to long, domain string, isp string, city string, country string, "
                                   "latitude double, longitude double")
    landed, _ = web.land_visits(visits, ranges.hint("merge"))
    with redirect_stdout(io.StringIO()) as plan:
        landed.explain("formatted")
    moved = [step for step in plan.getvalue().split("\n\n") if ") Exchange\n" in step and "actions" in step]
    assert len(moved) == 1
    got = sorted((r.idvisit, r.domain, r.isp, r.web_city, r.latitude_derived) for r in landed.collect())
    assert got == [(1, "d", None, "c", 1.0), (2, "d", None, "c", 1.0), (3, None, None, None, None)]


def test_landing_moves_whole_visits_once(spark):
    visits = spark.createDataFrame(
        [(i, "AB", "new", "1.2.3.4", dt.date(2026, 1, 1), dt.datetime(2026, 1, 1), 1, None, None, [("a", "u", "p", 1)] * 2) for i in (1, 1, 2)],
        "idvisit long, visitor_id string, visitor_type string, visit_ip string, server_date date, server_timestamp timestamp_ntz, "
        "visit_count long, matching_key string, matched_status string, "
        "actions array<struct<type:string,url:string,page_title:string,time_spent:int>>")
    ranges = spark.createDataFrame([(0, 4294967295, "d", "i", "c", "k", 1.0, 2.0)],
                                   "ip_from long, ip_to long, domain string, isp string, city string, country string, "
                                   "latitude double, longitude double")
    seen = visits.filter("idvisit = 2")
    for known, ids in ((None, [1, 1, 2, 2]), (seen, [1, 1])):
        landed, _ = web.land_visits(visits, F.broadcast(ranges), known)
        with redirect_stdout(io.StringIO()) as plan:
            landed.explain()
        assert sorted(r.idvisit for r in landed.collect()) == ids
        moved = [line for line in plan.getvalue().splitlines() if "Exchange hashpartitioning" in line or "Generate" in line]
        assert "Generate" in moved[0]  # flattened after the last shuffle
        assert sum("__part" in line for line in moved[1:]) == 1 and not any("(idvisit" in line for line in moved)
