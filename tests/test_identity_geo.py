import math
import random

from pyspark.sql import functions as F

from dealscope.operators.geo import haversine_km, nearest_address, normalize_address
from dealscope.operators.identity import assign_record_sets, dense_numbering, extend_dimension, repair_record_sets


def test_dense_numbering_is_dense_and_unique(spark):
    keys = spark.range(0, 1000, 1, 7).select((F.col("id") * 3).alias("k"))
    ids = [r.record_set_id for r in dense_numbering(keys, 5).collect()]
    assert sorted(ids) == list(range(5, 1005))


def test_record_sets_reuse_known_ids_and_treat_nulls_as_equal(spark):
    rows = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1.0), (4, None, None), (5, "b", 1.0)],
                                 "row long, d string, lat double")
    known = spark.createDataFrame([("b", 1.0, 7)], "d string, lat double, record_set_id long")
    got = {r.row: r.record_set_id for r in assign_record_sets(rows, ["d", "lat"], known).collect()}
    assert got[3] == got[5] == 7
    assert got[1] == got[2] and got[1] > 7 and got[4] > 7 and got[4] != got[1]


def test_repair_takes_first_rows_id_and_renumbers_zero(spark):
    rows = spark.createDataFrame([(1, "k1", 4), (2, "k1", 9), (3, "k2", 0), (4, "k2", 5), (5, None, 3), (6, None, 2)],
                                 "vs_id long, key string, record_set_id long")
    got = {r.vs_id: r.record_set_id for r in repair_record_sets(rows, ["key"], "vs_id").collect()}
    assert got[1] == got[2] == 4
    assert got[3] == got[4] and got[3] > 9
    assert got[5] == got[6] == 3


def test_dimension_extension(spark):
    dim = spark.createDataFrame([("SWING", 1)], "class_name string, class_id long")
    names = spark.createDataFrame([("SWING",), ("LIKELY",), ("LIKELY",), (None,), ("IDEAL",)], "class_name string")
    out = {r.class_name: r.class_id for r in extend_dimension(dim, names).collect()}
    assert out["SWING"] == 1 and {out["LIKELY"], out["IDEAL"]} == {2, 3}


def test_address_normalization(spark):
    df = spark.createDataFrame([("  12  Main\tSt ",), ("12 MAIN ST",)], "a string")
    assert {r[0] for r in df.select(normalize_address(F.col("a"))).collect()} == {"12 main st"}


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_nearest_address_matches_brute_force(spark):
    rng = random.Random(5)
    # Made-up points clustered around awkward places: the date line, a pole, the equator.
    spots = [(0.0, 179.9), (0.0, -179.9), (89.8, 10.0), (-89.9, -120.0), (45.0, 0.0)]
    pts = [(i, s[0] + rng.uniform(-0.3, 0.3), ((s[1] + rng.uniform(-0.4, 0.4) + 180) % 360) - 180)
           for i, s in enumerate(spots * 6)]
    gaz = [(j, f"addr {j}", max(-90.0, min(90.0, s[0] + rng.uniform(-0.6, 0.6))),
            ((s[1] + rng.uniform(-0.8, 0.8) + 180) % 360) - 180) for j, s in enumerate(spots * 8)]
    points = spark.createDataFrame(pts, "ip_from long, latitude double, longitude double")
    gazetteer = spark.createDataFrame(gaz, "gaz_id long, address string, latitude double, longitude double")
    got = {r.ip_from: (r.address, r.distance_km) for r in nearest_address(points, gazetteer, "ip_from").collect()}
    for i, la, lo in pts:
        best = min(((_haversine((la, lo), (g[2], g[3])), g[0], g[1]) for g in gaz), default=None)
        if best[0] <= 50:
            assert got[i][0] == best[2], i
            assert abs(got[i][1] - best[0]) < 1e-6
        else:
            assert got[i] == (None, None)


def test_nearest_address_dense_and_sparse_match_brute_force(spark):
    rng = random.Random(11)
    # Made-up places: a dense town (settled on the fine grid), a sparse area
    # (left to the coarse grid), empty sea, and many points on one spot.
    town = [(52.0 + rng.uniform(-0.1, 0.1), 4.0 + rng.uniform(-0.1, 0.1)) for _ in range(1500)]
    country = [(60.0 + rng.uniform(-0.5, 0.5), 20.0 + rng.uniform(-0.5, 0.5)) for _ in range(30)]
    gaz = [(j, f"addr {j}", la, lo) for j, (la, lo) in enumerate(town + country)]
    gaz.append((len(gaz), "twin", gaz[0][2], gaz[0][3]))
    pts = ([(52.0 + rng.uniform(-0.12, 0.12), 4.0 + rng.uniform(-0.12, 0.12)) for _ in range(60)]
           + [(60.0 + rng.uniform(-0.6, 0.6), 20.0 + rng.uniform(-0.6, 0.6)) for _ in range(40)]
           + [(-30.0, -30.0), (gaz[0][2], gaz[0][3])] + [(52.05, 4.05)] * 5)
    pts = [(i, la, lo) for i, (la, lo) in enumerate(pts)]
    points = spark.createDataFrame(pts, "ip_from long, latitude double, longitude double")
    gazetteer = spark.createDataFrame(gaz, "gaz_id long, address string, latitude double, longitude double")
    got = {r.ip_from: (r.address, r.distance_km) for r in nearest_address(points, gazetteer, "ip_from").collect()}
    assert len(got) == len(pts)
    for i, la, lo in pts:
        best = min((_haversine((la, lo), (g[2], g[3])), g[0], g[1]) for g in gaz)
        if best[0] <= 50:
            assert got[i][0] == best[2], i
            assert abs(got[i][1] - best[0]) < 1e-6
        else:
            assert got[i] == (None, None)


def test_haversine_across_date_line(spark):
    df = spark.createDataFrame([(0.0, 179.95, 0.0, -179.95)], "a double, b double, c double, d double")
    d = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 11.119) < 0.01
