"""Links between visiting organisations and CRM accounts, on made-up firms."""

import math

import pytest
from pyspark.sql import functions as F

from dealscope.operators.linkage import Linking, domain_stem, link_organisations, organisation_stem, similar_names
from dealscope.plans.links import record_link_job


def test_stems_leave_out_what_does_not_name_a_firm(spark):
    df = spark.createDataFrame([("Tarvenlo S.A.", "www.Tarvenlo.example"), ("Nord-Vik Industrial Holdings", "nord-vik-net.test"),
                                ("GmbH", None), (None, "")], "name string, domain string")
    got = df.select(organisation_stem(F.col("name")), domain_stem(F.col("domain"))).collect()
    assert [tuple(r) for r in got] == [("tarvenlo", "tarvenlo"), ("nordvik", "nordvik"), ("", None), (None, "")]


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_similar_names_are_those_of_all_pairs(spark, sf001, least):
    def names(table, column):
        stem = organisation_stem(F.col(column)).alias("name")
        return spark.read.parquet(f"{sf001}/{table}.parquet").select(stem).filter("name IS NOT NULL")

    web, crm = names("ip_ranges", "isp"), names("crm_records", "customer_name")

    def cut(df):
        stems = {r.name for r in df.collect()} - {""}
        return {n: {f"^{n}$"[i:i + 3] for i in range(len(n))} for n in stems}

    left, right = cut(web), cut(crm)
    total = len({r.name for r in crm.collect()})

    def weight(pieces):
        return sum(math.log((total + 2) / (sum(p in s for s in right.values()) + 1)) for p in pieces)

    sums = {n: weight(p) for n, p in (left | right).items()}
    want = {(a, b): 2 * weight(p & q) / (sums[a] + sums[b]) for a, p in left.items() for b, q in right.items() if p & q}
    got = {(r.name, r.other): r.similarity for r in similar_names(web, crm, least).collect()}
    assert got == pytest.approx({k: v for k, v in want.items() if v >= least})


def test_certainty_of_links(spark):
    kind = "id string, names array<string>, domain string, latitude double, longitude double"
    accounts = spark.createDataFrame([
        ("A", ["tarvenlo"], "tarvenlo.example", 10.0, 10.0), ("B", ["nordvik", None], None, 50.0, 5.0),
        ("C", ["sorekanami"], "x.test", None, None), *((f"f{i}", [f"filler{i}"], None, 0.0, 0.0) for i in range(30))], kind)
    web = spark.createDataFrame([
        ("domain", ["other"], "Tarvenlo.example ", -60.0, 0.0), ("name", ["", "nordvik"], "unknown.test", None, None),
        ("near", ["nordvika"], None, 50.1, 5.1), ("far", ["nordvika"], None, -50.0, 5.0), ("none", ["zzzz"], None, 0.0, 0.0),
        ("empty", [None], None, None, None)], kind)
    got = {r.id: (r.account, r.matched_status) for r in link_organisations(web, accounts, Linking(same=0.95)).collect()}
    assert got == {"domain": ("A", "Match"), "name": ("B", "Match"), "near": ("B", "Likely Match"), "far": ("B", "Unmatch"),
                   "none": (None, "Unmatch"), "empty": (None, "Unmatch")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_table(spark, folder, sf001, odd_dir, tmp_path):
    root = sf001 if folder == "sf0.01" else odd_dir
    links = record_link_job(spark, root, out=str(tmp_path)).collect()
    assert len({r.matching_key for r in links}) == len(links) > 0
    assert sorted(r.link_id for r in links) == list(range(1, len(links) + 1))
    accounts = {r.domain.lower() for r in spark.read.parquet(f"{root}/crm_records.parquet").select("domain").distinct().collect() if r.domain}
    assert all(r.matched_status == "Match" for r in links if r.web_domain and r.web_domain in accounts and r.web_domain == (r.crm_domain or "").lower())
    assert {r.matching_key for r in spark.read.parquet(str(tmp_path / "visitors")).collect()} == {r.matching_key for r in links}
    again = record_link_job(spark, root, out=str(tmp_path / "again")).collect()
    assert {(r.matching_key, r.crm_account_id, r.matched_status) for r in again} == {(r.matching_key, r.crm_account_id, r.matched_status) for r in links}
