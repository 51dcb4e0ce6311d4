"""The link table: which CRM account the organisation behind a web visitor is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ip import ipv4_is_valid, ipv4_number
from ..operators.geo import geocode
from ..operators.identity import dense_numbering
from ..operators.linkage import Linking, domain_stem, link_organisations, organisation_stem
from ..operators.web import ip_geo_lookup
from ..session import run_folder
from ..sources.store import read_stored, write_table
from ..sources.tables import read_table

ORGANISATION = ("domain", "isp", "latitude", "longitude")
LINK_COLUMNS = ("link_id", "matching_key", "matched_status", "similarity", "distance_km", "web_isp", "web_domain",
                "crm_account_id", "crm_account_name", "crm_domain", "crm_address", "web_visitors", "web_visit_date")


def record_link_job(spark: SparkSession, root: str, like: Linking = Linking(), out: str | None = None) -> DataFrame:
    """Link every organisation that visited the website to a CRM account.

    An organisation is what the IP range table says about a visitor: domain, provider
    and place.  Under ``out``: ``links``, one row for each, and ``visitors``, which gives
    every visitor the ``matching_key`` of its organisations.  The key follows from the organisation, so it is
    the same in every run."""
    out = out or run_folder(spark, "record_links")
    visits = read_table(spark, root, "web_visits").filter(ipv4_is_valid(F.col("visit_ip")))
    # Visits of one address are summed first: only addresses are looked up.
    seen = visits.groupBy(F.lower("visitor_id").alias("visitor_id"), ipv4_number(F.col("visit_ip")).alias("ip_number")).agg(
        F.max("server_timestamp").alias("last_visit"))
    located = ip_geo_lookup(seen, read_table(spark, root, "ip_ranges")).filter(F.coalesce("domain", "isp").isNotNull())
    key = F.concat(F.lit("MK"), F.lpad(F.hex(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in ORGANISATION])), 16, "0"))
    write_table(located.groupBy("visitor_id", key.alias("matching_key"), *ORGANISATION).agg(F.max("last_visit").alias("last_visit")), f"{out}/visitors")
    visitors = read_stored(spark, f"{out}/visitors")
    web = visitors.groupBy(F.col("matching_key").alias("id"), *ORGANISATION).agg(
        F.count(F.lit(1)).alias("web_visitors"), F.max("last_visit").alias("web_visit_date"))

    latest = F.max_by(F.struct("customer_name", "domain", "customer_billing_address"), F.struct("last_refreshed_date", "vs_id"))
    crm = read_table(spark, root, "crm_records").groupBy(F.col("customer_id").alias("id")).agg(latest.alias("last")).select("id", "last.*")
    crm = geocode(crm, read_table(spark, root, "gazetteer"), "customer_billing_address")

    found = link_organisations(web.withColumn("names", F.array(domain_stem(F.col("domain")), organisation_stem(F.col("isp")))),
                               crm.withColumn("names", F.array(domain_stem(F.col("domain")), organisation_stem(F.col("customer_name")))), like)
    accounts = crm.select(F.col("id").alias("account"), F.trim("customer_name").alias("crm_account_name"), F.col("domain").alias("crm_domain"),
                          F.col("customer_billing_address").alias("crm_address"))
    links = (web.join(found, "id").join(accounts, "account", "left").withColumnsRenamed(
        {"id": "matching_key", "account": "crm_account_id", "isp": "web_isp", "domain": "web_domain"}))
    write_table(dense_numbering(links, 1, "link_id").select(*LINK_COLUMNS), f"{out}/links")
    return read_stored(spark, f"{out}/links")
