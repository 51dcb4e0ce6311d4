"""Linking web visitors' organisations to CRM accounts.

Names are compared by their 3-letter pieces, weighted by how rare a piece is among
the accounts.  Only names that share one of their rarer pieces, and organisations
with the same domain, are compared at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .geo import haversine_km

# Legal forms and words for lines of business, which say nothing about who a firm is.
COMMON_WORDS = ("ag", "broadband", "cable", "co", "company", "corp", "fiber", "gmbh", "group", "holdings", "hosting", "inc",
                "industrial", "isp", "limited", "llc", "ltd", "net", "networks", "sa", "telecom")


@dataclass(frozen=True)
class Linking:
    """How alike names must be, and how near places.  A pair is a Match if its domains are
    equal or its names nearly so (``same``), and a Likely Match if the names are only
    ``similar`` but the places lie within ``near_km``."""

    same: float = 0.9
    similar: float = 0.5
    near_km: float = 100.0


def organisation_stem(name: Column) -> Column:
    """A name in lower case without blanks, legal form and line of business."""
    words = F.split(F.regexp_replace(F.regexp_replace(F.lower(name), r"\.", ""), r"[^\p{L}\p{N}]+", " "), " ")
    return F.array_join(F.filter(words, lambda w: (w != "") & ~w.isin(*COMMON_WORDS)), "")


def domain_stem(domain: Column) -> Column:
    """The name in a domain: what stands before its suffix, without www."""
    host = F.regexp_replace(F.lower(F.trim(domain)), r"^www\.", "")
    return organisation_stem(F.regexp_replace(host, r"\.[^.]*$", ""))


def _pieces(names: DataFrame) -> DataFrame:
    """name and each distinct 3-letter piece of it, with its ends marked."""
    padded = F.concat(F.lit("^"), F.col("name"), F.lit("$"))
    cut = F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3)))
    return names.filter("name <> ''").select("name").distinct().select("name", F.explode(F.array_distinct(cut)).alias("piece"))


def similar_names(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs (name, other) of names from two tables (name) with a similarity of at least
    ``least``: the weight of the pieces they share against that of all their pieces.

    Pieces of a name are ordered by weight.  A pair that is similar enough shares one of
    the first pieces of both, before the rest weighs too little, so joining on
    those finds every pair and leaves common pieces out.
    """
    pieces = [_pieces(names) for names in (left, right)]
    known = pieces[1].groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    total = right.select("name").distinct().select(F.count(F.lit(1))).scalar()
    weight = F.log((total + 2) / (F.coalesce("n", F.lit(0)) + 1))
    weighed = [rows.join(known, "piece", "left").select("name", "piece", weight.alias("weight")) for rows in pieces]
    of_name = Window.partitionBy("name")
    rest = of_name.orderBy(F.desc("weight"), "piece").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    (x, first_x), (y, first_y) = ((rows, rows.withColumn("sum", F.sum("weight").over(of_name)).withColumn("rest", F.sum("weight").over(rest))
                                   .filter(F.col("rest") >= F.col("sum") * (least / (2 - least) - 1e-9))) for rows in weighed)
    other = F.col("name").alias("other")
    pairs = (first_x.select("name", "piece", F.col("sum").alias("a"))
             .join(first_y.select(other, "piece", F.col("sum").alias("b")), "piece").select("name", "other", "a", "b").distinct())
    shared = pairs.join(x, "name").join(y.select(other, "piece"), ["other", "piece"])
    return (shared.groupBy("name", "other", "a", "b").agg(F.sum("weight").alias("shared"))
            .select("name", "other", (2 * F.col("shared") / (F.col("a") + F.col("b"))).alias("similarity"))
            .filter(F.col("similarity") >= least))


def link_organisations(visitors: DataFrame, accounts: DataFrame, like: Linking = Linking()) -> DataFrame:
    """The best account of every visitor organisation and how sure the link is.

    Both tables have ``id``, ``names`` (array of stems), ``domain``, ``latitude`` and ``longitude``.
    Returns ``id``, ``account``, ``similarity`` (0 to 1), ``distance_km`` and ``matched_status``:
    Match, Likely Match or Unmatch.  An Unmatch carries its most similar account, if any."""
    web, crm = (rows.select("id", F.explode(F.array_distinct(F.array_compact("names"))).alias("name")) for rows in (visitors, accounts))
    alike = similar_names(web, crm, like.similar)
    account = F.col("id").alias("account")
    by_name = web.join(alike, "name").join(crm.select(account, F.col("name").alias("other")), "other").select("id", "account", "similarity")
    keyed = [rows.select("id", F.lower(F.trim("domain")).alias("domain"), "latitude", "longitude") for rows in (visitors, accounts)]
    by_domain = (keyed[0].join(keyed[1].select(account, "domain"), "domain").select("id", "account", F.lit(1.0).alias("similarity")))
    pairs = by_name.union(by_domain).groupBy("id", "account").agg(F.max("similarity").alias("similarity"))
    placed = pairs.join(keyed[0], "id").join(keyed[1].select(account, F.col("latitude").alias("__lat"), F.col("longitude").alias("__lon")), "account")
    distance = haversine_km(F.col("latitude"), F.col("longitude"), F.col("__lat"), F.col("__lon"))
    near = F.coalesce(distance <= like.near_km, F.lit(False))
    certainty = F.when(F.col("similarity") >= like.same, 2).when(near, 1).otherwise(0)
    best = F.struct(certainty.alias("certainty"), "similarity", F.coalesce(-distance, F.lit(float("-inf"))).alias("nearness"),
                    "account", distance.alias("distance_km"))
    chosen = placed.groupBy("id").agg(F.max(best).alias("best"))
    status = F.when(F.col("best.certainty") == 2, "Match").when(F.col("best.certainty") == 1, "Likely Match").otherwise("Unmatch")
    return visitors.select("id").join(chosen, "id", "left").select(
        "id", "best.account", "best.similarity", "best.distance_km", status.alias("matched_status"))
