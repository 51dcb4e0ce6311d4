"""Filter web pages by the reputation of their hosts.

Pages with a known outcome teach how far a host can be trusted: those that an
explicit rule decides, and those whose host name or text shows what they are.  A host with few
such pages borrows from its registered domain, which borrows from its suffix
(.com, .net), which borrows from all pages: each level's beta posterior is the
prior of the level below it.  How much is borrowed is estimated from how much
the rates of a level differ (empirical Bayes).  A page is blocked when even the
upper bound of its host's good rate is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .storage import stored


@dataclass(frozen=True)
class UrlRule:
    """An explicit decision for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.endswith("host", F.lit("." + self.host))
        return host & F.startswith("path", F.lit(self.path))


PAGE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in", "com.cn", "co.za")

# Words in a host name that give a bad page away: one of the first, or two of the second.
BAD_HOST_WORDS = ("ads", "bets", "casino", "casinos", "escort", "escorts", "gambling", "porn", "porno", "spam", "viagra", "xxx")
DOUBTFUL_HOST_WORDS = ("adult", "adults", "bet", "cams", "cheap", "dating", "free", "hot", "loans", "pills", "poker", "sex", "win", "x")

# What a page doesn't show.  An element or comment that is never closed runs to the end.
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>|&#?\w+;"


# A level's prior counts as this many outcomes at most.  Bad hosts are the few that differ
# from the rest, so the likeness of the rest must not outweigh what is known of them.
MOST_BORROWED = 10


def url_parts(pages: DataFrame) -> DataFrame:
    """pages with host (A-Z in lower case) and path of their url; both are empty
    where the url is NULL or has no '://'."""
    after = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    return (pages.withColumn("host", F.translate(host, upper, upper.lower()))
            .withColumn("path", F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)))


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """pages (with host and path) with the longest fitting rule and its verdict.
    The rules are a short explicit list and become one expression."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = r.fits()
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("rule_verdict", verdict)


def page_outcomes(pages: DataFrame) -> DataFrame:
    """pages (with host and html) with outcome: 0 for a bad page, 1 for a good one and
    NULL where too little is known.

    A page is bad if the words of its host name say so, or if its text is mostly
    symbols, exclamations, capitals or words said twice.  Any other page with fifty
    words or more is good."""
    labels = F.split("host", r"[^a-z]+")
    among = lambda words: F.size(F.array_intersect(labels, F.array(*map(F.lit, words))))
    named = (among(BAD_HOST_WORDS) > 0) | (among(DOUBTFUL_HOST_WORDS) > 1)

    shown = pages.withColumn("_text", F.regexp_replace("html", HIDDEN, " "))
    n_words = F.regexp_count("_text", F.lit(r"\S+"))
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern))
    junk = ((count(r"[#*$%&|<>]") > 0.3 * n_words) | (count("!") > 0.2 * n_words)
            | (count(r"\p{Lu}") > 0.3 * count(r"\p{L}")) | (count(r"(?<!\S)(\S+)(?=\s+\1(?!\S))") > 0.1 * n_words))
    return shown.withColumn("outcome", F.when(named | junk, 0).when(n_words >= 50, 1)).drop("_text")


def _posterior(level: DataFrame, keys: list[str], prior: str) -> DataFrame:
    """Posterior mean and weight per key from its good and total outcomes and the
    prior mean in column `prior`.

    The prior's weight comes from the spread of the rates by moments: for a beta
    prior of mean m and weight w, rates of n outcomes vary by
    m(1 - m)(1/n + (n - 1)/(n (w + 1))).
    """
    # Spread over binomial noise, averaged over keys with more than one outcome.
    pair = F.col("total") > 1
    noise = F.col(prior) * (1 - F.col(prior))
    spread = level.agg(
        F.sum(F.when(pair, F.pow(F.col("good") / F.col("total") - F.col(prior), 2) - noise / F.col("total"))).alias("over"),
        F.sum(F.when(pair, noise * (F.col("total") - 1) / F.col("total"))).alias("room"))
    share = F.greatest(F.lit(1 / (1 + MOST_BORROWED)), F.least(F.lit(0.5), F.coalesce(F.expr("try_divide(over, room)"), F.lit(0.5))))
    weight = F.broadcast(spread.select((1 / share - 1).alias("_weight")))  # one row
    return level.join(weight).select(
        *keys, ((F.col("good") + F.col("_weight") * F.col(prior)) / (F.col("total") + F.col("_weight"))).alias("mean"),
        (F.col("total") + F.col("_weight")).alias("weight"))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """Good rate of each host with its bounds, from outcomes (host, good).

    good is 1, 0 or NULL for pages without a known outcome; hosts without any
    known page get what their domain or suffix suggests.  Without any known page
    at all, every rate is 1/2 with wide bounds.
    """
    # Every level starts from these counts, so they are stored: outcomes may be costly.
    hosts = stored(outcomes.groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("total")), "host-outcomes")
    labels = F.split("host", r"\.")
    two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    n = F.when(two.isin(*TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), 1_000), ".")
    hosts = hosts.withColumn("suffix", tail(n)).withColumn("domain", tail(n + 1))
    sums = (F.sum("good").alias("good"), F.sum("total").alias("total"))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    overall = suffixes.agg(((F.coalesce(F.sum("good"), F.lit(0)) + 1) / (F.coalesce(F.sum("total"), F.lit(0)) + 2)).alias("all"))

    by_suffix = _posterior(suffixes.join(F.broadcast(overall)), ["suffix"], "all")  # one row
    by_domain = _posterior(domains.join(by_suffix.withColumnRenamed("mean", "above"), "suffix"), ["domain"], "above")
    by_host = _posterior(hosts.join(by_domain.withColumnRenamed("mean", "above"), "domain"), ["host"], "above")
    margin = z * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("weight") + 1))
    return by_host.select("host", "mean", F.greatest(F.lit(0.0), F.col("mean") - margin).alias("low"),
                          F.least(F.lit(1.0), F.col("mean") + margin).alias("high"))


def filter_pages(pages: DataFrame, rules: Sequence[UrlRule], least_good: float = 0.5) -> DataFrame:
    """pages (with url and, if known, html) with host, path, rule, verdict and the
    host's good_rate; columns that have these names already are replaced.

    An explicit rule that fits a page is its outcome for the host; the outcome of
    other pages is read from the page.  Pages without a rule are blocked when the
    upper bound of their host's good rate is below least_good.
    """
    pages = pages.drop("host", "path", "rule", "rule_verdict", "verdict", "good_rate", "high")
    matched = match_rules(url_parts(pages), rules)
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    known = page_outcomes(matched.select("host", "rule_verdict", html.alias("html")))
    good = F.when(F.col("rule_verdict") == "block", 0).when(F.col("rule_verdict") == "allow", 1).otherwise(F.col("outcome"))
    hosts = host_reputation(known.select("host", good.alias("good")))
    verdict = F.coalesce("rule_verdict", F.when(F.col("high") < least_good, "block").otherwise("allow"))
    return (matched.join(hosts.select("host", F.col("mean").alias("good_rate"), "high"), "host")
            .withColumn("verdict", verdict).drop("rule_verdict", "high"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by explicit rules, else by its host's reputation."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return filter_pages(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "good_rate")
