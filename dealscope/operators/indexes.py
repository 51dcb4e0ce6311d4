"""1..100 indexes: stage durations among peers, and distances to class centroids.

Both are "window" scores in meaning (min and max over a group).  They are built
as a partial aggregate per group plus a join back, so the large side is never
shuffled by a possibly skewed group key; adaptive execution broadcasts the
per-group statistics when they are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import bounded_index, paired_distance
from .quantiles import exact_quantiles

# Catalog data-source categories and the short names used in score columns.
CATEGORY_SHORT_NAMES = {
    "WEB": "web",
    "HELPDESK": "hd",
    "CRM": "crm",
    "SOCIAL_MEDIA": "sm",
    "SALES_HISTORY": "sh",
}

# Columns of the feature table that scoring fills, with their types.
SCORE_COLUMNS = {
    "cluster_class": "int", "distance_to_centroid": "double", "qfi_overall": "double",
    **{f"qfi_{s}_{kind}": "double" for s in CATEGORY_SHORT_NAMES.values() for kind in ("intra", "inter")},
}


def stage_duration_index(stage_facts: DataFrame, include_value: str = "NO",
                         approximate_median: bool = False) -> DataFrame:
    """Index each included stage row's duration among rows of the same product
    and stage.

    Included rows have ``exclude_from_stats`` exactly ``include_value``.  Per
    (product_code, stage_name): min, max and median of non-NULL durations; the
    index of a duration is 1 when the rounded range is 0 and NULL for a NULL
    duration.  The exact median comes from a sort spread over many tasks;
    ``approximate_median`` swaps in ``percentile_approx``.
    """
    keys = ["product_code", "stage_name"]
    included = stage_facts.filter(F.col("exclude_from_stats") == include_value)
    duration = F.col("stage_duration_in_days")
    if approximate_median:
        stats = included.groupBy(*keys).agg(
            F.min(duration).alias("min"), F.max(duration).alias("max"),
            F.percentile_approx(duration, 0.5, 100000).cast("double").alias("median"))
    else:
        bounds = included.groupBy(*keys).agg(F.min(duration).alias("min"), F.max(duration).alias("max"))
        medians = exact_quantiles(included, "stage_duration_in_days", [0.5], keys, ["median"]).drop("n")
        stats = bounds.join(medians, keys, "left")
    joined = included.join(stats, keys, "left")
    return joined.select(
        "stage_fact_pk", "product_code", "stage_name",
        "min", "max", "median",
        bounded_index(duration, F.col("min"), F.col("max"), zero_range_value=1.0).alias("s_qfi"),
    )


def stage_index_write_back(indexed: DataFrame) -> DataFrame:
    """Values as stored: NULL statistics and indexes become 0, then an index of
    0 becomes 1."""
    s_qfi = F.coalesce(F.col("s_qfi"), F.lit(0.0))
    return indexed.select(
        "stage_fact_pk", "product_code", "stage_name",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("min", "max", "median")],
        F.when(s_qfi == 0, F.lit(1.0)).otherwise(s_qfi).alias("s_qfi"),
    )


def class_centroids(rows: DataFrame, features: Sequence[str], class_col: str = "cluster_class") -> DataFrame:
    """Mean of each feature per class, NULLs skipped.  One row per class."""
    return (rows.filter(F.col(class_col).isNotNull())
            .groupBy(class_col)
            .agg(*[F.avg(c).alias(c) for c in features]))


def feature_categories(catalog: DataFrame, features: Sequence[str]) -> dict[str, list[str]]:
    """Category short name -> features whose exact catalog name has that
    category.  The catalog is a small fixed lookup table, read once to
    generate column expressions."""
    wanted = set(features)
    rows = (catalog.filter(F.col("feature_name").isin(list(wanted)))
            .select("feature_name", "data_source_cat").distinct().collect())
    out: dict[str, list[str]] = {short: [] for short in CATEGORY_SHORT_NAMES.values()}
    for r in rows:
        short = CATEGORY_SHORT_NAMES.get(r["data_source_cat"])
        if short is not None and r["feature_name"] not in out[short]:
            out[short].append(r["feature_name"])
    return {k: [f for f in features if f in v] for k, v in out.items()}


def centroid_distances(rows: DataFrame, features: Sequence[str], categories: Mapping[str, Sequence[str]],
                       centroids: DataFrame | None = None, class_col: str = "cluster_class") -> DataFrame:
    """Each row's Euclidean distance to its class centroid, over all features
    (``distance_overall``) and over each category (``distance_<cat>``).

    Features are paired by name; a pair with a NULL side is skipped; 0 if no
    pair remains.  ``centroids`` defaults to the class means.  The centroid
    table has one row per class, so it is broadcast.
    """
    if centroids is None:
        centroids = class_centroids(rows, features, class_col)
    cent = centroids.select(F.col(class_col), *[F.col(c).alias(f"__c_{c}") for c in features])
    joined = rows.filter(F.col(class_col).isNotNull()).join(F.broadcast(cent), class_col)

    def dist(cols):
        return paired_distance([(F.col(c), F.col(f"__c_{c}")) for c in cols])

    return joined.select(
        "id", F.col(class_col).cast("int").alias(class_col),
        dist(features).alias("distance_overall"),
        *[dist(categories.get(short, [])).alias(f"distance_{short}")
          for short in CATEGORY_SHORT_NAMES.values()],
    )


def scale_within_class(distances: DataFrame, columns: Mapping[str, str], class_col: str = "cluster_class",
                       low: int = 1, high: int = 100) -> DataFrame:
    """Add index columns: for each ``{output: distance column}``, the distance
    scaled to low..high by its min and max within the class (0 when the
    rounded range is 0).  Per-class bounds are one aggregate over a handful of
    classes, joined back by broadcast."""
    aggs = []
    for out, src in columns.items():
        aggs += [F.min(src).alias(f"__lo_{out}"), F.max(src).alias(f"__hi_{out}")]
    bounds = distances.groupBy(class_col).agg(*aggs)
    joined = distances.join(F.broadcast(bounds), class_col)
    return joined.select(
        *distances.columns,
        *[bounded_index(F.col(src), F.col(f"__lo_{out}"), F.col(f"__hi_{out}"), low, high,
                        zero_range_value=0.0).alias(out)
          for out, src in columns.items()],
    )


def quality_index(rows: DataFrame, features: Sequence[str], categories: Mapping[str, Sequence[str]] | None = None,
                  centroids: DataFrame | None = None, class_col: str = "cluster_class") -> DataFrame:
    """Quality index of classified rows: ``distance_to_centroid``, ``qfi_overall``
    and ``qfi_<cat>_intra`` / ``qfi_<cat>_inter`` for each category present.

    1 is nearest to the class centroid, about 100 farthest.  The inter scores
    equal the intra scores: both are scaled within the row's own class.
    """
    categories = categories or {}
    dist = centroid_distances(rows, features, categories, centroids, class_col)
    dist = dist.withColumn("distance_to_centroid", F.col("distance_overall"))
    targets = {"qfi_overall": "distance_overall"}
    for short in CATEGORY_SHORT_NAMES.values():
        targets[f"qfi_{short}_intra"] = f"distance_{short}"
    scored = scale_within_class(dist, targets, class_col)
    return scored.select(
        "id", class_col, "distance_to_centroid", "qfi_overall",
        *[F.col(f"qfi_{s}_intra") for s in CATEGORY_SHORT_NAMES.values()],
        *[F.col(f"qfi_{s}_intra").alias(f"qfi_{s}_inter") for s in CATEGORY_SHORT_NAMES.values()],
        *[F.col(f"distance_{s}") for s in CATEGORY_SHORT_NAMES.values()],
    )
