"""How long has each opportunity sat in its stage, against deals of the same
product and stage?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.indexes import stage_duration_index, stage_index_write_back
from ..operators.updates import keyed_update
from ..session import run_folder
from ..sources.store import read_stored, write_table
from ..sources.tables import read_table


# What the duration index computes, as SQL over the stage_facts table (DuckDB).
STAGE_DURATION_INDEX_SQL = """
WITH inc AS (
  SELECT * FROM stage_facts WHERE exclude_from_stats = 'NO'
), st AS (
  SELECT product_code, stage_name,
         min(stage_duration_in_days) AS mn, max(stage_duration_in_days) AS mx,
         median(stage_duration_in_days) AS md
  FROM inc GROUP BY product_code, stage_name
)
SELECT i.stage_fact_pk, st.mn AS min, st.mx AS max, CAST(st.md AS DOUBLE) AS median,
       CASE WHEN i.stage_duration_in_days IS NULL THEN NULL
            WHEN round_even(st.mx - st.mn, 3) = 0 THEN 1.0
            ELSE round_even(round_even(99 * round_even(i.stage_duration_in_days - st.mn, 3), 3)
                            / round_even(st.mx - st.mn, 3), 4) + 1 END AS s_qfi
FROM inc i JOIN st USING (product_code, stage_name)
"""


def index_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per included stage row: its group's min, max and median duration and
    its 1..100 duration index (NULL for a NULL duration)."""
    indexed = stage_duration_index(read_table(spark, root, "stage_facts"))
    return indexed.select("stage_fact_pk", "min", "max", "median", "s_qfi")


# Which opportunities of a stage reach the next one, as SQL over stage_facts (DuckDB).
STAGE_CONVERSION_SQL = """
WITH f AS (
  SELECT product_code, opportunity_id, stage_start_date AS day,
         TRY_CAST(regexp_extract(stage_name, '^[0-9]+') AS INTEGER) AS stage
  FROM stage_facts WHERE exclude_from_stats = 'NO' AND opportunity_id IS NOT NULL
), entered AS (
  SELECT product_code, stage, CAST(date_trunc('month', day) AS DATE) AS month, opportunity_id, min(day) AS day
  FROM f WHERE stage NOT IN (9, 10) GROUP BY ALL
)
SELECT e.product_code, e.stage, e.month, count(*) AS opportunities, count(*) FILTER (WHERE reached) AS reached,
       count(*) FILTER (WHERE reached) / count(*) AS share
FROM (SELECT *, EXISTS (SELECT 1 FROM f WHERE f.product_code = entered.product_code AND f.stage = entered.stage + 1
                        AND f.opportunity_id = entered.opportunity_id AND f.day >= entered.day) AS reached
      FROM entered) e
GROUP BY e.product_code, e.stage, e.month
"""

OUTCOME_STAGES = (9, 10)  # won and lost


def stage_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of the opportunities that enter a stage in a month and later reach
    the next stage, per product.  Won and lost end the way, so they only count
    as reached."""
    stage = F.regexp_extract("stage_name", "^[0-9]+", 0).try_cast("int")
    facts = (read_table(spark, root, "stage_facts")
             .filter((F.col("exclude_from_stats") == "NO") & F.col("opportunity_id").isNotNull())
             .select("product_code", "opportunity_id", F.col("stage_start_date").alias("day"), stage.alias("stage"))
             .filter(F.col("stage").isNotNull()))
    keys = ["product_code", "stage", "opportunity_id"]
    entered = (facts.filter(~F.col("stage").isin(*OUTCOME_STAGES))
               .groupBy(*keys, F.trunc("day", "month").alias("month")).agg(F.min("day").alias("day")))
    last = facts.groupBy(*keys).agg(F.max("day").alias("last")).withColumn("stage", F.col("stage") - 1)
    reached = F.count_if(F.coalesce(F.col("last") >= F.col("day"), F.lit(False)))
    return (entered.join(last, keys, "left").groupBy("product_code", "stage", "month")
            .agg(F.count("*").alias("opportunities"), reached.alias("reached"))
            .withColumn("share", F.col("reached") / F.col("opportunities")))


def stage_duration_index_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Index stage durations and write the statistics back into the stage table.

    The updated stage table (excluded rows untouched, their statistics NULL) is
    written to ``out``; the returned rows are the included rows as stored,
    read back from the written table.
    """
    stage_facts = read_table(spark, root, "stage_facts")
    stored = stage_index_write_back(stage_duration_index(stage_facts))
    updates = stored.select("stage_fact_pk", "min", "max", "median", "s_qfi")
    updated = keyed_update(stage_facts, updates, "stage_fact_pk", check_unique=False)
    out = out or run_folder(spark, "stage_facts")
    write_table(updated, out)
    written = read_stored(spark, out)
    return (written.filter(F.col("exclude_from_stats") == "NO")
            .select("stage_fact_pk", "product_code", "stage_name",
                    F.col("min").cast("double"), F.col("max").cast("double"),
                    F.col("median").cast("double"), F.col("s_qfi").cast("double")))
