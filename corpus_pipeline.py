"""From raw documents to a training mix.

Each stage is a function of (spark, docs, folder), where docs has the columns of the
documents table and folder holds the benchmark and the labels.  Its result is written
as Parquet and read again as the docs of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import contamination, mixing, near_duplicates, repeats, toxicity
from dealscope.llm.storage import stored
from dealscope.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with _key, an id that every row has: doc_id, or a hash of the text where
    that is NULL.  Rows that share it count as copies of one document."""
    return docs.withColumn("_key", F.coalesce("doc_id", -F.abs(F.xxhash64("text") / 2).cast("long") - 1))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, by a model trained on the labelled ones."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id.
    Texts without words are in no group and stay."""
    keyed = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["_key"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred before; those of which nothing but
    blanks is left go.  A character that is cut in two goes as a whole."""
    keyed = _keyed(docs).withColumnRenamed("doc_id", "_id").withColumnRenamed("_key", "doc_id")
    cut = repeats.without_repeats(keyed, as_text=True)
    changed = F.col("n_removed") > 0
    left = cut.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text"))).where(~changed | F.rlike("text", F.lit(r"\S")))
    left = left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return left.drop("doc_id").withColumnRenamed("_id", "doc_id").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    keyed = _keyed(docs)
    found = contamination.contamination(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    tainted = found.where("contaminated").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(tainted, "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents with their tokens and the epoch they are read in."""
    return mixing.mix(docs, ["lang", "source"], mixing.LANGUAGE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, on the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
