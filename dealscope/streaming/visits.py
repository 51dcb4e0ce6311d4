"""Continuous visit landing with Structured Streaming.

Visit files arriving in a folder are read as a stream.  Each micro-batch is
landed like the batch job (IP check, flatten, IP geography) and added to the
landing table, which is partitioned by visit date and micro-batch.  A resent
copy is dropped within its batch and against the rows that other batches landed
for the same visit dates (an anti-join that only reads those date partitions).
A micro-batch replayed after a failure overwrites its own partitions, so what a
cut-off write left behind is neither lost nor doubled.  Progress lives in the checkpoint folder, so a restart
continues where the last committed batch ended.  No watermark discards late
visits: a visit of any date is landed when it arrives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import web


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _replace(rows: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of a micro-batch in place of an earlier try."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def land_batch(batch: DataFrame, batch_id: int, ranges: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Land one micro-batch, skipping visits that other batches have stored."""
    spark = batch.sparkSession
    seen = _stored(spark, landing_path)
    if seen is not None:
        # One row per visit date of the batch: a calendar-bounded table.
        dates = batch.select("server_date").distinct()
        seen = seen.filter(F.col("batch_id") != batch_id).join(F.broadcast(dates), "server_date", "left_semi").filter("action_pos <= 1")
    landed, quarantine = web.land_visits(batch, ranges, seen)
    _replace(landed, landing_path, batch_id, "server_date")
    known_bad = _stored(spark, quarantine_path)
    if known_bad is not None:
        known_bad = known_bad.filter(F.col("batch_id") != batch_id).select("idvisit").distinct()
        quarantine = quarantine.join(known_bad, "idvisit", "left_anti")
    _replace(quarantine, quarantine_path, batch_id)


def start_visit_landing(spark: SparkSession, source: str, schema: StructType, ranges: DataFrame,
                        landing_path: str, quarantine_path: str, checkpoint: str, fmt: str = "parquet",
                        files_per_batch: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream over visit files in ``source``.

    With ``available_now`` the stream processes every file present and
    stops; otherwise it keeps running and picks up new files.
    ``files_per_batch`` caps the files of one micro-batch (None: no cap).
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)
    writer = (stream.writeStream.foreachBatch(
        lambda batch, batch_id: land_batch(batch, batch_id, ranges, landing_path, quarantine_path))
        .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.parquet(landing_path).select(*web.LANDING_COLUMNS)
