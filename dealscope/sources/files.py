"""File sources and sinks: exported CSV files, landed visit JSON files,
results spreadsheets exported as CSV, and relational databases over JDBC."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from ..errors import SourceError

LATIN_1 = "ISO-8859-1"
# CSV options that make writing and reading back exact: NULL is an empty
# field, an empty string is a quoted empty field (Spark's default), quotes
# are doubled, values may span lines.
# Spark's CSV writer trims leading and trailing blanks unless told not to.
CSV_WRITE = {"escape": '"', "nullValue": "", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}
# The reader maps both an empty field and a quoted empty field to its null
# value, so quoted empty fields are read as a marker and turned back into "".
_EMPTY_MARK = "\u0000empty\u0000"
CSV_ROUND_TRIP = {"escape": '"', "nullValue": "", "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("text").load(path).limit(0).collect()
        return True
    except Exception:
        return False


def _csv_options(multi_line: bool) -> dict[str, str]:
    """Options to read CSV.  Values that span lines keep a file in one task; without
    them, large files are split among tasks."""
    return {**CSV_ROUND_TRIP, "multiLine": str(multi_line).lower()}


def read_banner_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = LATIN_1,
                    multi_line: bool = True) -> DataFrame:
    """Read CSV exports that start with a banner line, then a header line.

    Each file's first line (the banner) is skipped by the reader; its header
    line is recognised as the row whose every field equals its column name
    and removed.  Fields are read as text and converted to ``schema``, so a
    bad value becomes NULL instead of failing the file.  A missing path is a
    source error.
    """
    if not _exists(spark, path):
        raise SourceError(f"CSV source {path!r} does not exist")
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (spark.read.schema(as_text).option("header", "true").option("enforceSchema", "true")
           .option("encoding", encoding).options(**_csv_options(multi_line)).csv(path))
    is_header = None
    for f in schema.fields:
        c = F.col(f.name) == F.lit(f.name)
        is_header = c if is_header is None else is_header & c
    rows = _restore_empty(raw.filter(~F.coalesce(is_header, F.lit(False))))
    return rows.select(*[_convert(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def _convert(col, dtype):
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, DateType):
        return F.try_to_date(col, "yyyy-MM-dd")
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return col.try_cast(dtype)
    return col.try_cast(dtype)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = "UTF-8",
              partition_by: Sequence[str] = ()) -> str:
    """Write a CSV folder with a header line; ``read_csv`` with the same schema
    gives back the same rows, NULLs, commas, quotes and non-ASCII text included."""
    (df.write.mode(mode).partitionBy(*partition_by).option("header", "true").option("encoding", encoding)
     .options(**CSV_WRITE).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             multi_line: bool = True) -> DataFrame:
    return _restore_empty(spark.read.schema(schema).option("header", "true").option("encoding", encoding)
                          .options(**_csv_options(multi_line)).csv(path))


_CORRUPT = "_corrupt_record"


def read_visit_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed visit files - each a JSON array of visit objects, possibly
    over many lines - under a fixed schema.  Files that do not parse are
    named in the raised error."""
    with_corrupt = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    raw = (spark.read.schema(with_corrupt).option("multiLine", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", _CORRUPT)
           .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
           .withColumn("__file", F.input_file_name()))
    # Spark parses no file for the corrupt column alone, so another one is counted too.
    bad = (raw.groupBy("__file").agg(F.count(_CORRUPT).alias("broken"), F.count(schema.fields[0].name).alias("read"))
           .filter("broken > 0").collect())
    if bad:
        raise SourceError(f"visit files that do not parse: {sorted(r['__file'] for r in bad)}")
    return raw.select(*[f.name for f in schema.fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 8,
                    properties: dict | None = None) -> DataFrame:
    """Read a table (or named columns of it) from a relational database.
    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


# Results-spreadsheet headers with names of their own.
IMPORT_RENAMES = {"EarliestYear": "earliest_year", "LatestYear": "latest_year",
                  "% of time product sold": "percent_of_time_product_sold"}


def results_column(header: str) -> str | None:
    """Column name of a results-spreadsheet header; None for one that isn't
    imported: the unnamed row number and the class name, which the class implies."""
    name = IMPORT_RENAMES.get(header.strip(), re.sub("[- ]", "_", header.strip().lower()))
    unnamed = not name or name == _EMPTY_MARK or re.match(r"_c\d+$|unnamed", name)
    return None if unnamed or name == "cluster_class_name" else name


def import_results_csv(spark: SparkSession, path: str, as_of, score_columns: Sequence[str] = (),
                       encoding: str = LATIN_1, multi_line: bool = True) -> DataFrame:
    """Read an exported results spreadsheet (CSV, Latin-1): name the columns, drop
    the unnamed and the class-name one, turn blank scores into 0 (a number, never
    a digit sum), and parse m/d/yy run dates (years 69..99 as 19xx, blank as ``as_of``)."""
    raw = _restore_empty(spark.read.option("header", "true").option("encoding", encoding)
                         .options(**_csv_options(multi_line)).csv(path))
    names = [results_column(c) for c in raw.columns]
    df = raw.toDF(*[name or f"__{i}" for i, name in enumerate(names)]).select(*filter(None, names))
    for c in score_columns:
        if c in df.columns:
            df = df.withColumn(c, F.coalesce(F.trim(F.col(c)).try_cast("double"), F.lit(0.0)))
    if "pred_run_date" in df.columns:
        raw_date = F.trim(F.col("pred_run_date"))
        parts = F.split(raw_date, "/")
        yy = F.get(parts, 2).try_cast("int")
        year = F.when(yy >= 100, yy).when(yy >= 69, yy + 1900).otherwise(yy + 2000)
        date = F.try_to_date(F.concat_ws("-", year.cast("string"), F.get(parts, 0), F.get(parts, 1)),
                             "y-M-d")
        df = df.withColumn("pred_run_date", F.when((raw_date == "") | raw_date.isNull(), F.lit(as_of).cast("date"))
                           .otherwise(date))
    return df
