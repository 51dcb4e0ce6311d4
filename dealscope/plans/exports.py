"""Exports and schema maintenance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.identity import extend_dimension
from ..operators.updates import extend_from_catalog as extend
from ..session import run_folder
from ..sources.files import import_results_csv, read_csv, write_csv
from ..sources.store import append_table, read_stored, write_table
from ..sources.tables import read_table
from .web import try_read


def csv_sink(spark: SparkSession, root: str, table: str = "stage_facts", out: str | None = None) -> DataFrame:
    """Write a table as a CSV folder with a header and read it back with the
    table's schema (the rows come back unchanged)."""
    df = read_table(spark, root, table)
    out = out or run_folder(spark, f"{table}_csv")
    write_csv(df, out)
    return read_csv(spark, out, df.schema)


def import_results(spark: SparkSession, sheet: str, as_of, store: str, score_columns=()) -> DataFrame:
    """Append an exported results sheet to the results table at ``store`` and
    return the whole table."""
    append_table(import_results_csv(spark, sheet, as_of, score_columns=score_columns), store)
    return read_stored(spark, store)


def import_exports(spark: SparkSession, exports: Mapping[str, str], as_of, out: str, score_columns: Sequence[str] = (),
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Import exported results sheets (name to path) into the history under ``out``
    and return all of it.

    Each export lands once: its rows are a partition of their own, and names that are
    there already are skipped.  ``class_id`` is the surrogate id of ``cluster_class``;
    classes not seen before are added to the dimension in ``out``/classes.  ``types`` gives
    columns their types; others stay text."""
    history, dimension = try_read(spark, f"{out}/results"), try_read(spark, f"{out}/classes")
    landed = {r.export for r in history.select("export").distinct().collect()} if history is not None else set()
    sheets = None
    for name, path in exports.items():
        if name not in landed:
            sheet = import_results_csv(spark, path, as_of, score_columns).withColumn("export", F.lit(name))
            sheets = sheet if sheets is None else sheets.unionByName(sheet, allowMissingColumns=True)
    if sheets is None:
        return history
    for column, kind in (types or {}).items():
        if column in sheets.columns:
            sheets = sheets.withColumn(column, F.col(column).cast(kind))
    classes = sheets.select("cluster_class").distinct()
    known = dimension if dimension is not None else spark.createDataFrame([], classes.schema.add("class_id", "long"))
    new = extend_dimension(known, classes, "cluster_class", "class_id").join(known.select("class_id"), "class_id", "left_anti")
    append_table(new.select("cluster_class", "class_id"), f"{out}/classes")
    sheets = sheets.join(read_stored(spark, f"{out}/classes"), "cluster_class", "left")
    write_table(sheets, f"{out}/results", partition_by=["export"])
    return spark.read.option("mergeSchema", "true").parquet(f"{out}/results")


def extend_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the CRM table extended with a NULL double column for every
    catalog feature it lacks: name, type and whether it was added."""
    crm = read_table(spark, root, "crm_records")
    names = [r[0] for r in read_table(spark, root, "predictor_catalog").select("feature_name").distinct().collect()]
    extended, added = extend(crm, sorted(n for n in names if n is not None))
    rows = [(f.name, f.dataType.simpleString(), f.name in added) for f in extended.schema.fields]
    return spark.createDataFrame(rows, "column_name string, data_type string, added boolean")
