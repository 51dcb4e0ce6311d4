"""Opportunity rows: the latest CRM snapshot shaped for clustering and indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..functions.numeric import nan_to_null

# The CRM predictors of an opportunity, in table order.
OPPORTUNITY_FEATURES = (
    ["qty", "price", "revenue", "opportunity_value", "days_in_curr_ss"]
    + [f"num_days_ss{i}" for i in range(1, 11)]
)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every float column with NaN replaced by NULL; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def latest_snapshot(crm: DataFrame, refresh_col: str = "last_refreshed_date", same_day: bool = False) -> DataFrame:
    """Rows whose refresh time equals the latest refresh time of the whole table, or
    with ``same_day`` falls on its date: the rows of one refresh may differ by seconds.

    The maximum is a scalar subquery, so the equality filter is pushed into the
    Parquet scan once the subquery has run; nothing is collected by hand.
    """
    latest = crm.select(F.max(refresh_col)).scalar()
    return crm.filter(F.col(refresh_col) >= F.to_date(latest) if same_day else F.col(refresh_col) == latest)


def opportunity_rows(crm: DataFrame, features=OPPORTUNITY_FEATURES, same_day: bool = False) -> DataFrame:
    """``id`` (= vs_id), ``stage`` (= current_ss) and the features as doubles,
    NaN as NULL, for the latest snapshot."""
    return feature_rows(latest_snapshot(crm, same_day=same_day), features)


def feature_rows(crm: DataFrame, features=OPPORTUNITY_FEATURES) -> DataFrame:
    """``id``, ``stage`` and the features as doubles, NaN as NULL, of all rows given."""
    return crm.select(
        F.col("vs_id").alias("id"),
        F.col("current_ss").alias("stage"),
        *[nan_to_null(c).alias(c) for c in features],
    )


def to_long(df: DataFrame, id_cols, value_cols, name_col: str = "column_name",
            value_col: str = "value") -> DataFrame:
    """Wide feature columns to one row per (id, column) - a narrow ``stack``
    projection, no shuffle."""
    return df.unpivot(list(id_cols), [F.col(c).cast("double").alias(c) for c in value_cols],
                      name_col, value_col)
