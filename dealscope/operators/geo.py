"""Geocoding against a gazetteer table: addresses to points, points to the
nearest address."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Grid used by the nearest-address join: cells of this many degrees of latitude
# (55.6 km, wider than the default search radius).
CELL_DEGREES = 0.5
# Finer grid searched first (5.6 km of latitude): settles points among dense
# addresses without pairing them with whole coarse cells.
FINE_CELL_DEGREES = 0.05


def normalize_address(col: Column) -> Column:
    """Trimmed, lower-cased, white-space runs as one space."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def gazetteer_index(gazetteer: DataFrame) -> DataFrame:
    """One point per normalized address: that of the lowest gaz_id."""
    return (gazetteer.select(normalize_address(F.col("address")).alias("__addr"), "gaz_id", "latitude", "longitude")
            .groupBy("__addr")
            .agg(F.min_by(F.struct("latitude", "longitude"), F.col("gaz_id")).alias("__p"))
            .select("__addr", F.col("__p.latitude").alias("latitude"), F.col("__p.longitude").alias("longitude")))


def geocode(df: DataFrame, gazetteer: DataFrame, address_col: str, lat_col: str = "latitude",
            lon_col: str = "longitude") -> DataFrame:
    """Add coordinates for ``address_col`` (NULL when unknown).  Distinct
    addresses are matched first, so an address shared by many rows is looked
    up once; the result joins back on the raw address."""
    addresses = (df.select(F.col(address_col).alias("__raw")).filter(F.col("__raw").isNotNull()).distinct()
                 .withColumn("__addr", normalize_address(F.col("__raw"))))
    located = addresses.join(gazetteer_index(gazetteer), "__addr", "left").select(
        "__raw", F.col("latitude").alias(f"__lat"), F.col("longitude").alias("__lon"))
    joined = df.join(located, df[address_col] == located["__raw"], "left")
    return joined.drop("__raw").withColumnRenamed("__lat", lat_col).withColumnRenamed("__lon", lon_col)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km; crossing
    longitude 180 is handled by the sine of the half difference."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cells_per_ring(size: float = CELL_DEGREES) -> int:
    return int(round(360 / size))


def _lat_cell(lat: Column, size: float = CELL_DEGREES) -> Column:
    return F.floor((lat + 90) / size).cast("int")


def _lon_cell(lon: Column, size: float = CELL_DEGREES) -> Column:
    return F.pmod(F.floor((lon + 180) / size).cast("int"), F.lit(_cells_per_ring(size)))


def _best_in_cells(spots: DataFrame, gazetteer: DataFrame, size: float, lat_span, lon_span) -> DataFrame:
    """Per spot (``__plat``, ``__plon``): the nearest address, as a struct
    (``__d``, ``gaz_id``, ``address``), among the addresses of the grid cells
    of ``size`` degrees that lie within ``lat_span`` rows and ``lon_span``
    columns (ints or columns) of the spot's own cell.  Spots without any
    address in those cells are absent."""
    n = _cells_per_ring(size)
    lat_span, lon_span = (F.lit(v) if isinstance(v, int) else v for v in (lat_span, lon_span))
    expanded = (spots
                .withColumn("__dlat", F.explode(F.sequence(-lat_span, lat_span)))
                .withColumn("__dlon", F.explode(F.sequence(-lon_span, lon_span)))
                .select("__plat", "__plon",
                        (_lat_cell(F.col("__plat"), size) + F.col("__dlat")).alias("__clat"),
                        F.pmod(_lon_cell(F.col("__plon"), size) + F.col("__dlon"), F.lit(n)).alias("__clon"))
                .dropDuplicates(["__plat", "__plon", "__clat", "__clon"]))
    gaz = gazetteer.select("gaz_id", "address", F.col("latitude").alias("__glat"), F.col("longitude").alias("__glon"),
                           _lat_cell(F.col("latitude"), size).alias("__clat"),
                           _lon_cell(F.col("longitude"), size).alias("__clon"))
    pairs = expanded.join(gaz, ["__clat", "__clon"])
    pairs = pairs.withColumn("__d", haversine_km(F.col("__plat"), F.col("__plon"), F.col("__glat"), F.col("__glon")))
    return pairs.groupBy("__plat", "__plon").agg(
        F.min(F.struct(F.col("__d"), F.col("gaz_id"), F.col("address"))).alias("__b"))


def _disk_inside_box(lat: Column, dist_km: Column, margin_degrees: float) -> Column:
    """True when every point within ``dist_km`` of a point at latitude
    ``lat`` lies less than ``margin_degrees`` away in latitude and in
    longitude (the longitude reach measured at the disk's most poleward
    latitude, which over-states it)."""
    reach = F.degrees(dist_km / F.lit(EARTH_RADIUS_KM))
    top = F.abs(lat) + reach
    lon_reach = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(dist_km / F.lit(EARTH_RADIUS_KM)) / F.cos(F.radians(top)))))
    # A hair below the margin, so rounding in the cell numbers cannot matter.
    m = margin_degrees * (1 - 1e-9)
    return (reach < F.lit(m)) & (top < F.lit(90.0 - margin_degrees)) & (lon_reach < F.lit(m))


def nearest_address(points: DataFrame, gazetteer: DataFrame, key_col: str, lat_col: str = "latitude",
                    lon_col: str = "longitude", radius_km: float = 50.0) -> DataFrame:
    """For each point (rows with both coordinates): the gazetteer address at
    the smallest great-circle distance if within ``radius_km`` (lowest gaz_id
    on equal distance), else NULL address and distance.

    Distinct coordinates are matched, not keys: IP-derived points sit on a
    few city centres, so many keys share one point and would otherwise each
    be paired with every address of its cells.  The matches join back to the
    keys on the coordinates (adaptive execution broadcasts them when small).

    The search runs on two latitude/longitude grids, each an equi-join on
    the cell.  A fine grid comes first: a point is paired with the addresses
    of its own fine cell and the eight around it, and its best match is
    final when the disk through that match lies inside those nine cells (no
    address outside them can be nearer).  Where addresses are dense - the
    case where pairing with whole coarse cells would be costly - nearly
    every point is settled here.  The remaining points are copied to every
    coarse cell that can hold an address within the radius: neighbouring
    latitude rows, and a longitude span that widens towards the poles and
    wraps at 180 degrees.
    """
    cell_km = CELL_DEGREES * math.pi * EARTH_RADIUS_KM / 180
    lat_span = int(math.ceil(radius_km / cell_km))
    n = _cells_per_ring()
    pts = points.filter(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()).select(
        F.col(key_col), F.col(lat_col).alias("__plat"), F.col(lon_col).alias("__plon"))
    spots = pts.select("__plat", "__plon").distinct()

    fine = _best_in_cells(spots, gazetteer, FINE_CELL_DEGREES, 1, 1)
    settled = fine.filter(_disk_inside_box(F.col("__plat"), F.col("__b.__d"), FINE_CELL_DEGREES))
    found_near = settled.filter(F.col("__b.__d") <= radius_km)

    rest = spots.join(settled.select("__plat", "__plon"), ["__plat", "__plon"], "left_anti")
    # Longitude half-width in degrees at the most poleward latitude the radius reaches.
    reach = F.least(F.lit(90.0), F.abs(F.col("__plat")) + F.lit(math.degrees(radius_km / EARTH_RADIUS_KM)))
    cos_reach = F.cos(F.radians(reach))
    half_width = F.when(cos_reach <= F.lit(1e-9), F.lit(180.0)).otherwise(
        F.least(F.lit(180.0), F.degrees(F.asin(F.least(F.lit(1.0),
                                                         F.lit(math.sin(radius_km / EARTH_RADIUS_KM)) / cos_reach)))))
    cells_wide = F.least(F.lit(n // 2), F.ceil(half_width / CELL_DEGREES).cast("int") + 1)
    coarse = _best_in_cells(rest.withColumn("__w", cells_wide), gazetteer, CELL_DEGREES, lat_span, F.col("__w"))
    found_far = coarse.filter(F.col("__b.__d") <= radius_km)

    best = found_near.unionByName(found_far)
    return (pts.join(best, ["__plat", "__plon"], "left")
            .select(key_col, F.col("__b.address").alias("address"), F.col("__b.__d").alias("distance_km")))
