"""Postal-prefix geography: centroids, seller-customer distances and city mismatches.

Geolocation does not grow with order volume (one small set of points per postal
prefix), so its per-prefix results are small; Spark's size-checked broadcast join or a
shuffle join above the threshold attaches them to the order-sized side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import upper_trim, with_standard_name
from orderlake.operators.dedup import asc, desc, keep_one
from orderlake.plans.facts import distinct_lines, order_facts, with_customer
from orderlake.plans.layers import stage_table, table_name, write_table
from orderlake.plans.silver import build_customers
from orderlake.sources.raw import RawTables

# The country's bounding box: points outside it are outliers.
LAT_RANGE = (-36.0, 8.0)
LNG_RANGE = (-78.0, -32.0)
EARTH_RADIUS_KM = 6371.0


def in_country_points(geolocation: DataFrame) -> DataFrame:
    """Distinct geolocation rows inside the bounding box."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
    return geolocation.where(inside).distinct()


def _mode(groups: DataFrame, value: str) -> DataFrame:
    """Most frequent non-NULL ``value`` per prefix, ties to the smallest."""
    counts = (groups.where(F.col(value).isNotNull())
              .groupBy("zip_code_prefix", value).agg(F.sum("_n").alias("_n")))
    return keep_one(counts, ["zip_code_prefix"], [desc("_n"), asc(value)]).drop("_n")


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One row per postal prefix with in-country points: mean lat/lng of its distinct
    points, their number, and the most frequent standardized city and state.

    The distinct points are reduced once to (prefix, city, state) groups carrying their
    point count and coordinate sums; the centroid and both modes come from that small
    table."""
    points = with_standard_name(in_country_points(geolocation), "geolocation_city", "city")
    groups = (points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "city",
                             upper_trim("geolocation_state").alias("state"))
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("geolocation_lat").alias("_lat"),
                   F.sum("geolocation_lng").alias("_lng")))
    groups = stage_table(groups, "zip_groups")
    means = groups.groupBy("zip_code_prefix").agg(
        (F.sum("_lat") / F.sum("_n")).alias("lat"), (F.sum("_lng") / F.sum("_n")).alias("lng"),
        F.sum("_n").cast("bigint").alias("points"))
    return (means.join(_mode(groups, "city"), "zip_code_prefix", "left")
            .join(_mode(groups, "state"), "zip_code_prefix", "left")
            .select("zip_code_prefix", "lat", "lng", "points", "city", "state"))


def geolocation_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver geolocation: one centroid per postal prefix, repeats and outliers dropped."""
    centroids = zip_centroids(RawTables(spark, source_dir).geolocation)
    return write_table(centroids, table_name("silver", "geolocation"))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def order_customer_zip(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order: the smallest non-NULL zip of its smallest non-NULL customer_id."""
    return with_customer(order_facts(orders), customers, "inner").select("order_id", "customer_zip")


def seller_distances(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                     geolocation: DataFrame) -> DataFrame:
    pairs = distinct_lines(items, orders).select("order_id", "seller_id").distinct()
    centroids = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    cust = centroids.select(F.col("zip_code_prefix").alias("customer_zip"),
                            F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = centroids.select(F.col("zip_code_prefix").alias("seller_zip"),
                            F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    seller_zip = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    joined = (pairs.join(order_customer_zip(orders, customers), "order_id", "inner")
              .join(seller_zip, "seller_id", "inner")
              .join(cust, "customer_zip", "inner")
              .join(sell, "seller_zip", "inner"))
    return joined.select("order_id", "seller_id", "customer_zip", "seller_zip",
                         haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
                         .alias("distance_km"))


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Great-circle km between seller and customer prefix centroids per order and seller."""
    raw = RawTables(spark, source_dir)
    return seller_distances(raw.orders, raw.customers, raw.items, raw.sellers, raw.geolocation)


def city_mismatches(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    silver = build_customers(customers).kept
    geo = zip_centroids(geolocation).select("zip_code_prefix", F.col("city").alias("geo_city")) \
        .where(F.col("geo_city").isNotNull())
    return (silver.where(F.col("customer_city").isNotNull() & F.col("customer_zip_code_prefix").isNotNull())
            .join(geo, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix"), "inner")
            .where(F.col("customer_city") != F.col("geo_city"))
            .select("customer_id", "zip_code_prefix", "customer_city", "geo_city"))


def customer_city_geocode_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records whose standardized city differs from their prefix's city."""
    raw = RawTables(spark, source_dir)
    return city_mismatches(raw.customers, raw.geolocation)
