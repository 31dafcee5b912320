"""Predictive models on order facts and weekly demand, trained and scored with Spark ML.

Features are built with joins and aggregations over the order facts (one row per
order), assembled into vectors, and fed to gradient-boosted trees with a fixed seed (the
delivery-days model minimizes absolute error, the error a delivery promise cares about), so
retraining on the same inputs gives the same predictions.  The fitted pipeline is saved
under the shared checkpoint folder before the held-out rows are scored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import days_between, iso_weekday, utc_date, utc_hour
from orderlake.functions.money import money
from orderlake.operators.snapshots import stage_table
from orderlake.plans.facts import (
    distinct_lines,
    distinct_within,
    lines_with,
    order_facts,
    seller_states,
    with_category,
    with_customer,
)
from orderlake.plans.geo import haversine_km, zip_centroids
from orderlake.session import job_folder
from orderlake.sources.raw import RawTables

REVIEW_SPLIT = dt.datetime(2018, 5, 1, tzinfo=dt.timezone.utc)
DELIVERY_SPLIT = dt.datetime(2018, 4, 1, tzinfo=dt.timezone.utc)
MISSING = -1.0


def _filled(df: DataFrame, columns: list[str]) -> DataFrame:
    """Numeric features as DOUBLE with NULL replaced by a sentinel plus a NULL flag."""
    out = df
    for c in columns:
        out = (out.withColumn(f"{c}_missing", F.col(c).isNull().cast("double"))
               .withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(MISSING))))
    return out


def line_features(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: lines, distinct sellers and products, price, freight, weight, volume.

    The lines of an order meet once.  Its few sellers and products are counted as sets there, as
    counting distinct values of two columns would copy every line and shuffle it twice more.
    """
    dims = products.select("product_id", "product_weight_g",
                           (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm"))
                           .cast("double").alias("volume"), "product_photos_qty")
    lines = distinct_lines(items, orders).join(dims, "product_id", "left")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("seller_id")).cast("long").alias("sellers"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.sum(money("price")).cast("double").alias("price"),
        F.sum(money("freight_value")).cast("double").alias("freight"),
        F.sum("product_weight_g").cast("double").alias("weight"),
        F.sum("volume").alias("volume"), F.avg("product_photos_qty").alias("photos"),
        F.min("seller_id").alias("main_seller"))


def purchase_features(orders, customers, items, products, sellers, geolocation) -> DataFrame:
    """Per order, facts known when it is placed: time, estimate, buyer and seller
    places, distance, lines, prices and product sizes."""
    facts = with_customer(order_facts(orders), customers)
    centroids = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    cz = centroids.select(F.col("zip_code_prefix").alias("customer_zip"), F.col("lat").alias("c_lat"),
                          F.col("lng").alias("c_lng"))
    seller_zip = sellers.groupBy("seller_id").agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    sz = seller_zip.join(centroids.select(F.col("zip_code_prefix").alias("seller_zip"), F.col("lat").alias("s_lat"),
                                          F.col("lng").alias("s_lng")), "seller_zip", "left")
    sell = seller_states(sellers).join(sz, "seller_id", "left").withColumnRenamed("seller_id", "main_seller")
    base = (facts.join(cz, "customer_zip", "left")
            .join(line_features(orders, items, products).join(sell, "main_seller", "left"), "order_id", "left"))
    return base.select(
        "order_id", "purchase", "delivered_at", "estimate", "approved", "carrier", "status_rank",
        F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("unknown")).alias("seller_state"),
        days_between("estimate", "purchase").alias("estimated_days"),
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
        F.month(utc_date("purchase")).cast("double").alias("purchase_month"),
        iso_weekday("purchase").cast("double").alias("weekday"), utc_hour("purchase").cast("double").alias("hour"),
        "lines", "sellers", "products", "price", "freight", "weight", "volume", "photos")


PURCHASE_NUMERIC = ["estimated_days", "distance_km", "purchase_month", "weekday", "hour", "lines", "sellers",
                    "products", "price", "freight", "weight", "volume", "photos"]


def _pipeline(numeric: list[str], categorical: list[str], estimator) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    inputs = [*numeric, *[f"{c}_missing" for c in numeric], *[f"{c}_idx" for c in categorical]]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*indexers, assembler, estimator])


def model_folder(spark: SparkSession, name: str) -> str:
    return job_folder(spark, "orderlake", "models", name)


# ---------------------------------------------------------------- delivery days

def delivery_examples(orders, customers, items, products, sellers, geolocation) -> DataFrame:
    feats = purchase_features(orders, customers, items, products, sellers, geolocation)
    return feats.where(F.col("delivered_at").isNotNull()).select(
        "order_id", "purchase", "customer_state", "seller_state", *PURCHASE_NUMERIC,
        days_between("delivered_at", "purchase").alias("label"))


def train_delivery_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    gbt = GBTRegressor(featuresCol="features", labelCol="label", predictionCol="predicted_days",
                       lossType="absolute", maxIter=40, maxDepth=4, seed=seed)
    return _pipeline(PURCHASE_NUMERIC, ["customer_state", "seller_state"], gbt).fit(train)


def delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on orders bought before 2018-04-01, save the model, score the rest."""
    raw = RawTables(spark, source_dir)
    ex = _filled(stage_table(delivery_examples(raw.orders, raw.customers, raw.items, raw.products, raw.sellers,
                                               raw.geolocation), "delivery-examples"), PURCHASE_NUMERIC)
    split = F.lit(DELIVERY_SPLIT).cast("timestamp")
    model = train_delivery_model(ex.where(F.col("purchase") < split))
    path = model_folder(spark, "delivery_days")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(ex.where(F.col("purchase") >= split))
    return scored.select("order_id", F.col("predicted_days").cast("double").alias("predicted_days"))


# ---------------------------------------------------------------- low review risk

REVIEW_NUMERIC = [*PURCHASE_NUMERIC, "delivery_days", "delay_days", "late", "delivered", "carrier_days",
                  "approval_hours", "status_rank", "payments", "installments", "vouchers", "paid"]


def review_examples(reviews, orders, items, payments, products, sellers, customers, geolocation) -> DataFrame:
    feats = purchase_features(orders, customers, items, products, sellers, geolocation)
    pays = (distinct_within(payments, "order_id").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_installments").alias("installments"),
                 F.sum((F.lower(F.trim("payment_type")) == "voucher").cast("int")).alias("vouchers"),
                 F.sum(money("payment_value")).cast("double").alias("paid")))
    facts = (feats.join(pays, "order_id", "left")
             .withColumn("delivered", F.col("delivered_at").isNotNull().cast("double"))
             .withColumn("delivery_days", days_between("delivered_at", "purchase"))
             .withColumn("delay_days", days_between("delivered_at", "estimate"))
             .withColumn("late", (utc_date("delivered_at") > utc_date("estimate")).cast("double"))
             .withColumn("carrier_days", days_between("carrier", "purchase"))
             .withColumn("approval_hours", days_between("approved", "purchase") * 24))
    rows = distinct_within(reviews.select("review_id", "order_id", "review_score", "review_creation_date"), "order_id")
    return rows.join(facts, "order_id", "inner").select(
        "review_id", "order_id", "review_creation_date", "customer_state", "seller_state", *REVIEW_NUMERIC,
        (F.col("review_score") <= 2).cast("double").alias("label"))


def train_review_model(train: DataFrame, seed: int = 11) -> PipelineModel:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1,
                        seed=seed, maxBins=64)
    return _pipeline(REVIEW_NUMERIC, ["customer_state", "seller_state"], gbt).fit(train)


def low_review_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on reviews created before 2018-05-01, save the model, score the rest."""
    raw = RawTables(spark, source_dir)
    ex = _filled(stage_table(review_examples(raw.reviews, raw.orders, raw.items, raw.payments, raw.products, raw.sellers,
                                             raw.customers, raw.geolocation), "review-examples"), REVIEW_NUMERIC)
    split = F.lit(REVIEW_SPLIT).cast("timestamp")
    model = train_review_model(ex.where(F.col("review_creation_date") < split))
    path = model_folder(spark, "low_review_risk")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(ex.where(F.col("review_creation_date") >= split))
    return scored.select("review_id", "order_id", vector_to_array("probability")[1].alias("p_low"))



# ---------------------------------------------------------------- weekly demand

FIRST_WEEK, FORECAST_WEEK, LAST_WEEK = dt.date(2016, 10, 3), dt.date(2018, 7, 2), dt.date(2018, 9, 24)
#: Weeks before the forecast from which the trend is taken.
TREND_WEEKS = 52


def weekly_units(orders, items, products, translation, first: dt.date, last: dt.date) -> DataFrame:
    """Lines sold per category and week from ``first`` to ``last`` (Mondays), 0 in weeks without
    any, for the categories sold in that time."""
    week = F.trunc(utc_date("purchase"), "week")
    facts = order_facts(orders).select("order_id", "purchase").where(week.between(F.lit(first), F.lit(last)))
    sold = with_category(lines_with(items, facts), products, translation).groupBy(
        "category", week.alias("week_start")).agg(F.count("*").alias("units"))
    return with_weeks(sold.select("category").distinct(), first, last).join(
        sold, ["category", "week_start"], "left").fillna(0, ["units"])


def with_weeks(categories: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    return categories.select("*", F.explode(weeks).alias("week_start"))


def demand_features(rows: DataFrame) -> DataFrame:
    """A category's share of all units, and how it grows with the weeks to the first forecast."""
    weeks = F.datediff("week_start", F.lit(FORECAST_WEEK)) / 7
    return rows.withColumn("growth", F.col("share") * weeks)


def train_demand_model(units: DataFrame) -> PipelineModel:
    """A linear trend of all demand, which every category follows in proportion to its share.

    Single categories sell too little per week to show a trend of their own.  Errors are
    weighted by 1 / share, as the variance of counts grows with their size.
    """
    recent = demand_features(units).where(F.col("week_start") >= FORECAST_WEEK - dt.timedelta(weeks=TREND_WEEKS))
    trend = LinearRegression(labelCol="units", predictionCol="trend", weightCol="weight", fitIntercept=False)
    return Pipeline(stages=[VectorAssembler(inputCols=["share", "growth"], outputCol="features"), trend]).fit(
        # a row per category and week: few enough for one task, whose fixed order makes sums repeatable
        recent.withColumn("weight", 1 / F.col("share")).coalesce(1).sortWithinPartitions("category", "week_start"))


def category_weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast the units sold per category in each of the 13 weeks from 2018-07-02, from the
    weeks before; the model is saved first."""
    raw = RawTables(spark, source_dir)
    units = stage_table(weekly_units(raw.orders, raw.items, raw.products, raw.translation, FIRST_WEEK,
                                     FORECAST_WEEK - dt.timedelta(weeks=1)), "weekly-units")
    total = units.agg(F.sum("units")).first()[0]
    shares = units.groupBy("category").agg((F.sum("units") / F.lit(total)).alias("share"))
    path = model_folder(spark, "category_weekly_demand")
    train_demand_model(units.join(shares, "category")).write().overwrite().save(path)
    forecast = PipelineModel.load(path).transform(demand_features(with_weeks(shares, FORECAST_WEEK, LAST_WEEK)))
    return forecast.select("category", "week_start", F.greatest("trend", F.lit(0.0)).alias("predicted_units"))
