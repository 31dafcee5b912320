"""The models reach their quality bars on held-out rows and retrain identically."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlake.plans import models
from orderlake.sources.raw import RawTables

from tests.conftest import data_dir


def test_delivery_days_model_beats_the_median(spark):
    source = data_dir("sf0.01")
    raw = RawTables(spark, source)
    scored = models.delivery_days_model(spark, source)
    ex = models.delivery_examples(raw.orders, raw.customers, raw.items, raw.products, raw.sellers, raw.geolocation)
    split = F.lit(models.DELIVERY_SPLIT).cast("timestamp")
    median = ex.where(F.col("purchase") < split).approxQuantile("label", [0.5], 0.0)[0]
    j = scored.join(ex.select("order_id", "label"), "order_id")
    r = j.agg(F.avg(F.abs(F.col("predicted_days") - F.col("label"))).alias("mae"),
              F.avg(F.abs(F.lit(median) - F.col("label"))).alias("base"), F.count("*").alias("n")).first()
    assert r.n >= 1000 and r.mae <= 0.95 * r.base


def test_low_review_risk_model_ranks_low_scores(spark):
    source = data_dir("sf0.01")
    raw = RawTables(spark, source)
    scored = models.low_review_risk_model(spark, source)
    labels = raw.reviews.select("review_id", "order_id",
                                (F.col("review_score") <= 2).cast("double").alias("label")).distinct()
    j = scored.join(labels, ["review_id", "order_id"])
    assert j.count() >= 1000
    assert BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="label").evaluate(j) >= 0.58
    again = models.low_review_risk_model(spark, source)
    assert scored.exceptAll(again).count() == 0


def test_demand_forecast_beats_the_mean_and_knows_nothing_of_its_weeks(spark, scratch_dir):
    raw = RawTables(spark, data_dir("sf0.1"))
    for name in ("order_items", "products", "category_translation"):
        os.symlink(data_dir(f"sf0.1/{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    raw.orders.where(F.col("order_purchase_timestamp") < F.lit("2018-07-02 00:00:00 UTC").cast("timestamp")).write.parquet(
        os.path.join(scratch_dir, "shop_orders.parquet"))
    forecast = {(r.category, r.week_start): r.predicted_units
                for r in models.category_weekly_demand_forecast(spark, data_dir("sf0.1")).collect()}
    assert forecast == {(r.category, r.week_start): r.predicted_units
                        for r in models.category_weekly_demand_forecast(spark, scratch_dir).collect()}

    def units(first, last):
        rows = models.weekly_units(raw.orders, raw.items, raw.products, raw.translation, first, last).collect()
        return {(r.category, r.week_start): r.units for r in rows}

    past, actual = (units(models.FIRST_WEEK, dt.date(2018, 6, 25)), units(models.FORECAST_WEEK, models.LAST_WEEK))
    mean = {category: sum(n for (of, _), n in past.items() if of == category) / 91 for category, _ in past}
    assert len(past) == 91 * len(mean) and len(forecast) == 13 * len(mean) and min(forecast.values()) >= 0
    error = sum(abs(value - actual.get(key, 0)) for key, value in forecast.items())
    assert error <= 0.6 * sum(abs(mean[key[0]] - actual.get(key, 0)) for key in forecast)


def test_line_features_count_each_seller_and_product_once(spark):
    orders = spark.createDataFrame([("o1",), ("o2",), ("o3",)], "order_id STRING")
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s2", 10.0, 1.0), ("o1", 2, "p1", "s1", 10.0, 1.0), ("o1", 2, "p1", "s1", 10.0, 1.0),
         ("o1", 3, None, "s2", 5.5, 0.0), ("o2", 1, None, None, 1.0, 2.0), ("lost", 1, "p1", "s1", 9.0, 9.0)],
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, price DOUBLE, freight_value DOUBLE")
    products = spark.createDataFrame(
        [("p1", 100, 2, 3, 4, 5)], "product_id STRING, product_weight_g INT, product_length_cm INT, "
                                   "product_height_cm INT, product_width_cm INT, product_photos_qty INT")
    features = models.line_features(orders, items, products)
    assert {tuple(row) for row in features.collect()} == {
        ("o1", 3, 2, 1, 25.5, 2.0, 200.0, 48.0, 5.0, "s1"), ("o2", 1, 0, 0, 1.0, 2.0, None, None, None, None)}
    assert "Expand" not in plan_of(features), "lines are copied for each distinct count"


def test_review_examples_read_each_table_as_often_as_needed(spark):
    """Orders give their facts and the ids of known orders; customers give state and place at once."""
    raw = RawTables(spark, data_dir("sf0.001"))
    plan = plan_of(models.review_examples(raw.reviews, raw.orders, raw.items, raw.payments, raw.products, raw.sellers,
                                          raw.customers, raw.geolocation))
    read = [line for line in plan.splitlines() if "Relation [" in line]
    assert [sum(column in line for line in read) for column in ("order_status#", "customer_unique_id#")] == [2, 1]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
