"""Cash-flow plan: when the money of each payment falls due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import utc_month
from orderlake.functions.money import AMOUNT, TOTAL
from orderlake.plans.facts import order_facts
from orderlake.plans.silver import build_payments
from orderlake.sources.raw import RawTables


def receivables(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per due month and payment type: the number of parts and their exact sum.

    A credit card payment falls due in equal monthly parts from the month after the purchase;
    cents that do not divide go to the first.  Other payments fall due at once.
    """
    by_card = F.col("payment_type") == "credit_card"
    due = payments.join(order_facts(orders).select("order_id", utc_month("purchase").alias("month")), "order_id").select(
        "payment_type", "month", (F.col("payment_value") * 100).cast("bigint").alias("cents"),
        F.when(by_card, F.col("payment_installments")).otherwise(1).alias("count"),
        F.explode(F.when(by_card, F.sequence(F.lit(1), "payment_installments")).otherwise(F.array(F.lit(0)))).alias("part"))
    each = F.floor(F.col("cents") / F.col("count"))
    cents = F.when(F.col("part") <= 1, F.col("cents") - each * (F.col("count") - 1)).otherwise(each)
    return due.groupBy(F.add_months("month", F.col("part")).alias("due_month"), "payment_type").agg(
        F.count("*").alias("parts"), F.sum((cents.cast("decimal(14,0)") / 100).cast(AMOUNT)).cast(TOTAL).alias("amount"))


def payment_receivables_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money falling due per month and payment type, installments spread over their months."""
    raw = RawTables(spark, source_dir)
    return receivables(build_payments(raw.payments, raw.orders).kept, raw.orders)
