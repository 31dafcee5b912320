"""Orders as nested documents, for partners who take each order with its lines and payments in one record."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.plans import silver
from orderlake.session import job_folder

LINE = ("order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value")
PAYMENT = ("payment_sequential", "payment_type", "payment_installments", "payment_value")
#: Times are written to the microsecond and with their offset, so that readers need to know no time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def order_documents(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order with its sorted ``items`` and ``payments``; a list is empty if there are none.

    Lines and payments without an order are left out.
    """
    def listed(rows: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
        return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    lines, paid = listed(items, LINE, "items"), listed(payments, PAYMENT, "payments")
    return orders.join(lines, "order_id", "left").join(paid, "order_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("items", "payments")})


def write_documents(documents: DataFrame, path: str) -> None:
    """One JSON record per line and document."""
    documents.write.options(**JSON_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents under their declared schema.  A record that does not fit it is an error."""
    return spark.read.options(**JSON_OPTIONS, mode="FAILFAST").schema(schema).json(path)


def order_documents_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all silver orders as nested documents and loads them back."""
    documents = order_documents(silver.silver_orders(spark, source_dir), silver.silver_order_items(spark, source_dir),
                                silver.silver_payments(spark, source_dir))
    path = job_folder(spark, "orderlake", "exchange", f"orders-{uuid.uuid4().hex}")
    write_documents(documents, path)
    return read_documents(spark, path, documents.schema)
