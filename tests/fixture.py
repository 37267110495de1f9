"""The eight-order marketplace fixture, written as a dataset folder of Parquet tables.

The rows are made up for the tests: eight orders by six people (one with two
addresses, one with a repeated customer record), with ties in payment
types, a missing review, an undelivered order, untranslated and NULL
categories, and a zip without a point. Columns a table does not list are NULL.
"""

from __future__ import annotations

import decimal
import os

from pyspark.sql import SparkSession

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.raw import DATASET_TABLES

D = decimal.Decimal

ROWS: dict[str, list[dict]] = {
    "customers": [
        dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix=1037, customer_city="sao paulo", customer_state="SP"),
        dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix=20010, customer_city="rio de janeiro", customer_state="RJ"),
        dict(customer_id="c3", customer_unique_id="u2", customer_zip_code_prefix=1037, customer_city="sao paulo", customer_state="SP"),
        dict(customer_id="c4", customer_unique_id="u3", customer_zip_code_prefix=1037, customer_city="osasco", customer_state="SP"),
        dict(customer_id="c5", customer_unique_id="u4", customer_zip_code_prefix=30110, customer_city="belo horizonte", customer_state="MG"),
        dict(customer_id="c6", customer_unique_id="u5", customer_zip_code_prefix=20010, customer_city="rio de janeiro", customer_state="RJ"),
        dict(customer_id="c7", customer_unique_id="u6", customer_zip_code_prefix=20010, customer_city="rio de janeiro", customer_state="RJ"),
        dict(customer_id="c8", customer_unique_id="u2", customer_zip_code_prefix=1037, customer_city="sao paulo", customer_state="SP"),
    ],
    "orders": [
        dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp="2018-01-01 10:00:00", order_delivered_customer_date="2018-01-08 09:00:00", order_estimated_delivery_date="2018-01-10 00:00:00"),
        dict(order_id="o2", customer_id="c2", order_status="delivered", order_purchase_timestamp="2018-03-01 23:59:00", order_delivered_customer_date="2018-03-10 12:00:00", order_estimated_delivery_date="2018-03-10 00:00:00"),
        dict(order_id="o3", customer_id="c3", order_status="delivered", order_purchase_timestamp="2018-02-01 08:00:00", order_delivered_customer_date="2018-02-15 00:00:00", order_estimated_delivery_date="2018-02-10 00:00:00"),
        dict(order_id="o4", customer_id="c4", order_status="shipped", order_purchase_timestamp="2018-03-02 00:01:00", order_delivered_customer_date=None, order_estimated_delivery_date="2018-03-20 00:00:00"),
        dict(order_id="o5", customer_id="c5", order_status="canceled", order_purchase_timestamp="2017-12-01 12:00:00", order_delivered_customer_date=None, order_estimated_delivery_date="2017-12-20 00:00:00"),
        dict(order_id="o6", customer_id="c6", order_status="delivered", order_purchase_timestamp="2018-01-15 09:00:00", order_delivered_customer_date="2018-01-25 00:00:00", order_estimated_delivery_date="2018-01-25 00:00:00"),
        dict(order_id="o7", customer_id="c7", order_status="unavailable", order_purchase_timestamp="2018-04-01 09:00:00", order_delivered_customer_date=None, order_estimated_delivery_date="2018-04-20 00:00:00"),
        dict(order_id="o8", customer_id="c8", order_status="delivered", order_purchase_timestamp="2018-02-20 08:00:00", order_delivered_customer_date="2018-02-27 12:00:00", order_estimated_delivery_date="2018-02-28 00:00:00"),
    ],
    "order_items": [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=D("100.00"), freight_value=D("10.00")),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", price=D("50.00"), freight_value=D("5.00")),
        dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s2", price=D("100.00"), freight_value=D("20.00")),
        dict(order_id="o3", order_item_id=1, product_id="p3", seller_id="s2", price=D("30.00"), freight_value=D("3.00")),
        dict(order_id="o4", order_item_id=1, product_id="p4", seller_id="s1", price=D("200.00"), freight_value=D("0.00")),
        dict(order_id="o5", order_item_id=1, product_id="p2", seller_id="s1", price=D("10.00"), freight_value=D("1.50")),
        dict(order_id="o6", order_item_id=1, product_id="p2", seller_id="s2", price=D("60.00"), freight_value=D("6.00")),
        dict(order_id="o8", order_item_id=1, product_id="p1", seller_id="s1", price=D("40.00"), freight_value=D("4.00")),
    ],
    "payments": [
        dict(order_id="o1", payment_type="voucher", payment_installments=1, payment_value=D("65.00")),
        dict(order_id="o1", payment_type="credit_card", payment_installments=3, payment_value=D("100.00")),
        dict(order_id="o2", payment_type="boleto", payment_installments=1, payment_value=D("120.00")),
        dict(order_id="o3", payment_type="voucher", payment_installments=1, payment_value=D("10.00")),
        dict(order_id="o3", payment_type="voucher", payment_installments=1, payment_value=D("10.00")),
        dict(order_id="o3", payment_type="credit_card", payment_installments=2, payment_value=D("13.00")),
        dict(order_id="o4", payment_type="credit_card", payment_installments=10, payment_value=D("200.00")),
        dict(order_id="o6", payment_type="debit_card", payment_installments=1, payment_value=D("66.00")),
        dict(order_id="o8", payment_type="boleto", payment_installments=1, payment_value=D("44.00")),
    ],
    "reviews": [
        dict(review_id="r1", order_id="o1", review_score=5), dict(review_id="r2", order_id="o1", review_score=4),
        dict(review_id="r3", order_id="o2", review_score=3), dict(review_id="r4", order_id="o3", review_score=1),
        dict(review_id="r5", order_id="o4", review_score=2), dict(review_id="r6", order_id="o6", review_score=5),
        dict(review_id="r7", order_id="o7", review_score=1),
    ],
    "products": [
        dict(product_id="p1", product_category_name="beleza_saude", product_weight_g=500.0, product_length_cm=20.0, product_height_cm=10.0, product_width_cm=15.0),
        dict(product_id="p2", product_category_name="automotivo"),
        dict(product_id="p3", product_category_name="sem_traducao", product_weight_g=100.0, product_length_cm=5.0, product_height_cm=5.0, product_width_cm=5.0),
        dict(product_id="p4", product_category_name=None, product_weight_g=250.0, product_length_cm=10.0, product_height_cm=10.0, product_width_cm=10.0),
    ],
    "sellers": [
        dict(seller_id="s1", seller_zip_code_prefix=1037, seller_city="sao paulo", seller_state="SP"),
        dict(seller_id="s1", seller_zip_code_prefix=1037, seller_city="sao paulo", seller_state="SP"),
        dict(seller_id="s2", seller_zip_code_prefix=20010, seller_city="rio de janeiro", seller_state="RJ"),
    ],
    "geolocation": [
        dict(geolocation_zip_code_prefix=1037, geolocation_lat=-23.54, geolocation_lng=-46.63),
        dict(geolocation_zip_code_prefix=1037, geolocation_lat=-23.56, geolocation_lng=-46.65),
        dict(geolocation_zip_code_prefix=20010, geolocation_lat=-22.90, geolocation_lng=-43.17),
    ],
    "category_translation": [
        dict(product_category_name="beleza_saude", product_category_name_english="health_beauty"),
        dict(product_category_name="automotivo", product_category_name_english="auto"),
    ],
}


def write_dataset(spark: SparkSession, folder: str, rows: dict[str, list[dict]] = ROWS) -> str:
    """Write each input as one single-file Parquet table, keeping the row order."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        df = spark.createDataFrame(data, schema).coalesce(1)
        df.write.mode("errorifexists").parquet(os.path.join(folder, DATASET_TABLES[name] + ".parquet"))
    return folder
