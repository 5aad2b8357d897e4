"""Build small source tables for tests."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from auric.plans.retail import SOURCE_SCHEMAS


def write_source(spark: SparkSession, root: str, table: str, rows: list[tuple]) -> str:
    """Write ``rows`` as the stored form of ``table`` (one Parquet file, rows in order)."""
    schema = ", ".join(f"`{c}` {t}" for c, t in SOURCE_SCHEMAS[table])
    path = os.path.join(root, f"{table}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


# A hand-sized marketplace.  Rows are made up for the tests; order matters ("first" rules).
ITEMS = [
    ("o1", 1, "p1", "s1", "2022-01-05 10:00:00", 10.0, 1.0),
    ("o1", 2, "p2", "s2", "2022-01-05 10:00:00", 20.5, 2.0),
    ("o1", 2, "p2", "s2", "2022-01-05 10:00:00", 20.5, 2.0),      # exact copy: removed
    ("o2", 1, "p1", "s1", "2022-02-03 09:00:00", 5.25, 0.0),
    ("o2 ", 1, "p1", "s1", "2022-02-03 09:00:00", 5.25, 0.0),     # padded copy: kept
    ("o3", 1, "p3", "s1", "2022-03-01 00:00:00", 7.0, 1.5),
    ("o4", 1, "p4", "s2", "n/d", None, 3.0),                      # null price, bad date
    ("o9", 1, "p1", "s1", "2022-04-01 00:00:00", 99.0, 4.0),      # orphan: no such order
]
ORDERS = [
    ("o1", "c1", "delivered", "2022-01-01 10:00:00", "2022-01-01 11:00:00", None, "2022-01-05 12:00:00",
     "2022-01-10 00:00:00"),
    ("o2", "c2", " canceled", "2022-02-01 09:30:00", None, None, None, "2022-02-20 00:00:00"),
    ("o3", "c3", "shipped", "2023-02-30 00:00:00", None, None, "soon", "2022-03-20 00:00:00"),
    ("o4", "c4", "DELIVERED", "2022-10-15T00:00", None, None, "2022-10-20 08:00:00", "2022-10-18 00:00:00"),
    ("o5", "c1", "created", "2022-04-01 00:00:00", None, None, None, "2022-04-30 00:00:00"),
    ("o2", "c2", "delivered", "2022-02-01 09:30:00", None, None, "2022-02-10 00:00:00", "2022-02-20 00:00:00"),
]
PAYMENTS = [
    ("o1", 1, "voucher", 1, 10.0),
    ("o1", 1, "voucher", 1, 10.0),      # exact copy
    ("o1", 2, "credit_card", 3, 20.5),
    ("o2", 1, None, 1, 4.0),            # null first type is skipped
    ("o2", 2, "credit_card", 2, 6.5),
    ("o4", 1, "credit_card", 1, None),  # all-null values sum to 0
]
CUSTOMERS = [
    ("c1", "u1", 1508, "Sao Paulo", "SP"),
    ("c1", "u1", 20000, "Rio", "RJ"),    # later conflicting row: loses
    ("c2", "u2", 30000, "Belo\tHorizonte ", "MG "),
    ("c3", "u3", 40000, "Salvador", None),
    ("c4", "u1", 50000, "Salvador", "BA"),
]
PRODUCTS = [
    ("p1", "livros", 10.0, 100.0, 1.0, 300.0, 10.0, 5.0, 8.0),
    ("p2", " moveis", 10.0, 100.0, 1.0, 300.0, 10.0, 5.0, 8.0),
    ("p3", "outros", 10.0, 100.0, 1.0, 300.0, 10.0, 5.0, 8.0),
    ("p4", None, None, None, None, 300.0, 10.0, 5.0, 8.0),
]
CATEGORIES = [
    ("livros", "books"),
    ("moveis", "furniture"),
    ("moveis", "decor"),     # second, conflicting translation: loses
    ("livros", "books"),     # exact copy
]


def write_fixture(spark: SparkSession, root: str) -> str:
    write_source(spark, root, "order_items", ITEMS)
    write_source(spark, root, "shop_orders", ORDERS)
    write_source(spark, root, "order_payments", PAYMENTS)
    write_source(spark, root, "shop_customers", CUSTOMERS)
    write_source(spark, root, "products", PRODUCTS)
    write_source(spark, root, "category_names", CATEGORIES)
    write_source(spark, root, "sellers", [("s1", 1000, "Sao Paulo", "SP"), ("s2", 2000, "Rio", "RJ"),
                                          ("s1", 1000, "Sao Paulo", "SP")])
    write_source(spark, root, "order_reviews", [
        ("r1", "o1", 5, None, "  Muito bom!\r\n", "2022-01-06 00:00:00", "2022-01-07 10:00:00"),
        ("r2", "o2", 1, "Ruim", "Nao chegou", "2022-02-21 00:00:00", "2022-02-22 10:00:00"),
    ])
    write_source(spark, root, "geolocation", [
        (1508, -23.5, -46.6, "Sao Paulo", "SP"), (1508, -23.7, -46.8, "sao paulo", "SP"),
        (1508, 40.0, -3.0, "Madrid", "SP"), (1000, -23.5, -46.6, "Sao Paulo", "SP"),
        (1000, -23.5, -46.6, "Sao Paulo", "SP"),
    ])
    return root
