"""Every library job that has a SQL statement of its result, compared with DuckDB over the same tables."""

import os

import pytest

from auric.plans import analytics, building_blocks, daily, features, incremental, layers, order_history, quality, retail
from tests.conftest import duck, rows_equal, sf_dir, spark_rows

JOBS = {
    "silver_orders": (layers.silver_orders_job, retail.SILVER_TABLE_SQL["shop_orders"]),
    "silver_order_items": (layers.silver_order_items_job, retail.SILVER_TABLE_SQL["order_items"]),
    "silver_order_payments": (layers.silver_order_payments_job, retail.SILVER_TABLE_SQL["order_payments"]),
    "silver_customers": (layers.silver_customers_job, retail.SILVER_TABLE_SQL["shop_customers"]),
    "silver_products": (layers.silver_products_job, retail.SILVER_TABLE_SQL["products"]),
    "silver_sellers": (layers.silver_sellers_job, retail.SILVER_TABLE_SQL["sellers"]),
    "silver_category_names": (layers.silver_category_names_job, retail.SILVER_TABLE_SQL["category_names"]),
    "silver_reviews": (layers.silver_reviews_job, retail.SILVER_TABLE_SQL["order_reviews"]),
    "silver_geolocation": (layers.silver_geolocation_job, retail.SILVER_TABLE_SQL["geolocation"]),
    "coerce_dates": (layers.coerce_dates_job, layers.COERCE_DATES_SQL),
    "trim_text": (layers.trim_text_job, layers.TRIM_TEXT_SQL),
    "dedup_rows": (layers.dedup_rows_job, layers.DEDUP_ROWS_SQL),
    "bronze_to_silver": (layers.bronze_to_silver_job, layers.BRONZE_TO_SILVER_SQL),
    "silver_to_gold": (layers.silver_to_gold_job, layers.SILVER_TO_GOLD_SQL),
    "fact_order_items": (layers.fact_order_items_job, retail.FACT_ORDER_ITEMS_SQL),
    "dim_customers": (layers.dim_customers_job, retail.DIM_CUSTOMERS_SQL),
    "dim_products": (layers.dim_products_job, retail.DIM_PRODUCTS_SQL),
    "payments_rollup": (incremental.payments_rollup_job, retail.PAYMENTS_ROLLUP_SQL),
    "orders_current_state": (incremental.orders_current_state_job, retail.ORDERS_CURRENT_STATE_SQL),
    "fact_current_orders": (incremental.fact_current_orders_job, retail.FACT_CURRENT_ORDERS_SQL),
    "report_refresh": (layers.report_refresh_job, order_history.REPORT_REFRESH_SQL),
    "null_profile": (quality.null_profile_job, quality.NULL_PROFILE_SQL),
    "key_conflicts": (quality.key_conflicts_job, quality.KEY_CONFLICTS_SQL),
    "invalid_dates_quarantine": (quality.invalid_dates_quarantine_job, quality.INVALID_DATES_QUARANTINE_SQL),
    "category_translation_gaps": (quality.category_translation_gaps_job, quality.CATEGORY_TRANSLATION_GAPS_SQL),
    "payment_reconciliation": (quality.payment_reconciliation_job, quality.PAYMENT_RECONCILIATION_SQL),
    "near_duplicate_rows": (quality.near_duplicate_rows_job, quality.NEAR_DUPLICATE_ROWS_SQL),
    "orphan_items": (quality.orphan_items_job, quality.ORPHAN_ITEMS_SQL),
    "orders_without_items": (quality.orders_without_items_job, quality.ORDERS_WITHOUT_ITEMS_SQL),
    "gold_integrity_checks": (quality.gold_integrity_checks_job, quality.GOLD_INTEGRITY_CHECKS_SQL),
    "layer_row_audit": (quality.layer_row_audit_job, quality.LAYER_ROW_AUDIT_SQL),
}
for _module in (analytics, building_blocks, daily, features, order_history):
    for _name in [n[:-4] for n in dir(_module) if n.endswith("_job")]:
        JOBS[_name] = (getattr(_module, _name + "_job"), getattr(_module, _name.upper() + "_SQL"))

SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(sf_dir(s))]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, duck(sf_dir(request.param))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql_statement(spark, scale, name):
    label, con = scale
    job, sql = JOBS[name]
    rows_equal(spark_rows(job(spark, sf_dir(label))), con.execute(sql).fetchall())
