"""Each job against the DuckDB statement of what it returns, on the small scale
and on the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same, duck
from tillroll.plans import assortment, listings, mining, receipts, recommend, rule_reports, sales, streams

CASES = [
    (mining, "pair_rules_export"), (mining, "frequent_itemsets"), (mining, "association_rules"),
    (mining, "rule_table"), (mining, "cross_sell"), (mining, "item_support"), (mining, "mining_summary"),
    (mining, "baskets"), (mining, "bundles"), (mining, "shelf_convenience"), (mining, "shelf_stimulation"),
    (mining, "platform_rules"),
    (receipts, "invoice_lines"), (receipts, "receipt_totals"), (receipts, "receipts_from_lines"),
    (receipts, "label_dictionary"), (receipts, "encoded_receipt_lines"), (receipts, "receipt_quarantine"),
    (receipts, "receipt_upsert"), (receipts, "upsert_history"), (receipts, "receipt_reconciliation"),
    (rule_reports, "top_rules_by_lift"), (rule_reports, "top_rules_by_confidence"), (rule_reports, "strategy_mix"),
    (rule_reports, "top_antecedents"), (rule_reports, "observed_support"), (rule_reports, "top_pairs"),
    (rule_reports, "rule_metric_summary"),
    (sales, "normalize_sales"), (sales, "invoice_level"), (sales, "platform_distribution"),
    (sales, "basket_size_distribution"), (sales, "amount_histogram"), (sales, "smoothed_histogram"),
    (sales, "top_brands_by_lines"), (sales, "monthly_trend"), (sales, "platform_sales_summary"),
    (sales, "monthly_basket_kpis"), (sales, "brand_revenue_by_platform"), (sales, "approx_top_products"),
    (sales, "late_receipt_monitor"),
    (assortment, "normalize_assortment"), (assortment, "assortment_summary"),
    (assortment, "top_brands_by_products"), (assortment, "assortment_share"),
    (listings, "clean_master"), (listings, "sellable_listings"), (listings, "listing_keys"),
    (listings, "merged_variants"), (listings, "product_categories"), (listings, "robust_prices"),
    (listings, "capped_prices"), (listings, "build_products"), (listings, "sold_by_weight"), (listings, "cross_shop_prices"),
    (recommend, "rule_recommendations"), (recommend, "reverse_recommendations"), (recommend, "pair_statistics"),
    (recommend, "fallback_recommendations"), (recommend, "recommendation_refresh"), (recommend, "product_catalog"),
    (recommend, "lookup_products"), (recommend, "product_recommendations"), (recommend, "recommendation_coverage"), (recommend, "recommendation_backtest"),
    (streams, "streaming_late_line_counts"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, data_root, module, name, scale):
    folder = os.path.join(data_root, scale)
    expected = duck(folder, getattr(module, f"{name.upper()}_SQL"))
    got = getattr(module, name)(spark, folder)
    assert_same(got, expected)
    if scale == "sf0.001" and name in ("pair_rules_export", "frequent_itemsets", "build_products", "receipt_totals"):
        assert len(expected) > 0
