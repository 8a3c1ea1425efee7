"""The interactive analysis as one table, and the stored rule statistics."""

from __future__ import annotations

import os
from collections import Counter

from tillroll.operators import mining as M
from tillroll.plans import mining, rule_reports
from tillroll.sources.tables import read_csv_text, read_table


def test_the_bundle_holds_every_part_of_the_analysis(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = mining.basket_analysis_bundle(spark, folder).collect()
    sizes = Counter(r["section"] for r in rows)
    result = M.analyze(M.baskets(read_table(spark, folder, "receipts")), M.INTERACTIVE_PARAMS)
    summary = result.summary.first().asDict()
    assert {r["antecedent"]: r["value"] for r in rows if r["section"] == "summary"} == summary
    assert (sizes["itemsets"], sizes["rules"]) == (summary["frequent_itemsets"], summary["rules"])
    assert {(r["antecedent"], r["value"]) for r in rows if r["section"] == "item_support"} == {
        (r["item"], r["count"]) for r in result.item_support.collect()}
    for name in ("cross_sell", "bundles", "shelf_convenience", "shelf_stimulation"):
        assert sizes[name] == getattr(result, name).count(), name


def test_rule_statistics_are_written_as_returned(spark, data_root, tmp_path):
    out = str(tmp_path / "rule_statistics")
    summary = rule_reports.write_rule_metric_summary(spark, os.path.join(data_root, "sf0.001"), out)
    stored = {r["metric"]: float(r["mean"]) for r in read_csv_text(spark, out).collect()}
    assert stored == {r["metric"]: r["mean"] for r in summary.collect()} and len(stored) == 3
