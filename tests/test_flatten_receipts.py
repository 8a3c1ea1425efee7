"""Wide receipts in the standard line layout. The receipts are made up for the tests."""

from __future__ import annotations

import os

from tillroll.operators.receipts import flatten_receipts
from tillroll.plans import receipts as jobs


def test_each_element_is_a_line(spark):
    wide = spark.createDataFrame(
        [("r1", "05/03/2025 10:00", " Shop_A ", " Mì  Gói | |Trà", "Omo. | ", "2 | x | 1.0", "5000 | 7000.9", "10000", 10, 0.1, 1, 11, 0),
         ("r2", None, None, None, None, None, None, None, 0, 0.1, 0, 0, 0)],
        "receiptId string, receiptDateTime string, platform string, productNames string, brands string, quantities string, "
        "unitPrices string, lineAmounts string, subtotalAmount long, vatRate double, vatAmount long, totalAmount long, finalAmount long")
    got = [tuple(r)[2:10] for r in flatten_receipts(wide).orderBy("itemIndex").collect()]
    assert got == [("shop_a", 1, "mì gói", "omo", 2, 5000, 10000, 10), ("shop_a", 2, "san pham", "unknown", 1, 7000, 0, 10),
                   ("shop_a", 3, "trà", "unknown", 1, 0, 0, 10)]


def test_written_table_has_all_lines(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    names = [r[0] for r in spark.read.parquet(f"{folder}/receipts.parquet").select("productNames").collect()]
    assert jobs.write_receipt_lines(spark, folder, str(tmp_path)).count() == sum(n.count("|") + 1 for n in names if n is not None)
