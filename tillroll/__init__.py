"""tillroll: retail receipt and listing analytics on Spark.

Cleans crawled product listings into a product table, reshapes and prices
receipts, mines frequent item sets and association rules, ranks "bought
together" recommendations and builds sales, assortment and rule reports, all
as DataFrame jobs.
"""

__version__ = "0.1.0"
