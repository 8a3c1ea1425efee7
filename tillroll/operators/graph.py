"""Co-purchase graph between products of the same shop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold

BROADCAST_ROWS = 2_000_000


def copurchase_edges(products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Undirected edges ``(platform, src, dst)``, each link in both directions once.

    Within a shop each related name resolves to the product whose folded
    name equals it; when several share a folded name the largest product id
    wins. Unresolved names and self-links are dropped. The name index has one
    row per product and is broadcast only when its counted size allows.
    """
    index = (products.select("platform", fold(F.col("product_name")).alias("name"), "product_id")
             .groupBy("platform", "name").agg(F.max("product_id").alias("dst")))
    rows = product_rows if product_rows is not None else BROADCAST_ROWS + 1
    if rows <= BROADCAST_ROWS:
        index = F.broadcast(index)
    wanted = products.select("platform", F.col("product_id").alias("src"),
                             F.explode("frequently_bought").alias("related"))
    links = (wanted.select("platform", "src", fold(F.col("related")).alias("name"))
             .join(index, ["platform", "name"]).where(F.col("src") != F.col("dst"))
             .select("platform", "src", "dst"))
    both = links.select("platform", F.inline(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))
    return both.distinct()
