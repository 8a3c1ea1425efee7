"""Placement of documents in shards by a weighted hash tree.

The tree has regions, racks and shards. At each level a row draws one number per
child from a hash of its id, divides it by the child's weight, and
follows the smallest. A subtree weighs what its shards weigh together. As every draw
depends on the id and the child alone, a change of weights moves rows only into or out of
the subtrees whose weights change; a new region with one shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import kept, read

#: A tree is a shard's number with its weight, or a named list of subtrees.
Tree = tuple[int, float] | tuple[str, list["Tree"]]

#: Bytes a stored row takes besides its text.
ROW_BYTES = 8


def even_tree(shards: int, rack: int = 4, region: int = 12) -> Tree:
    """A tree of equal shards, ``rack`` of them to a rack and ``region`` to a region."""
    return ("", [(f"region{a}", [(f"rack{b}", [(s, 1.0) for s in range(b, min(b + rack, a + region, shards))])
                                 for b in range(a, min(a + region, shards), rack)])
                 for a in range(0, shards, region)])


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more region, which holds one new shard."""
    name, regions = tree
    return (name, [*regions, (f"region{shard}", [(f"rack{shard}", [(shard, weight)])])])


def tree_weight(tree: Tree) -> float:
    return sum(map(tree_weight, tree[1])) if isinstance(tree[1], list) else tree[1]


def place(tree: Tree, key: Column, path: str = "") -> Column:
    """The shard where rows with ``key`` end when they descend ``tree``."""
    name, below = tree
    if not isinstance(below, list):
        return F.lit(name)
    if len(below) == 1:
        return place(below[0], key, f"{path}/{name}")

    def draw(child: Tree) -> Column:
        # 52 bits of the hash as a number between 0 and 1, made exponential.
        part = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}/{child[0]}")), 12)
        return -F.log((part + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(tree_weight(child)))

    drawn = F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(i).alias("child"))
                                  for i, c in enumerate(below)]))["child"]
    if all(not isinstance(c[1], list) for c in below):
        return F.element_at(F.array(*[F.lit(c[0]) for c in below]), drawn + 1)
    chosen = F.when(F.lit(False), F.lit(0))
    for i, child in enumerate(below):
        chosen = chosen.when(drawn == i, place(child, key, f"{path}/{name}"))
    return chosen


def with_slots(rows: DataFrame, shard: str = "shard", run: int = 10_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    The rows are written first. Runs of ``run`` stored rows are numbered apart, and each
    starts where the runs before it end, so no task sorts a whole shard.
    """
    from pyspark.sql import Window

    stored = kept(rows, "shard-rows").withColumns({
        "_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    stored = stored.withColumn("_run", F.floor(F.col("_row") / run))
    counts = stored.groupBy(shard, "_file", "_run").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(shard).orderBy("_file", "_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_file", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(shard, "_file", "_run").orderBy("_row")
    numbered = stored.withColumn("_nth", F.row_number().over(within) - 1)
    return numbered.join(starts, [shard, "_file", "_run"]).select(
        *rows.columns, (F.col("_start") + F.col("_nth")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The shard and slot of each row of ``docs``, and its shard once there is one more.

    Rows with the same id, null included, share a shard. A null text counts as empty.
    """
    tree, key = even_tree(shards), F.col(id_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    placed = docs.select(
        key, (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), place(tree, key).cast("int").alias("shard"),
        place(with_new_region(tree, shards), key).cast("int").alias("grown_shard"))
    return with_slots(placed).select(id_col, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards."""
    return shard_documents(read(spark, data_dir, "documents"))
