"""Bloom filters as small tables of bitmaps, built and tested by Spark expressions.

A value has one block of 32,768 bits and two bits there. The filter has at most ``blocks`` rows of
4 KB, whatever the input, so it can be broadcast. One that is too small for its
input lets more values through; it never misses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import free_name, kept

#: Bits in one block: what Spark's bitmap functions hold in one value.
BLOCK_BITS = 32768
#: Blocks in a filter: 16 MB at most.
BLOCKS = 4096


def _places(value: Column, blocks: int) -> tuple[Column, list[Column]]:
    bits = [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(BLOCK_BITS)) for i in (1, 2)]
    return F.pmod(F.xxhash64(value), F.lit(blocks)), bits


def bits_of(rows: DataFrame, column: str, repeated: bool = False, blocks: int = BLOCKS) -> DataFrame:
    """The filter of the values in ``column``; with ``repeated``, only of bits that two or more rows set."""
    block, bits = _places(F.col(column), blocks)
    found = rows.select(block.alias("block"), F.explode(F.array(*bits)).alias("bit"))
    if repeated:
        found = found.groupBy("block", "bit").count().where("count > 1")
    return found.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def with_hit(rows: DataFrame, column: str, bits: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """``rows`` with a boolean ``flag``, false where ``column`` has no value of the filter."""
    block, places = _places(F.col(column), blocks)
    names = [free_name(rows.columns, n) for n in ("filter_block", "filter_bits")]

    def is_set(bit: Column) -> Column:
        byte = F.substr(F.col(names[1]), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
        masks = F.array(*[F.lit(1 << i) for i in range(8)])
        return F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(F.element_at(masks, (bit % 8 + 1).cast("int"))) != 0

    hit = F.coalesce(is_set(places[0]) & is_set(places[1]), F.lit(False))
    joined = rows.join(F.broadcast(bits.toDF(*names)), block == F.col(names[0]), "left")
    return joined.withColumn(flag, hit).drop(*names)


def without(rows: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``rows`` less those whose ``column`` is in the one column of ``gone``.

    Only rows that the filter can't clear are shuffled. Rows with a null there stay.
    """
    flag, value = free_name(rows.columns, "hit"), free_name(rows.columns, "gone")
    gone = kept(gone.toDF(value), "removed-values")
    marked = with_hit(rows, column, kept(bits_of(gone, value), "removed-bits"), flag)
    unsure = marked.where(flag).join(gone, F.col(column) == F.col(value), "left_anti")
    return marked.where(~F.col(flag)).unionByName(unsure).select(rows.columns)
