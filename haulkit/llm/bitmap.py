"""Sets of keys as a bitmap of fixed size, to drop rows before they are shuffled.

The bitmap holds one bit for each remainder of a key.  A key whose bit is missing is
surely not in the set; the others have to be joined still.  With many more keys than
bits the bitmap lets most rows pass, which costs time but no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, whatever the number of keys: 8 MiB.
SLOTS = 2 ** 26
#: Bytes of each of its parts, as Spark builds them.
PART_BYTES = 2 ** 12


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(SLOTS)) + 1


def bitmap(keys: DataFrame, key: str) -> DataFrame:
    """(part, bits): the parts of the bitmap of ``keys`` that have a bit set, numbered from 1; 2,048 at most."""
    slot = _slot(F.col(key))
    return (keys.groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))


def _bit(bits: str, place: Column) -> Column:
    """Whether ``bits`` has the bit of that place."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    return byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("long")) != 0


def possible(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` without most of those whose long ``key`` is not in ``keys``, a table with the same column."""
    slot = _slot(F.col(key))
    parts = F.broadcast(bitmap(keys, key).toDF("_part", "_bits"))  # 8 MiB at most
    return (rows.join(parts, F.bitmap_bucket_number(slot) == F.col("_part"))
            .filter(_bit("_bits", F.bitmap_bit_position(slot))).drop("_part", "_bits"))


def marked(rows: DataFrame, key: str, keys: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a column ``mark``: false only if the long ``key`` is surely not in ``keys``."""
    slot = _slot(F.col(key))
    parts = F.broadcast(bitmap(keys, key).toDF("_part", "_bits"))  # 8 MiB at most
    return (rows.join(parts, F.bitmap_bucket_number(slot) == F.col("_part"), "left")
            .withColumn(mark, F.coalesce(_bit("_bits", F.bitmap_bit_position(slot)), F.lit(False))).drop("_part", "_bits"))
