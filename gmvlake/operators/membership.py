"""Leave out rows that a later join or window would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each key. With one row for each key about a fifth of the other rows stay.
_BITS_PER_KEY = 4
#: Bits in one value of Spark's bitmap functions.
_BITMAP = 32_768
#: A filter of at most 128 MB: it goes to every executor.
_MOST_BITS = 1 << 30


def possibly_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is in ``keys``, and some others.

    The hashes of all keys are marked in bitmaps, which are broadcast, so ``rows`` are not shuffled and no
    row of a key is lost. Keys may repeat; ``keys`` is read twice, first to count it.
    """
    bits = min(max(_BITS_PER_KEY * keys.count(), _BITMAP), _MOST_BITS)
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    marks = (keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks")))
    at = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.col("_bucket") == F.bitmap_bucket_number("_place")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.withColumn("_place", place).join(F.broadcast(marks), marked, "left_semi").drop("_place")
