"""Choose rows by number without moving them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 15  # a bitmap covers 2 ** 15 numbers


def where_listed(df: DataFrame, number: Column, listed: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``number`` is in the only column of ``listed``; numbers are 0 or more.

    A join would shuffle ``df`` with all its texts.  Instead the listed numbers are
    broadcast as bitmaps, one bit for every number of the stretches that hold any.
    """
    low = F.lit((1 << _SPAN) - 1)
    one = F.col(listed.columns[0])
    bits = listed.where(one.isNotNull()).select(F.shiftright(one, _SPAN).alias("span"), one.bitwiseAND(low).alias("bit")).groupBy("span").agg(
        F.bitmap_construct_agg("bit").alias("bits"))
    bit = number.bitwiseAND(low).cast("int")
    byte = F.conv(F.hex(F.substring(bits["bits"], F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (df.join(F.broadcast(bits), F.shiftright(number, _SPAN) == bits["span"])
            .where(F.getbit(byte, bit.bitwiseAND(F.lit(7))) == 1).select([df[c] for c in df.columns]))
