"""Screens that tell most documents apart from a set of ids without a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A screen has this many blocks of 32,768 bits: 8 MB, whatever the number of ids.
BLOCKS = 2_048


def id_screen(ids: DataFrame, id_col: str) -> Column:
    """A condition on the column ``id_col`` of other tables: false for ids that are surely
    not among ``ids``, true for all that are and for some others. An exact join of what
    passes then shuffles little. The screen fills up with very many ids: more passes,
    and results stay the same. Null ids pass."""
    bits = BLOCKS * 32_768
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(bits))
    places = ids.select(place(F.col(id_col)).alias("place")).distinct()
    blocks = places.groupBy(F.floor(F.col("place") / 32_768).alias("block")).agg(
        F.bitmap_construct_agg(F.col("place") % 32_768).alias("bits")
    )
    screen = np.zeros((BLOCKS, 4_096), np.uint8)
    for block, found in blocks.collect():
        screen[block] = np.frombuffer(bytes(found), np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(screen.ravel())

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return passes(place(F.col(id_col))) | F.col(id_col).isNull()
