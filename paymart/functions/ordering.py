"""Pick one deterministic survivor per key.

A plain dropDuplicates keeps an arbitrary row.  `first_by` keeps the first
row in a stated column order (ascending, nulls last) with row_number() = 1;
Spark plans this as a group limit applied on each input partition before the
shuffle and again after it, so a hot key sends at most one row per input
partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_by(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct key (nulls equal): the first when sorted by `order`.

    Every column of `order` sorts ascending with nulls last; strings compare by
    code point.  Rows equal in the key and in every `order` column are
    interchangeable.  Columns outside `key` and `order` are dropped.
    """
    key = list(key)
    order = list(order)
    ranked = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        df.select(*key, *order)
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
