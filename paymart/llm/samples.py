"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, total: int | None = None, id_column: str = "doc_id") -> DataFrame:
    """About `per_label` rows of each label, or about `total` rows of all labels alike.

    Rows are chosen by a hash of their id, so the choice doesn't depend on how
    the table is stored.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    all_rows = sum(counts.values())
    shares = [(k, min(1.0, total / all_rows if total else per_label / n)) for k, n in counts.items()]
    share = F.lit(0.0)
    for value, part in shares:
        share = F.when(F.col(label) == F.lit(value), F.lit(part)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1_000_000)) < share * 1_000_000)
