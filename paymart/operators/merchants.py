"""When merchants take payments: hours unlike the usual ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_DIFFERENCE = 3
SPREADS = 5.0


def unusual_hours(lines: DataFrame, least: int = LEAST_DIFFERENCE, spreads: float = SPREADS) -> DataFrame:
    """Hours in which a merchant took far more or far fewer payments than usual at that time of day.

    Payments are distinct transactions.  Every day from the first to the last of
    all lines counts, with 0 payments where a merchant had none.  `usual` is the
    median over the days and `spread` the median distance from it, which single
    odd days don't move.  An hour is unusual if it differs from `usual` by at
    least `least` payments and by more than `spreads` times `spread`.  Lines
    without merchant, transaction or time are left out.  Times of day at which a
    merchant never took a payment need no rows: they can't be unusual.
    """
    hour = F.date_trunc("hour", "transaction_timestamp")
    taken = (
        lines.where("organization_id is not null and transaction_id is not null and transaction_timestamp is not null")
        .select("organization_id", hour.alias("hour"), "transaction_id")
        .distinct()
        .groupBy("organization_id", "hour")
        .agg(F.count(F.lit(1)).alias("payments"))
        .checkpoint()
    )
    first, last = taken.agg(F.min(F.to_date("hour")), F.max(F.to_date("hour"))).first()
    if first is None:
        return taken.select("organization_id", "hour", "payments", F.lit(0.0).alias("usual"), F.lit(0.0).alias("spread"))
    days = F.sequence(F.lit(first), F.lit(last))
    at = F.hour("hour").alias("at")
    # One row of 0 payments for each day, to which the real ones are added.
    empty = taken.select("organization_id", at).distinct().select("organization_id", F.explode(F.transform(days, lambda d: d.cast("timestamp") + F.make_dt_interval(hours=F.col("at")))).alias("hour"), F.lit(0).cast("long").alias("payments"))
    every = taken.unionByName(empty).groupBy("organization_id", F.hour("hour").alias("at"), "hour").agg(F.sum("payments").alias("payments"))
    own = Window.partitionBy("organization_id", "at")
    usual = every.withColumn("usual", F.median("payments").over(own))
    measured = usual.withColumn("away", F.abs(F.col("payments") - F.col("usual"))).withColumn("spread", F.median("away").over(own))
    return measured.where((F.col("away") >= least) & (F.col("away") > spreads * F.col("spread"))).select("organization_id", "hour", "payments", "usual", "spread")
