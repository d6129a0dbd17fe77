"""Expected payments for each hour of the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.money import exact_price

#: Days after which a past day counts half, and how much more the same weekday counts.
HALF_LIFE, SAME_WEEKDAY = 7.0, 3.0


def forecast_payments(lines: DataFrame, day: dt.date | None = None, half_life: float = HALF_LIFE, same_weekday: float = SAME_WEEKDAY) -> DataFrame:
    """Payments and amount to expect per merchant category in each hour of `day`.

    `day` is by default the one after the latest payment.  The forecast is the
    mean of the same hour on all days before it, hours without payments
    included.  Recent days and days of the same weekday weigh more.
    `payments_high` lies two standard deviations above, for planning capacity.
    Returns mcc, hour, payments, payments_high and amount: 24 rows for each
    category seen, null included.  Lines without transaction or time are left out.
    """
    hour = F.date_trunc("hour", "transaction_timestamp").alias("at")
    known = lines.where("transaction_id is not null and transaction_timestamp is not null")
    hourly = known.groupBy("mcc", hour).agg(F.count_distinct("transaction_id").alias("payments"), F.sum(exact_price(F.col("price"))).cast("double").alias("amount")).checkpoint()
    first, last = hourly.agg(F.min(F.to_date("at")), F.max(F.to_date("at"))).first()
    day = day or (last or dt.date(1970, 1, 1)) + dt.timedelta(days=1)
    ages = range(1, (day - first).days + 1) if first else ()
    whole = sum(2 ** (-age / half_life) * (1 if age % 7 else same_weekday) for age in ages) or 1.0

    age = F.date_diff(F.lit(day), F.to_date("at"))
    weight = F.pow(F.lit(2.0), -age / half_life) * F.when(age % 7 == 0, same_weekday).otherwise(1.0) / whole
    past = hourly.where(age > 0).select("mcc", F.hour("at").alias("of_day"), weight.alias("weight"), F.col("payments").cast("double").alias("payments"), F.coalesce("amount", F.lit(0.0)).alias("amount"))
    none = past.select("mcc").distinct().select("mcc", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"), *[F.lit(0.0).alias(c) for c in ("weight", "payments", "amount")])
    mean = lambda column: F.sum(F.col("weight") * column)
    expected = past.unionByName(none).groupBy("mcc", "of_day").agg(mean(F.col("payments")).alias("payments"), mean(F.col("payments") ** 2).alias("square"), mean(F.col("amount")).alias("amount"))
    high = F.col("payments") + 2 * F.sqrt(F.greatest(F.col("square") - F.col("payments") ** 2, F.lit(0.0)))
    start = F.lit(day).cast("timestamp") + F.make_dt_interval(hours=F.col("of_day"))
    return expected.select("mcc", start.alias("hour"), "payments", high.alias("payments_high"), "amount")
