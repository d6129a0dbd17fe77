"""Sketch-based estimates with bounded error.

Both sketches merge partial results across partitions, so they are computed
with map-side partial aggregation and never hold a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the HyperLogLog sketch as a power of two.  Its relative standard
# error is 1.04 / sqrt(2 ** 12), so a 10% bound is six of them away.  A sketch
# of a few cards takes a few bytes and grows with their number.
DISTINCT_LOG_SIZE = 12

# Rank accuracy of the quantile sketch: the relative rank error is 1/accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cards_by_merchant_day(enriched: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Lines and an estimate of distinct non-null card numbers per merchant and event day."""
    return enriched.groupBy("organization_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("card_number", log_size)), F.lit(0)).alias("distinct_cards"),
    )


def approx_price_quantiles_by_mcc(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Priced lines and estimated median and 90th-percentile price per category code."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        enriched.where(F.col("price").isNotNull())
        .groupBy("mcc")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("mcc", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
