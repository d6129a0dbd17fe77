"""How cards are used: payments in two cities at once, and segments of similar cards."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.money import money_total, to_money
from paymart.functions.ordering import first_by
from paymart.functions.text import extract_city

JUMP_MINUTES = 60
SEGMENTS = 5
SEGMENT_STARTS = 5


def card_city_jumps(lines: DataFrame, minutes: int = JUMP_MINUTES) -> DataFrame:
    """Payments whose card also paid in another city at most `minutes` earlier or at the same time.

    A payment is a distinct card, transaction, time and city; lines without
    card, time or city are left out.  other_cities counts the other cities and
    last_elsewhere is the latest time in one of them.

    Time is cut into stretches of `minutes`, and each payment also joins the
    stretch after its own, so a card with very many payments is spread over
    many tasks.  Within a stretch one pass in time order is enough: a payment
    keeps its city open until the card pays there again or the time is over,
    so the number of open cities is a running sum.
    """
    payments = (
        lines.where("card_number is not null and transaction_timestamp is not null")
        .select("card_number", "transaction_id", "transaction_timestamp", F.trim(extract_city(F.col("address"))).alias("city"))
        .where("city <> ''")
        .distinct()
        .checkpoint()
    )
    reach = minutes * 60_000_000
    time = F.unix_micros("transaction_timestamp")
    visits = payments.select("card_number", "city", time.alias("at"), F.floor(time / reach).alias("own")).distinct()
    visits = visits.withColumn("stretch", F.explode(F.array(F.col("own"), F.col("own") + 1)))

    again = F.lead("at").over(Window.partitionBy("card_number", "stretch", "city").orderBy("at"))
    closed = F.least(F.col("at") + reach + 1, again)
    opened = F.struct("at", F.lit(1).alias("step"), F.col("city").alias("city"))
    ended = F.struct(closed.alias("at"), F.lit(-1).alias("step"), F.lit(None).cast("string").alias("city"))
    steps = visits.select("card_number", "stretch", "own", F.array(opened, ended).alias("steps")).select("card_number", "stretch", "own", F.explode("steps").alias("s"))
    moments = steps.groupBy("card_number", "stretch", F.col("s.at").alias("at")).agg(
        F.sum("s.step").alias("step"),
        F.min("s.city").alias("low"),
        F.max("s.city").alias("high"),
        F.max(F.when(F.col("s.city").isNotNull(), F.col("own"))).alias("own"),
    )

    in_time = Window.partitionBy("card_number", "stretch").orderBy("at")
    so_far, before = in_time.rowsBetween(Window.unboundedPreceding, 0), in_time.rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(F.col("low").isNotNull(), F.struct("at", "low", "high")), ignorenulls=True).over(before)
    moments = moments.withColumn("open", F.sum("step").over(so_far)).withColumn("last", last)
    # In a run of visits to one city, the last time elsewhere is the visit before the run.
    moved = F.when(F.col("low").isNotNull() & ((F.col("last.low") != F.col("low")) | (F.col("last.high") != F.col("low"))), F.col("last.at"))
    moments = moments.withColumn("moved", moved).withColumn("before", F.last("moved", ignorenulls=True).over(so_far))
    jumps = moments.where("low is not null and own = stretch and open > 1").select(
        "card_number",
        F.timestamp_micros("at").alias("transaction_timestamp"),
        (F.col("open") - 1).alias("other_cities"),
        F.timestamp_micros(F.when(F.col("low") != F.col("high"), F.col("at")).otherwise(F.col("before"))).alias("last_elsewhere"),
    )
    return payments.join(jumps, ["card_number", "transaction_timestamp"]).select(
        "card_number", "transaction_id", "transaction_timestamp", "city", "other_cities", "last_elsewhere"
    )


def segment_cards(lines: DataFrame, segments: int = SEGMENTS, starts: int = SEGMENT_STARTS) -> DataFrame:
    """Cards in groups of similar use: number of payments, total and time of the last one.

    Amounts and numbers are compared on a logarithmic scale, and all three
    measures are scaled to equal weight, then grouped by k-means.  Of `starts`
    runs from different starting points the closest grouping counts.  Cards
    without any event time are left out.  With fewer different cards than
    segments, some segments stay empty.
    """
    cards = (
        lines.where("card_number is not null")
        .groupBy("card_number")
        .agg(F.count_distinct("transaction_id").alias("payments"), money_total(F.col("price")).alias("_total"), F.max("transaction_timestamp").alias("last_transaction"))
        .where("last_transaction is not null")
        .select("card_number", "payments", F.coalesce(to_money(F.col("_total")), F.lit(0.0)).alias("total_amount"), "last_transaction")
    )
    measures = {
        "often": F.log1p("payments"),
        "much": F.log1p(F.greatest("total_amount", F.lit(0.0))),
        "recent": F.unix_micros("last_transaction") / 86_400_000_000,
    }
    cards = cards.select("*", *[value.alias(name) for name, value in measures.items()]).checkpoint()
    spread = cards.agg(*[f(n).alias(f"{n}_{k}") for n in measures for k, f in (("mean", F.mean), ("std", F.stddev_pop))]).first()
    if spread["often_mean"] is None:
        return cards.select("card_number", "payments", "total_amount", "last_transaction", F.lit(0).alias("segment"))
    scaled = [((F.col(n) - spread[f"{n}_mean"]) / spread[f"{n}_std"] if spread[f"{n}_std"] > 1e-9 else F.lit(0.0)).alias(n) for n in measures]
    points = VectorAssembler(inputCols=list(measures), outputCol="point").transform(cards.select("card_number", "payments", "total_amount", "last_transaction", *scaled)).persist()
    try:
        fitted = [KMeans(k=segments, maxIter=100, tol=1e-5, seed=seed, featuresCol="point", predictionCol="segment").fit(points) for seed in range(starts)]
    finally:
        points.unpersist()
    best = min(fitted, key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost))
    return best.transform(points).select("card_number", "payments", "total_amount", "last_transaction", "segment")


def common_purchase_points(lines: DataFrame, cards: DataFrame) -> DataFrame:
    """Merchants where blocked cards had paid, and how far their number lies above chance.

    Card data stolen at one merchant is misused elsewhere, so the cards blocked
    later have that merchant in common.  A card counts once per merchant.  With
    `share` as the blocked part of all cards that paid anywhere, a merchant of n
    cards is expected to have n * share blocked ones; z_score gives the distance
    in standard deviations (null if every card is blocked).  Only cards of the
    card lookup count; of several rows for one number, that with the smallest id.
    """
    known = first_by(cards.where("card_number is not null"), ["card_number"], ["id", "status"])
    known = known.select("card_number", F.coalesce(F.col("status") == "blocked", F.lit(False)).alias("blocked"))
    visits = lines.where("organization_id is not null").select("organization_id", "card_number").distinct().join(known, "card_number").checkpoint()
    every, blocked = visits.select("card_number", "blocked").distinct().agg(F.count(F.lit(1)), F.count_if("blocked")).first()
    share = blocked / every if every else 0.0
    merchants = visits.groupBy("organization_id").agg(F.count(F.lit(1)).alias("cards"), F.count_if("blocked").alias("blocked_cards")).where("blocked_cards > 0")
    spread = F.sqrt(F.col("expected") * F.lit(1 - share))
    return merchants.withColumn("expected", F.col("cards") * F.lit(share)).withColumn("z_score", F.try_divide(F.col("blocked_cards") - F.col("expected"), spread))
