"""The order in which clients buy from product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.clients import card_clients

LEAST_PERCENT = 5


def client_purchases(lines: DataFrame, cards: DataFrame, people: DataFrame) -> DataFrame:
    """Client, category and time of each line that has all three, once each."""
    timed = lines.where("category is not null and transaction_timestamp is not null").select("card_number", "category", F.col("transaction_timestamp").alias("at"))
    return timed.join(card_clients(cards, people), "card_number").select("client_id", "category", "at").distinct()


def purchase_sequences(purchases: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Lists of two or three categories that at least `least_percent` of all clients buy from in this order.

    `purchases` holds client_id, category and at.  A client follows a list with
    purchases at strictly rising times; others may lie between.  Returns
    category_1 to category_3 (null in a list of two), clients and confidence:
    the share of them among the clients who follow the list without its end.

    It is enough to know, for each client, when a list can be completed first:
    the earliest purchase of the next category after that completes the longer
    list.  Lists of three extend only those of two that are frequent, since no
    longer list has more clients than its beginning.
    """
    purchases = purchases.checkpoint()
    needed = purchases.select("client_id").distinct().count() * least_percent
    frequent = lambda counted: counted.where(F.col("clients") * 100 >= needed)

    starts = purchases.groupBy("client_id", F.col("category").alias("category_1")).agg(F.min("at").alias("done"))
    one = starts.groupBy("category_1").agg(F.count(F.lit(1)).alias("before"))
    later = lambda begun, name: begun.join(purchases.withColumnRenamed("category", name), "client_id").where("at > done").groupBy("client_id", *begun.drop("client_id", "done").columns, name).agg(F.min("at").alias("done"))

    pairs = later(starts, "category_2").checkpoint()
    two = frequent(pairs.groupBy("category_1", "category_2").agg(F.count(F.lit(1)).alias("clients"))).checkpoint()
    # Each client's last purchase of a category tells whether the category can end a list.
    ends = purchases.groupBy("client_id", F.col("category").alias("category_3")).agg(F.max("at").alias("last"))
    begun = pairs.join(two.select("category_1", "category_2"), ["category_1", "category_2"])
    three = frequent(begun.join(ends, "client_id").where("last > done").groupBy("category_1", "category_2", "category_3").agg(F.count(F.lit(1)).alias("clients")))

    columns = ["category_1", "category_2", "category_3", "clients", (F.col("clients") / F.col("before")).alias("confidence")]
    short = two.join(one, "category_1").withColumn("category_3", F.lit(None).cast("string")).select(*columns)
    long = three.join(two.withColumnRenamed("clients", "before"), ["category_1", "category_2"]).select(*columns)
    return short.unionByName(long)
