"""How the prices of the same products move from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def category_price_index(lines: DataFrame) -> DataFrame:
    """A chained price index for each product category: 100 on its first day.

    Each day is compared with the category's previous day with sales, over the
    products sold on both (`matched`).  A product's price is the mean of its
    lines' prices.  `change` is the weighted geometric mean of the price ratios;
    a product's weight is its mean share in these products' turnover on the two
    days (a Tornqvist index), so neither new products nor a different mix of
    sales moves it.  Without common products the index stays.  Lines without
    product, category, time or a price above 0 are left out.
    """
    sold = lines.where("position is not null and category is not null and transaction_timestamp is not null and price > 0 and not isnan(price)")
    products = sold.groupBy("category", "position", F.to_date("transaction_timestamp").alias("day")).agg(F.avg("price").alias("price"), F.sum("price").alias("turnover")).checkpoint()
    in_category = Window.partitionBy("category").orderBy("day")
    days = products.select("category", "day").distinct().withColumn("before", F.lag("day").over(in_category))
    own = Window.partitionBy("category", "position").orderBy("day")
    earlier = [F.lag(c).over(own).alias(f"{c}_before") for c in ("day", "price", "turnover")]
    both = products.select("*", *earlier).join(days, ["category", "day"])
    same = F.col("day_before") == F.col("before")
    ratio = F.ln(F.col("price") / F.col("price_before"))
    mean = lambda weight: F.sum(F.when(same, F.col(weight) * ratio)) / F.sum(F.when(same, F.col(weight)))
    change = F.exp((mean("turnover") + mean("turnover_before")) / 2)
    changes = both.groupBy("category", "day").agg(F.count_if(same).alias("matched"), F.coalesce(change, F.lit(1.0)).alias("change"))
    return changes.withColumn("price_index", 100 * F.product("change").over(in_category))
