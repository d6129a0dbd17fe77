"""Bringing the published marts up to date from new lines alone.

Under `<root>/totals` each update writes a new version: the unrounded totals of
every group of each mart, and then the list of the enriched files they cover.  A
version counts once that list is complete.  The next update adds only files that
are not on the list, so a stopped update, run again, neither loses nor doubles a
line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.operators import marts
from paymart.plans.jobs import MARTS_DATABASE
from paymart.schemas import ENRICHED
from paymart.session import configure
from paymart.sinks.catalog import publish_mart
from paymart.sources.filesystem import file_system, has_data
from paymart.sources.rewrites import current_files, read_rewritten

#: For each mart, how to total lines and how to turn totals into its rows.
BUILDERS = {
    "turnover": (marts.turnover_totals, marts.finish_turnover),
    "top_products": (marts.product_line_totals, marts.finish_top_products),
    "card_activity": (marts.card_totals, marts.finish_card_activity),
}


def _newest(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version."""
    if not has_data(spark, folder):
        return None
    files, at = file_system(spark, folder)
    found = [str(x.getPath()) for x in files.listStatus(at)]
    return max((x for x in found if has_data(spark, f"{x}/files/_SUCCESS")), key=lambda x: x.rsplit("/", 1)[-1], default=None)


def update_marts(spark: SparkSession, enriched: str, root: str, database: str = MARTS_DATABASE) -> DataFrame:
    """Add the enriched lines stored since the last update to the three marts and publish them.

    The marts equal those that `build_marts` makes of the whole history.  Each
    stays readable until its new version is complete.  If files that were added
    before have been rewritten since, as after an erasure, the totals start anew
    from the whole table.  Run one update at a time.

    Returns for each mart lines_added, groups_added (groups that are new) and
    groups_changed (earlier groups with new lines).
    """
    configure(spark)
    folder = f"{root.rstrip('/')}/totals"
    files, version = current_files(spark, enriched, ENRICHED), _newest(spark, folder)
    covered = {r[0] for r in spark.read.parquet(f"{version}/files").collect()} if version else set()
    if not covered <= files:
        version, covered = None, set()
    fresh = read_rewritten(spark, enriched, ENRICHED, only=files - covered) if files - covered else spark.createDataFrame([], ENRICHED)

    newest = _newest(spark, folder)
    number = int(newest.rsplit("/", 1)[-1].split("-")[0]) + 1 if newest else 0
    path = f"{folder}/{number:010d}-{uuid.uuid4().hex[:8]}"
    reports = []
    for mart, (total, _) in BUILDERS.items():
        added = total(fresh).withColumn("_added", F.col("transaction_count"))
        if version:
            added = added.unionByName(spark.read.parquet(f"{version}/{mart}").withColumn("_added", F.lit(0).cast("long")))
        marts.add_totals(added).write.parquet(f"{path}/{mart}")
        new = F.col("_added") == F.col("transaction_count")
        reports.append(
            spark.read.parquet(f"{path}/{mart}").where("_added > 0").agg(
                F.coalesce(F.sum("_added"), F.lit(0)).cast("long").alias("lines_added"), F.count_if(new).alias("groups_added"), F.count_if(~new).alias("groups_changed")
            ).select(F.lit(mart).alias("mart"), "lines_added", "groups_added", "groups_changed")
        )
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(f"{path}/files")
    for mart, (_, finish) in BUILDERS.items():
        publish_mart(spark, finish(spark.read.parquet(f"{path}/{mart}")), database, mart, root)
    return reports[0].unionByName(reports[1]).unionByName(reports[2])
