"""Command line: run a job or a report.

    python -m paymart report mart_turnover --tables /data/tables [--show 20 | --out /lake/out]
    python -m paymart batch-cycle --tables /data/tables --root /lake [--run-date 2026-03-04 ...]
    python -m paymart snapshot --jdbc jdbc:postgresql://db/shop --root /lake
    python -m paymart backfill --servers kafka1:9092 --root /lake
    python -m paymart enrich-day --root /lake [--run-date 2026-03-04 ...]
    python -m paymart build-marts --root /lake
    python -m paymart update-marts --root /lake    (adds new lines only)
    python -m paymart land --tables /data/tables --root /lake         (runs until stopped)
    python -m paymart streaming-mart --tables /data/tables --root /lake  (runs until stopped)
    python -m paymart compact-landing --root /lake
    python -m paymart refill-landing --servers kafka1:9092 --root /lake
    python -m paymart erase-clients --people-id 17 --people-id 23 --root /lake

--tables is a folder with one Parquet file per input table
(payment_records.parquet, banks.parquet, ...).  --servers reads payments from
Kafka instead, and --jdbc the lookup tables from a database.  enrich-day reads
what snapshot and land have stored under the root.
"""

from __future__ import annotations

import argparse
import datetime as dt

from paymart.plans import insights, jobs, reports, storage, streams, upkeep
from paymart.plans.mart_updates import update_marts
from paymart.plans.tables import broker, table
from paymart.schemas import LOOKUP_TABLES
from paymart.session import build_session
from paymart.sources.broker import BrokerSource
from paymart.sources.filesystem import has_data
from paymart.sources.jdbc import read_tables
from paymart.sources.zones import read_snapshot
from paymart.streaming.card_mart import start_card_activity
from paymart.streaming.landing import start_landing

REPORT_MODULES = (reports, insights, storage, streams)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="paymart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["report", "batch-cycle", "snapshot", "backfill", "enrich-day", "build-marts", "update-marts", "land", "streaming-mart", "compact-landing", "refill-landing", "erase-clients"])
    parser.add_argument("name", nargs="?", help="report name, for the report command")
    parser.add_argument("--tables", help="folder of input tables")
    parser.add_argument("--servers", help="Kafka bootstrap servers; otherwise payment_records in --tables")
    parser.add_argument("--jdbc", help="database address of the lookup tables; otherwise those in --tables")
    parser.add_argument("--jdbc-driver", default="org.postgresql.Driver", help="driver class for --jdbc")
    parser.add_argument("--root", help="output root for jobs")
    parser.add_argument("--run-date", action="append", type=dt.date.fromisoformat, help="ingest date to enrich (repeatable)")
    parser.add_argument("--people-id", action="append", type=int, help="person whose payments to erase (repeatable)")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write a report as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    needs_records = args.command in ("batch-cycle", "backfill", "land", "streaming-mart", "refill-landing")
    if args.command == "report" and not args.tables or needs_records and not (args.tables or args.servers):
        parser.error("name the input: --tables or --servers")
    if args.command in ("batch-cycle", "snapshot") and not (args.tables or args.jdbc):
        parser.error("name the lookup tables: --tables or --jdbc")
    if args.command != "report" and not args.root:
        parser.error("name the output: --root")
    if args.command == "erase-clients" and not args.people_id:
        parser.error("name the people: --people-id")

    spark = build_session("paymart")
    source = BrokerSource(servers=args.servers) if args.servers else broker(args.tables) if args.tables else None

    def dimensions():
        if args.jdbc:
            return read_tables(spark, args.jdbc, list(LOOKUP_TABLES), {"driver": args.jdbc_driver})
        return {name: table(spark, args.tables, name) for name in LOOKUP_TABLES}

    raw_zone, enriched = f"{args.root}/raw/kafka_transactions", f"{args.root}/clean/enriched_transactions"
    card_activity = f"{args.root}/marts/card_activity_streaming"
    if args.command == "report":
        df = _report(args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "batch-cycle":
        jobs.batch_cycle(spark, source, dimensions(), args.root, run_dates=args.run_date).show(truncate=False)
    elif args.command == "snapshot":
        jobs.snapshot_dimensions(spark, dimensions(), f"{args.root}/raw").show(truncate=False)
    elif args.command == "backfill":
        print(jobs.backfill(spark, source, f"{args.root}/clean/line_items").count(), "lines")
    elif args.command == "enrich-day":
        lookups = {name: read_snapshot(spark, f"{args.root}/raw", name) for name in ("banks", "organizations", "mcc")}
        for day in sorted(set(args.run_date or jobs.default_run_dates())):
            print(day, jobs.enrich_day(spark, raw_zone, lookups, enriched, day).count(), "new lines")
    elif args.command == "build-marts":
        jobs.build_marts(spark, enriched, f"{args.root}/marts").show(truncate=False)
    elif args.command == "update-marts":
        update_marts(spark, enriched, f"{args.root}/marts").show(truncate=False)
    elif args.command == "land":
        start_landing(spark, source, raw_zone, f"{args.root}/checkpoints/landing").awaitTermination()
    elif args.command == "compact-landing":
        upkeep.compact_archive(spark, raw_zone).orderBy("kafka_date", "kafka_hour").show(args.show)
    elif args.command == "refill-landing":
        upkeep.refill_archive(spark, source, raw_zone).orderBy("topic", "partition").show(args.show)
    elif args.command == "erase-clients":
        people = spark.createDataFrame([(i,) for i in args.people_id], "people_id long")
        given = {"card_activity": card_activity, "line_items": f"{args.root}/clean/line_items", "marts": f"{args.root}/marts"}
        stored = {name: folder for name, folder in given.items() if has_data(spark, folder)}
        upkeep.erase_clients(spark, read_snapshot(spark, f"{args.root}/raw", "cards"), people, raw_zone, enriched, **stored).orderBy("dataset", "day").show(args.show)
    else:
        start_card_activity(spark, source, card_activity, f"{args.root}/checkpoints/card_activity").awaitTermination()


if __name__ == "__main__":
    main()
