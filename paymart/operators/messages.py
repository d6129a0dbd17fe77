"""From broker records to flat basket line items.

Each step is a DataFrame -> DataFrame function that works the same on a
bounded table and on a stream.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from paymart.functions.timefns import parse_event_time, utc_date, utc_hour
from paymart.schemas import MESSAGE, MESSAGE_FIELDS


def decode_envelope(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic, partition, offset; the record time as kafka_timestamp."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    )


def add_ingest_partitions(df: DataFrame, ts: str = "kafka_timestamp") -> DataFrame:
    """Add kafka_date and kafka_hour, the UTC date and hour of the record time."""
    return df.withColumns({"kafka_date": utc_date(F.col(ts)), "kafka_hour": utc_hour(F.col(ts))})


def filter_ingest_day(landed: DataFrame, run_date) -> DataFrame:
    """Landed records of one ingest date.  On a partitioned raw zone this prunes folders."""
    return landed.where(F.col("kafka_date") == F.lit(run_date))


#: JSON as the standard has it: double quotes only, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


#: Closes the list that a payload is read in; a payload never holds it.
END_MARK = "\u0001end"


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` applied to a value that may be costly and is needed several times."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def message_struct(value: Column) -> Column:
    """The payment message parsed against the declared ten-field layout.

    Field names match case-sensitively, unknown fields are ignored, and a value
    whose JSON type does not fit its field is null.  A payload that is not
    exactly one JSON object gives null: the text is read as the first of two
    list elements, and the second must be the end mark.  Anything after the
    object thus shows up as a further element, as an error, or, where it closes
    the list early, by the missing mark.
    """
    end = json.dumps({"transaction": END_MARK})
    listed = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit(f",{end}]")), ArrayType(MESSAGE), STRICT_JSON)
    return computed_once(listed, lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1))["transaction"] == END_MARK), found[0]))


def present(value: Column) -> Column:
    """A generator yielding `value` once when it is not null and nothing otherwise.

    Selecting it keeps only the rows where an expensive derived value (such
    as a field of the parsed payload) exists, computing it once.  A filter on
    the derived column would instead be pushed below its computation and
    evaluate it twice.
    """
    return F.explode(F.array_compact(F.array(value)))


def parse_messages(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The ten typed message fields of each record, next to the `keep` columns."""
    return df.select(*keep, message_struct(F.col(value)).alias("_m")).select(
        *keep, *[F.col(f"_m.{name}").alias(name) for name in MESSAGE_FIELDS]
    )


def explode_basket(parsed: DataFrame, keep: Sequence[str] = ("transaction",)) -> DataFrame:
    """One row per basket element as `purchase`.

    Empty, null or missing baskets give no rows; a JSON null element gives a
    row whose purchase is null.
    """
    return basket_elements(parsed, "orders", keep).withColumnRenamed("_p", "purchase")


def basket_elements(df: DataFrame, orders, keep: Sequence[str]) -> DataFrame:
    """One row per element of the `orders` array as `_p`, null elements included.

    posexplode_outer plus a non-null index filter yields the same rows as
    explode, but keeps Catalyst from inferring a size(orders) > 0 filter that
    would parse every JSON payload two more times.
    """
    return (
        df.select(*keep, F.posexplode_outer(orders).alias("_i", "_p"))
        .where(F.col("_i").isNotNull())
        .drop("_i")
    )


def _line_columns(m: str, p: str) -> list[Column]:
    return [
        F.col(f"{m}.transaction").alias("transaction_id"),
        parse_event_time(F.col(f"{m}.transaction_time")).alias("transaction_timestamp"),
        F.col(f"{m}.card").alias("card_number"),
        F.col(f"{m}.card_bank").alias("bank_name"),
        F.col(f"{m}.payment_system").alias("payment_system"),
        F.col(f"{m}.market_data.market").alias("organization_id"),
        F.col(f"{m}.market_data.name_market").alias("organization_name"),
        F.col(f"{m}.market_data.mcc").try_cast("smallint").alias("mcc"),
        F.col(f"{m}.market_data.address").alias("address"),
        F.col(f"{p}.position").alias("position"),
        F.col(f"{p}.cost").alias("price"),
        F.col(f"{p}.category").alias("category"),
        F.col(f"{p}.barcode").alias("barcode"),
        F.col(f"{p}.type").alias("type"),
    ]


def line_items(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """The 14 line-item columns: one row per basket element of each payload.

    Codes outside the SMALLINT range and unreadable event times become null;
    text is kept exactly.  The acquirer, terminal id and IMEI are dropped.
    `keep` carries envelope columns (such as kafka_date) along.  The event
    time is read once per message, before the basket is exploded.
    """
    parsed = df.select(*keep, message_struct(F.col(value)).alias("_m"))
    parsed = parsed.withColumn("_ts", parse_event_time(F.col("_m.transaction_time")))
    exploded = basket_elements(parsed, "_m.orders", [*keep, "_m", "_ts"])
    columns = _line_columns("_m", "_p")
    columns[1] = F.col("_ts").alias("transaction_timestamp")
    return exploded.select(*keep, *columns)


def timed_line_items(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Line items of the messages whose event time is readable, for event-time windows.

    The same rows as `line_items` without the lines whose
    transaction_timestamp is null.  Untimed messages explode an empty basket
    instead of being filtered, and the timestamp column is declared non-null,
    so no null check is left for the optimizer to push below the JSON parse,
    where it would parse every payload a second time.
    """
    parsed = df.select(*keep, message_struct(F.col(value)).alias("_m"))
    parsed = parsed.withColumn("_ts", parse_event_time(F.col("_m.transaction_time")))
    timed_orders = F.when(F.col("_ts").isNotNull(), F.col("_m.orders"))
    exploded = basket_elements(parsed, timed_orders, [*keep, "_m", "_ts"])
    columns = _line_columns("_m", "_p")
    columns[1] = F.coalesce(F.col("_ts"), F.timestamp_micros(F.lit(0))).alias("transaction_timestamp")
    return exploded.select(*keep, *columns)


def add_event_date(lines: DataFrame) -> DataFrame:
    """Add transaction_date, the UTC date of the event time (null when that is null)."""
    return lines.withColumn("transaction_date", utc_date(F.col("transaction_timestamp")))


def assign_minute_window(lines: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Add window_start and window_end of the one-minute window [start, end) of each line.

    Lines without an event time have no window and are left out.
    """
    return (
        lines.where(F.col(ts).isNotNull())
        .withColumn("_w", F.window(ts, "1 minute"))
        .withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end")})
        .drop("_w")
    )
