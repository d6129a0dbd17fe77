"""Money rules.

Prices arrive as doubles.  Each is taken as a decimal rounded to 4 places
and summed exactly, so totals do not depend on the order in which partial
sums are merged; results are rounded half up to 2 places and returned as
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE = T.DecimalType(38, 4)


def exact_price(price: Column) -> Column:
    """A price as a decimal with 4 places (half up)."""
    return price.try_cast(PRICE)


def money_total(price: Column) -> Column:
    """Aggregate: exact sum of the non-null prices, null when there are none."""
    return F.sum(exact_price(price))


def to_money(total: Column) -> Column:
    """Round an exact amount half up to 2 places and return a double."""
    return F.round(total, 2).cast("double")


def money_mean(total: Column, priced: Column) -> Column:
    """Exact total divided by the number of priced lines, half up to 2 places.

    The total is narrowed to 28 digits before dividing so that Spark keeps 14
    fractional digits in the quotient, which makes the final rounding exact for
    any realistic group size.
    """
    quotient = total.cast(T.DecimalType(28, 4)) / F.nullif(priced, F.lit(0)).cast(T.DecimalType(20, 0))
    return F.round(quotient, 2).cast("double")
