"""Date expressions, all native Spark (no Python in the row path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day, month (one or two digits each) and four-digit year, each separator / - or ., or exactly eight digits;
# white space around them and one line end after them do not count
_ANY = r"(?s)^\s*(?:([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]|([0-9]{2})([0-9]{2}))([0-9]{4})\s*$.*"
# how nearly all dates are written; their parts are found by position, without groups
_USUAL = r"^[0-9]{2}/[0-9]{2}/[1-9][0-9]{3}$"


def parse_day_month_year(text: Column) -> Column:
    """Parse statement date text written day first.

    Surrounding white space is ignored. Accepted: ``d/m/yyyy`` with one or two
    digit day and month and any of ``/``, ``-``, ``.`` as separators, or exactly
    eight digits ``ddmmyyyy``. Impossible calendar dates (``31/02/2024``), other
    text, empty text and NULL give NULL instead of failing the job.
    """
    # one short expression: Java does not compile methods of more than 8,000 bytes of code
    usual = F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    other = F.when(text.rlike(_ANY), F.regexp_replace(text, _ANY, "$5-$2$4-$1$3"))
    return F.when(text.rlike(_USUAL), usual).otherwise(other).try_cast("date")


def lookback_date(op_date: Column) -> Column:
    """Previous business day by a fixed weekday rule, no holiday calendar.

    Tuesday to Friday look back one day; Saturday, Sunday and Monday look back
    three, so Saturday looks back to Wednesday and Sunday to Thursday.
    """
    # dayofweek: Sunday = 1 ... Saturday = 7
    back = F.when(F.dayofweek(op_date).between(3, 6), F.lit(1)).otherwise(F.lit(3))
    return F.date_sub(op_date, back)


def month_start(day: Column) -> Column:
    """First day of the calendar month of ``day``; NULL stays NULL."""
    return F.trunc(day, "month")
