"""UTC time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.text import ColumnOrName

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def period_start(moment: ColumnOrName, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bucket of length ``seconds``."""
    micros = F.unix_micros(moment)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_hour(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(moment, HOUR_SECONDS)


def utc_date(moment: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_seconds(period_start(moment, DAY_SECONDS)) / DAY_SECONDS).cast("int")
    )
