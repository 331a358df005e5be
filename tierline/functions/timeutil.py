"""Time helpers that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Open type-2 versions end at this instant.
SENTINEL_END = "9999-12-31 00:00:00"


def sentinel_end() -> Column:
    return F.to_timestamp_ntz(F.lit(SENTINEL_END))


def _zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_wallclock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit(_zone()), F.lit("UTC"), ts.cast("timestamp_ntz"))


def wallclock_in(ts: Column, zone: str) -> Column:
    """An instant (TIMESTAMP) as wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit(_zone()), F.lit(zone), ts.cast("timestamp_ntz"))


def instant_of_utc(ntz: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ as an instant (TIMESTAMP)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(_zone()), ntz).cast("timestamp")
