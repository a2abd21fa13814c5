"""Time-zone expressions. Stored times are UTC wall clocks without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_zone(zone: Column | str) -> Column:
    """The zone id when it is a known region id or a valid offset, else NULL.

    Converting with an unknown zone raises an error, so unknown zones are mapped to NULL
    first. Validity is tested inside the JVM by building one timestamp in that zone.
    """
    z = _col(zone)
    probe = F.try_make_timestamp(
        F.lit(2000), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), z
    )
    return F.when(probe.isNotNull(), z)


def utc_to_local(ts: Column | str, zone: Column | str) -> Column:
    """Convert a UTC wall-clock timestamp to the wall clock of ``zone`` (daylight saving applied).

    NULL when the zone is NULL or unknown.
    """
    return F.convert_timezone(F.lit("UTC"), valid_zone(zone), _col(ts).cast("timestamp_ntz"))


def utc_instant(ts: Column | str) -> Column:
    """A stored UTC wall clock as a TIMESTAMP instant, whatever the session time zone is."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(ts).cast("timestamp_ntz")).cast(
        "timestamp"
    )
