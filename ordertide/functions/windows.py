"""Tumbling event-time windows aligned to 1970-01-01 00:00:00."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schema import WINDOW


def window_start(ts: str | Column, size: str = WINDOW) -> Column:
    """Start of the tumbling window holding ``ts``.

    ``F.window`` floors to a multiple of ``size`` since the epoch, also for
    times before 1970, and keeps the input type: a ``timestamp_ntz`` column
    gives ``timestamp_ntz`` bounds, a ``timestamp`` column ``timestamp`` bounds.
    """
    return F.window(ts, size).start


def window_bounds(ts: str | Column, size: str = WINDOW) -> Column:
    """The ``window`` struct (``start``, ``end``); the window is ``[start, end)``."""
    return F.window(ts, size)


def wall_time(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, independent of any time zone.

    ``F.lit(datetime)`` makes an instant through the Python and session time
    zones; going through the ISO text keeps the wall time exactly.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_time(ts: str | Column) -> Column:
    """The UTC wall time of an instant, as ``timestamp_ntz``, whatever the session's time zone is."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
