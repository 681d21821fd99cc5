"""Wall-clock time expressions.

All trip and weather times are local wall-clock readings without a zone, so
they are handled as TIMESTAMP_NTZ: results do not depend on the session time
zone and no daylight-saving adjustment ever happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is "yyyy-MM-dd" or "yyyy-MM-dd HH:mm:ss"; anything else is unreadable.
_READING_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def wall_clock(col: Column) -> Column:
    """The value as a zone-less timestamp.

    TIMESTAMP_NTZ passes unchanged, TIMESTAMP becomes its session-zone wall
    clock and text is read leniently (unreadable text gives NULL).
    """
    return col.try_cast("timestamp_ntz")


def reading_timestamp(day: Column, time: Column) -> Column:
    """Day text and time text joined by a space, read as yyyy-MM-dd HH:mm:ss.

    A NULL time gives midnight of the day; a NULL or unreadable day, or an
    unreadable time, gives NULL.
    """
    text = F.concat_ws(" ", day, time)
    return F.when(day.isNotNull() & text.rlike(_READING_PATTERN),
                  text.try_cast("timestamp_ntz"))


def nearest_hour(ts: Column, ties: str = "up") -> Column:
    """Round a wall-clock timestamp to the nearest whole hour.

    ties="up": exactly :30:00.000000 goes to the next hour.
    ties="even": exactly :30:00.000000 goes to the even one of the two hours,
    counting hours from the epoch (the same parity as the hour of the day).
    """
    if ties not in ("up", "even"):
        raise ValueError(f"ties must be 'up' or 'even', not {ties!r}")
    ts = wall_clock(ts)
    shifted = ts + F.expr("INTERVAL 30 MINUTES")
    # Drop the minutes and seconds (with fraction): pure microsecond arithmetic.
    up = shifted - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(shifted),
                                      F.extract(F.lit("SECOND"), shifted))
    if ties == "up":
        return up
    is_tie = (F.minute(ts) == 30) & (F.extract(F.lit("SECOND"), ts) == 0)
    odd = (F.hour(up) % 2) == 1
    return F.when(is_tie & odd, up - F.expr("INTERVAL 1 HOUR")).otherwise(up)
