"""Column expressions: pure functions from Columns to Columns, JVM-side only."""

from ridegrid.functions.codes import decode, keep_unmapped, numeric_key
from ridegrid.functions.timecols import nearest_hour, reading_timestamp, wall_clock
from ridegrid.functions.text import (absolute_url, file_month_start, file_month_text,
                                     request_url, strict_date, unescape_html)

__all__ = [
    "decode", "keep_unmapped", "numeric_key",
    "nearest_hour", "reading_timestamp", "wall_clock",
    "absolute_url", "file_month_start", "file_month_text", "request_url",
    "strict_date", "unescape_html",
]
