"""Text expressions for links, file months, dates and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridegrid.vocab import TRIP_FILE_PREFIX

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def unescape_html(col: Column) -> Column:
    """Decode HTML character references (&amp;, &#39;, &#x41; ...) on the JVM."""
    return F.when(
        F.instr(col, "&") > 0,
        F.call_function("java_method", F.lit("org.apache.commons.text.StringEscapeUtils"),
                        F.lit("unescapeHtml4"), col),
    ).otherwise(col)


def file_link_pattern(prefix: str = TRIP_FILE_PREFIX) -> str:
    """Regex, any letter case, for '<prefix>YYYY-MM.parquet' anywhere in a link."""
    return "(?i)" + prefix.replace(".", r"\.") + r"[0-9]{4}-[0-9]{2}\.parquet"


def file_month_text(href: Column, prefix: str = TRIP_FILE_PREFIX,
                    require_parquet: bool = False) -> Column:
    """The first YYYY-MM text following the dataset prefix (any case); '' if none.

    With require_parquet the YYYY-MM must be followed by '.parquet'.
    """
    tail = r"\.parquet" if require_parquet else ""
    pattern = "(?i)" + prefix.replace(".", r"\.") + r"([0-9]{4}-[0-9]{2})" + tail
    return F.regexp_extract(href, pattern, 1)


def file_month_start(month_text: Column) -> Column:
    """First day of the YYYY-MM month; NULL when it is not a calendar month."""
    return F.when(month_text.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                  F.try_to_date(month_text, "yyyy-MM"))


def absolute_url(href: Column, origin: str) -> Column:
    """Keep a link starting with lower-case 'http'; otherwise prefix the origin.

    No trimming, case change or path resolution takes place.
    """
    return F.when(href.startswith("http"), href).otherwise(F.concat(F.lit(origin), href))


def strict_date(text: Column) -> Column:
    """Text read as an exact yyyy-MM-dd calendar date; NULL for anything else."""
    return F.when(text.rlike(_ISO_DAY), F.try_to_date(text, "yyyy-MM-dd"))


def request_url(base: str, location: Column, window_start: Column,
                window_end: Column) -> Column:
    """Feed request URL base/location/start/end with ISO dates, location unencoded."""
    return F.concat_ws("/", F.lit(base.rstrip("/")), location,
                       F.date_format(window_start, "yyyy-MM-dd"),
                       F.date_format(window_end, "yyyy-MM-dd"))
