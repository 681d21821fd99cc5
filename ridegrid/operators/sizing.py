"""Size checks that decide whether a join side may be broadcast, and how many tasks share rows.

A side is broadcast only after counting it against a row bound, reading at
most bound + 1 rows; beyond the bound the join stays a shuffle join and
adaptive execution handles skewed keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Zone lookups hold a few hundred rows; a million is far beyond any real one.
MAX_BROADCAST_ZONES = 1_000_000
# Hourly readings: two million rows is over two centuries of one place.
MAX_BROADCAST_READINGS = 2_000_000
# Hashes of repeated rows, eight bytes each.
MAX_BROADCAST_REPEATS = 5_000_000
# Rows of some hundred bytes that one task sorts in memory.
ROWS_PER_TASK = 1_000_000
# So many groups may share a task, if that many of their size fit.
SMALL_GROUPS = 20
# Column that holds the number of the task a row was dealt to.
PART = "_part"


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when df has at most max_rows rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """df marked for broadcast when it provably fits, otherwise df unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def deal(df: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Bring rows with equal columns into one task each, over at least so many partitions."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *columns) if tasks > usual else df.repartition(*columns)


def deal_groups(df: DataFrame, group: str, counts: Mapping, *equal: str, copies: int = 1, merge: bool = False) -> DataFrame:
    """Keep each group's rows in as few tasks as can sort them in memory, rows with equal columns together.

    counts holds the rows of each group, copies how many rows each will become.  Adds PART, the number
    of the task that gets the row: no two parts of large groups share a task, only small groups do.
    With merge, parts go to tasks by hash instead, and adaptive execution may merge those of a small table;
    they are smaller then, so that several that meet by chance still fit.
    """
    most = max(1, ROWS_PER_TASK // 4) if merge else ROWS_PER_TASK
    first, parts, shared, used = {}, {}, 0, 0
    for g, n in sorted(counts.items(), key=lambda x: -x[1]):
        parts[g] = -(-n * copies // most) or 1
        small = n * copies * SMALL_GROUPS <= ROWS_PER_TASK
        if small and 0 < shared < SMALL_GROUPS:
            first[g], shared = used - 1, shared + 1
        else:
            first[g], shared, used = used, int(small), used + parts[g]
    known = [x for g in parts if g is not None for x in (F.lit(g), F.struct(F.lit(first[g]).alias("first"), F.lit(parts[g]).alias("n")))]
    unknown = F.struct(F.lit(first.get(None, 0)).alias("first"), F.lit(parts.get(None, 1)).alias("n"))
    place = F.coalesce(F.create_map(*known)[F.col(group)], unknown) if known else unknown
    part = (place["first"] + F.pmod(F.xxhash64(*equal), place["n"])).cast("int")
    numbered = df.withColumn(PART, part)
    # Four times as many partitions as parts, since some partitions get several by chance.
    return deal(numbered, 4 * used, group, PART) if merge else numbered.repartitionById(max(1, used), F.col(PART))
