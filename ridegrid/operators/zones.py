"""Zone dimension: role prefixes and the pickup and drop-off zone joins.

The zone lookup is a small dimension joined to the trip fact table once per
role.  It is broadcast after a row-count check, so the fact side is never
shuffled and a hot zone cannot skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.operators.sizing import MAX_BROADCAST_ZONES, fits
from ridegrid.vocab import (DROPOFF_ID, DROPOFF_ROLE, PICKUP_ID, PICKUP_ROLE,
                            ZONE_ATTRIBUTE_SUFFIXES, ZONE_ATTRIBUTES, ZONE_KEY)

ROLE_ID_COLUMNS = {PICKUP_ROLE: PICKUP_ID, DROPOFF_ROLE: DROPOFF_ID}


def role_attributes(role: str) -> list[str]:
    """The prefixed attribute names of one role, e.g. PULocation_borough."""
    return [f"{role}_{s}" for s in ZONE_ATTRIBUTE_SUFFIXES]


def lookup_key(role: str) -> str:
    """Name of the zone key column while it is joined in one role."""
    return f"{role}_lookup_id"


def prefix_dimension(zones: DataFrame, role: str) -> DataFrame:
    """Zones with Borough, Zone and service_zone renamed for one role."""
    return zones.select(
        F.col(ZONE_KEY),
        *[F.col(a).alias(n) for a, n in zip(ZONE_ATTRIBUTES, role_attributes(role))],
    )


def attach_zone(trips: DataFrame, zones: DataFrame, role: str, how: str = "left",
                keep_key: bool = False, broadcast_rows: int = MAX_BROADCAST_ZONES,
                small: bool | None = None) -> DataFrame:
    """Join one zone role to the trips on <role>ID = LocationID.

    how="left" keeps trips with an unknown or NULL zone (NULL attributes);
    how="inner" drops them.  A repeated zone line repeats its trips.  IDs are
    compared as numbers.  keep_key keeps the matched lookup key column.
    small says whether the zones fit a broadcast; it is checked when None.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key = lookup_key(role)
    dim = prefix_dimension(zones, role).withColumnRenamed(ZONE_KEY, key)
    if small is None:
        small = fits(zones, broadcast_rows)
    dim = F.broadcast(dim) if small else dim
    joined = trips.join(dim, F.col(ROLE_ID_COLUMNS[role]) == F.col(key), how)
    return joined if keep_key else joined.drop(key)


def attach_zones(trips: DataFrame, zones: DataFrame, how: str = "left",
                 keep_keys: bool = False) -> DataFrame:
    """Pickup zone then drop-off zone attributes, from one lookup in two roles."""
    small = fits(zones, MAX_BROADCAST_ZONES)
    out = attach_zone(trips, zones, PICKUP_ROLE, how, keep_keys, small=small)
    return attach_zone(out, zones, DROPOFF_ROLE, how, keep_keys, small=small)


def zone_lookup_conflicts(zones: DataFrame) -> DataFrame:
    """Zone IDs with more than one lookup line: LocationID, n_lines and
    n_distinct_lines (1 means exact repeats).  Each such ID repeats its trips
    in every zone join."""
    attrs = [F.col(a) for a in ZONE_ATTRIBUTES]
    return (zones.groupBy(ZONE_KEY)
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(F.struct(*attrs)).alias("n_distinct_lines"))
            .filter(F.col("n_lines") > 1))
