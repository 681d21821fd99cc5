"""Whole-row operators: distinct rows, shape, stacking and distinct estimates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridegrid.operators.sizing import MAX_BROADCAST_REPEATS, ROWS_PER_TASK, deal, fits

# Columns that hold a row's digest while equal rows are looked for.
DIGEST = ["_row_hash", "_row_check"]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct over all columns; NULL equals NULL, NaN equals NaN, -0.0 equals 0.0.

    Rows cross the network once and are sorted by their digests, in as many tasks as their number
    asks for: a task's memory does not grow with the table.
    """
    rows = deal(with_digest(plain_zeros(df)), df.count() // ROWS_PER_TASK + 1, *DIGEST)
    return first_of_equal(rows, DIGEST).drop(*DIGEST)


def distinct_stored_rows(df: DataFrame) -> DataFrame:
    """distinct_rows for rows that are cheap to read again and of which few repeat.

    Only one number of each row is shuffled to find those that may repeat; the others stay where they lie.
    """
    rows = with_digest(plain_zeros(df))
    repeated = rows.groupBy(DIGEST[0]).count().filter("count > 1").select(DIGEST[0])
    if not fits(repeated, MAX_BROADCAST_REPEATS):
        return distinct_rows(df)
    repeated = F.broadcast(repeated)
    several = first_of_equal(rows.join(repeated, DIGEST[0], "left_semi"), DIGEST)
    return rows.join(repeated, DIGEST[0], "left_anti").unionByName(several).drop(*DIGEST)


def with_digest(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(DIGEST, row_digest(df), strict=True)))


def first_of_equal(df: DataFrame, columns: list[str], *order) -> DataFrame:
    """One row, the first by order, of those that are equal in these columns."""
    place = F.row_number().over(Window.partitionBy(*columns).orderBy(*(order or columns[-1:])))
    return df.withColumn("_place", place).filter("_place = 1").drop("_place")


def plain_zeros(df: DataFrame) -> DataFrame:
    """The same rows with 0.0 for -0.0."""
    numbers = [name for name, kind in df.dtypes if kind in ("double", "float")]
    return df.withColumns({c: F.when(F.col(c) == 0, F.lit(0.0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in numbers})


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats counted) and n_columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def union_by_name(frames: list[DataFrame], allow_missing: bool = False) -> DataFrame:
    """UNION ALL matched by column name in the first frame's order.

    Without allow_missing a column missing on either side is an error; with
    it the column is NULL where missing (added columns come last).
    """
    if not frames:
        raise ValueError("nothing to stack")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


_GROUPS = (
    (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
     T.DecimalType),
    (T.StringType, T.VarcharType, T.CharType),
    (T.TimestampType, T.TimestampNTZType, T.DateType),
    (T.BooleanType,),
    (T.BinaryType,),
)


def _widenable(a: T.DataType, b: T.DataType) -> bool:
    if a == b:
        return True
    return any(isinstance(a, g) and isinstance(b, g) for g in _GROUPS)


def union_by_position(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL matched by column position, under the first frame's names.

    Fails before running when a frame has another column count or a column
    whose type cannot be widened to the first frame's.
    """
    if not frames:
        raise ValueError("nothing to stack")
    first = frames[0].schema
    for i, other in enumerate(frames[1:], start=2):
        if len(other.columns) != len(first):
            raise ValueError(f"table {i} has {len(other.columns)} columns, "
                             f"the first has {len(first)}")
        for a, b in zip(first.fields, other.schema.fields):
            if not _widenable(a.dataType, b.dataType):
                raise ValueError(f"table {i}: column {b.name} of type {b.dataType.simpleString()}"
                                 f" cannot be stacked under {a.name} "
                                 f"({a.dataType.simpleString()})")
    return reduce(lambda a, b: a.union(b), frames)


def row_hash(df: DataFrame):
    """64-bit hash of a whole row; -0.0 and 0.0 hash alike, as they compare equal."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
        cols.append(c)
    return F.xxhash64(*cols)


def row_digest(df: DataFrame) -> list:
    """Two 64-bit hashes that together tell rows apart: equal rows have equal ones.

    Every column is hashed with whether it is NULL, since a plain hash skips NULLs, and lists as JSON, which
    shows the places of NULLs within them.  By chance alone two different rows of 10^12 agree once in 10^14 tables.
    """
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
        elif dtype.startswith(("array", "struct")):
            c = F.to_json(c, {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
        cols += [c, F.col(name).isNull()]
    return [F.xxhash64(F.lit(seed), *cols) for seed in (1, 2)]


def approx_distinct_rows(df: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct rows (all columns), without a shuffle of rows.

    An HLL sketch (Apache DataSketches, 2^lg_config_k buckets; 16 gives a
    relative standard error of about 0.4%) over a 64-bit hash of each whole
    row: each task builds a partial sketch and only sketches are merged.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(row_hash(df), lg_config_k))
                  .cast("double").alias("approx_distinct_rows"))
