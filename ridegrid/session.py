"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed ones and re-plans joins at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "ridegrid", extra: dict | None = None) -> SparkSession:
    """A local session for trying the jobs on one machine (UI off, UTC)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster this must be set to storage every executor can reach.  Only
    when no checkpoint folder is configured (a local trial) a fresh local
    folder is made and given to the SparkContext.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridegrid-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["RECOMMENDED_CONF", "local_session", "checkpoint_root", "scratch_path",
           "is_local_path", "local_os_path"]


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Make a package importable in executor Python workers (once per context).

    Code that runs inside tasks (mapInArrow fetchers) needs the package on
    every executor.  Deployments normally install it or pass --py-files, and
    then a one-task probe finds it and nothing is shipped; otherwise the
    package the driver imported is zipped and added with addPyFile, which
    Spark distributes to the executors itself.
    """
    import importlib
    import os
    import zipfile

    package = package or importlib.import_module(__name__.split(".")[0])
    app = spark.sparkContext.applicationId
    key = (app, package.__name__)
    if key in _SHIPPED:
        return
    name = package.__name__

    def importable(_):
        import importlib.util as util
        return util.find_spec(name) is not None

    # Installed on the executors already (the usual deployment): nothing to ship.
    if all(spark.sparkContext.parallelize([0], 1).map(importable).collect()):
        _SHIPPED.add(key)
        return
    root = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="ridegrid-code-"), f"{package.__name__}.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)
