"""Session helpers: a configured local session and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC session time so dates and timestamps
# round-trip unchanged, and adaptive execution so Spark sizes shuffles and
# turns joins with a small side into broadcasts only after measuring them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "casewatch", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings, for tests and single machines."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key in ("spark.sql.session.timeZone", "spark.sql.sources.partitionOverwriteMode"):
        spark.conf.set(key, conf[key])
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session (once per session).

    Grouped pandas functions run the per-series numerics on the executors,
    which need the package. Where it is installed on every executor this is
    not needed; otherwise the package is zipped and added with
    ``addPyFile``, which Spark copies to each executor.
    """
    if spark.conf.get("casewatch.package.shipped", "false") == "true":
        return
    import os
    import tempfile
    import zipfile

    import casewatch

    root = os.path.dirname(os.path.abspath(casewatch.__file__))
    parent = os.path.dirname(root)
    target = os.path.join(tempfile.mkdtemp(prefix="casewatch-package-"), "casewatch.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    archive.write(path, os.path.relpath(path, parent))
    spark.sparkContext.addPyFile(target)
    spark.conf.set("casewatch.package.shipped", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineage and keep intermediate output there, never in a
    machine-local folder. When the setting is absent in a local session, a folder
    under the local temporary directory is set once; on a cluster that is an error.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        configured = tempfile.mkdtemp(prefix="casewatch-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/casewatch-{name}-{uuid.uuid4().hex}"
