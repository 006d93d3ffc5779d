"""Spark session defaults and the shared output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # One BLAS/OpenMP thread per Python worker: grouped fits already run one
    # task per core, and nested thread pools would oversubscribe the cores.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def build_session(master: str | None = None, app_name: str = "quillcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage only below this folder, so results
    survive the loss of any executor.  It is never guessed: an unset setting is
    an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` adds a fresh run folder."""
    segs = [shared_root(spark), "quillcast", *parts]
    if unique:
        segs.append(uuid.uuid4().hex)
    return "/".join(segs)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Grouped pandas functions are pickled by reference to their module, so the
    workers must import ``quillcast``.  The package is zipped on the driver and
    distributed with ``SparkContext.addPyFile``, as for any cluster job.
    """
    import os
    import tempfile
    import zipfile

    import quillcast

    sc = spark.sparkContext
    if getattr(sc, "_quillcast_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(quillcast.__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="run-"), "quillcast.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(bundle)
    sc._quillcast_shipped = True
