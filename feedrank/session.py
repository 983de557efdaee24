"""Session helpers: shared work folders and a default session for scripts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and job outputs live below it,
    so they survive the loss of an executor.  Only a local-mode session with
    no such setting gets a private temporary folder (tests, laptops); on a
    cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if "root" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["root"] = tempfile.mkdtemp(prefix="feedrank-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK["root"] + "/rdd")
    return _LOCAL_FALLBACK["root"]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    return f"{shared_root(spark)}/feedrank/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, store: str | None) -> str:
    """The folder that the caller names for a job's tables, which must not
    exist yet, or else a new one below the shared folder."""
    if store is None:
        return new_run_dir(spark, job)
    path = spark._jvm.org.apache.hadoop.fs.Path(store)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise FileExistsError(f"{store} already exists")
    return store


def local_session(cores: int = 8, app: str = "feedrank") -> SparkSession:
    """A local session tuned like the cluster jobs expect (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``feedrank`` importable in the Python workers that run its
    Arrow UDFs, as ``--py-files`` would: the package is zipped once per
    application on the driver and added with ``addPyFile``.  Batches sent to
    them hold at most 8 MB unless the session says otherwise: both sides keep
    a batch in memory, and rows with whole texts are large."""
    import os
    import zipfile

    spark.conf.set(ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, "8m"))
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedrank-pyfiles-"), "feedrank.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, filenames in os.walk(package_dir):
            for name in filenames:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
