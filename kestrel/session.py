"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Applications whose Python workers already received the package.
_SHIPPED_TO: set[str] = set()


def build_session(app_name: str = "kestrel", master: str | None = None,
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way every kestrel job expects it.

    UTC session time zone (all day boundaries are UTC days), adaptive query
    execution with skew-join splitting, Arrow for pandas exchange, no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``kestrel`` importable in the Python workers of this application.

    Forest fitting and scoring, exact ordered statistics and the explanations
    run Python inside tasks, and those tasks import kestrel. Where the package
    is not installed on the executors, it is zipped once per application into
    Spark's own per-application file folder and added with ``addPyFile``, the
    way ``--py-files`` ships code; the executors fetch it from the driver.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED_TO:
        return
    from pyspark import SparkFiles

    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    folder = os.path.join(SparkFiles.getRootDirectory(), f"kestrel-code-{sc.applicationId}")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, "kestrel.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, dirnames, filenames in os.walk(package_dir):
            dirnames[:] = [d for d in dirnames if d != "__pycache__"]
            for name in filenames:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED_TO.add(sc.applicationId)


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without one gets a fresh folder of its own, because a
    machine-local folder is not shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kestrel-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the shared checkpoint folder for job outputs."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/kestrel-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Used at table boundaries a job reads several times (the feature table, a
    scored table): later passes read only the columns they need instead of
    recomputing the shuffle that built them, and a lost executor costs nothing
    but the re-read.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
