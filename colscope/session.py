"""Session helpers: a local session for tests and a shared working folder for jobs."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("colscope")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    work_dir(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and job
    outputs and checkpoints go below it.  When it is unset (a local session, as
    in tests) a fresh folder is made under the system temporary directory and
    set as the checkpoint folder of the session.
    """
    sc = spark.sparkContext
    current = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        current = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_stamp() -> str:
    """Run time as ``yyyyMMdd_HHmmss`` (UTC), used in output file and folder names."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` below the shared work folder."""
    return f"{work_dir(spark)}/{name}/run-{run_stamp()}-{uuid.uuid4().hex[:8]}"


#: Spark setting by which a query's shuffle files go as soon as it has ended.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query that ends within the block.

    Otherwise they stay until the JVM collects garbage, so the steps of a long job add up on disk.
    """
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)


#: Session setting that names the folder in which catalogs and histories last from run to run.
CATALOG_DIR = "spark.colscope.catalog.dir"


def kept_folder(spark: SparkSession, name: str) -> str:
    """The folder of the lasting table or catalog ``name``.

    It lies below the folder that the setting ``spark.colscope.catalog.dir`` names, so that every run adds
    to what earlier ones stored.  Without the setting each run starts anew in a folder of its own.
    """
    kept = spark.conf.get(CATALOG_DIR, None)
    work_dir(spark)
    return f"{kept.rstrip('/')}/{name}" if kept else run_folder(spark, name)
