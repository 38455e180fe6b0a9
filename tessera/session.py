"""Session settings and the shared output area.

Every job in the library runs on a caller-provided ``SparkSession``.  The
helpers here only add what the jobs need on top of it: a UTC session clock,
adaptive execution, and one shared folder for saved tables and stream
checkpoints.  That folder is the one the cluster names in
``spark.checkpoint.dir``; a local default is set only when it is missing.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_AREA = "tessera"


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session configured the way the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the session settings the jobs rely on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    checkpoint_root(spark)
    ship_package(spark)


_SHIPPED: set[tuple[str, str]] = set()


def prepare(spark: SparkSession) -> None:
    """What every job needs of a session it is handed: a UTC clock and an importable package.

    Timestamps in the tables carry no zone; with the session clock in UTC no
    day or month boundary moves with daylight saving.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    ship_package(spark)


def ship_package(spark: SparkSession, package: str = os.path.dirname(os.path.abspath(__file__))) -> None:
    """Make the package in a folder importable in Python workers, wherever the driver was started.

    Jobs with pandas functions run its code on executors; when it is not
    installed there, a zip of it is added once per application.
    """
    app = spark.sparkContext.applicationId
    if (app, package) in _SHIPPED:
        return
    name = os.path.basename(package)
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-py-"), f"{name}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(package):
            for file in files:
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    z.write(full, os.path.relpath(full, os.path.dirname(package)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add((app, package))


_LOCAL_ROOT: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved tables.

    Taken from ``spark.checkpoint.dir``.  A session on one machine that names
    none gets a fresh local folder; executors on other machines could not see
    such a folder, so a cluster has to name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOT:
            _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="tessera-ckpt-")
        root = _LOCAL_ROOT[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, what an action shuffled leaves the disks as soon as the action is over.

    For jobs that go through large tables piece by piece: otherwise the files
    of all pieces stay until the session happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def area_path(spark: SparkSession, *parts: str) -> str:
    """A path inside the library's part of the shared folder."""
    return "/".join([checkpoint_root(spark), _AREA, *parts])


def source_tag(*paths: str) -> str:
    """A short stable tag for a set of input paths.

    Saved tables and stream checkpoints carry it so runs over different inputs
    never share state.
    """
    digest = hashlib.sha1("|".join(os.path.abspath(p) if "://" not in p else p
                                   for p in paths).encode()).hexdigest()
    return digest[:10]


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` in the shared folder, make ``name`` the table of this result, and read it back.

    Every run writes a folder of its own, and the name moves only once that is
    complete: results of earlier runs stay readable, and a failed write leaves
    the table as it was.  Reading it back cuts the lineage of what follows.
    """
    spark = df.sparkSession
    path = area_path(spark, "tables", name, uuid.uuid4().hex)
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")  # an external table: its files stay
    spark.catalog.createTable(name, path, "parquet", df.schema)
    return spark.read.schema(df.schema).parquet(path)
