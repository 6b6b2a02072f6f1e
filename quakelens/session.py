"""Session helpers: building a session, UTC semantics and the shared work folder.

Every job in this package reads and writes times as UTC. Jobs call
:func:`use_utc` before building a plan so that casts between zoneless and
zoned timestamps, ``to_date`` and ``date_trunc`` all follow UTC whatever the
cluster default is.

Intermediate and published tables live under the folder the cluster names in
``spark.checkpoint.dir``. A local session without that setting gets a fresh
folder of its own; on a cluster the setting is required, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "quakelens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect.

    UTC session time, adaptive execution (partition coalescing and skew
    splitting) on, the UI off, and whole-stage code generation kept to
    methods the JIT compiler will compile.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # A generated method above HotSpot's 8000-bytecode limit is never
        # JIT-compiled; such stages (the chained geodesic solver) run faster
        # with Spark's non-fused evaluation, which this limit selects.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make the session evaluate time expressions in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def hand_over_at_most(spark: SparkSession, size: int) -> None:
    """Limit the bytes of rows that Python functions of this session get at a time; a lower limit stays.

    Spark counts rows only unless told otherwise, so the memory of a Python worker
    would grow with the rows of a file.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(setting, None)
    if current is None or not current.isdigit() or int(current) > size:
        spark.conf.set(setting, str(size))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context). Only a local-mode session may fall back to a fresh folder
    of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="quakelens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(source_dir: str) -> str:
    """A short stable tag naming the outputs derived from one input folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
