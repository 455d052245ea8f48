"""Session settings and shared working folders.

The library never creates a session behind the caller's back: every operator takes DataFrames,
and every job takes a ``SparkSession``. :func:`build_session` is a convenience for scripts and
notebooks that want the settings the jobs are tuned for.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around. Adaptive execution coalesces small shuffle partitions,
# splits skewed join partitions (the blockbuster movie) and turns sort-merge joins into broadcast
# joins once the runtime size of a side is known. RocksDB keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cinerate",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or return a session with :data:`RECOMMENDED_CONF` applied.

    ``shuffle_partitions`` should be sized so one shuffle partition holds roughly 128-256 MB at the
    target scale; adaptive execution then coalesces what is smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs that must
    survive executor loss or a restart keep their checkpoints and output tables under it. A
    local-mode session without one (a test or a laptop) gets a fresh temporary folder; on a
    cluster a missing setting is an error, because a machine-local folder would not survive
    the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a shared, durable path "
                "before running this job.")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cinerate-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root.

    Passing the same ``run_id`` again resumes that run (streams restart from their checkpoint,
    idempotent writes overwrite their own partitions); a new id gives a fresh folder.
    """
    return f"{checkpoint_root(spark)}/cinerate/{job}/{run_id or uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its functions.

    Only jobs with Python code on executors need it. If the
    package is installed on the cluster's workers this is harmless; otherwise it zips the
    package once per context and distributes it with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cinerate_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="cinerate-py-"), "cinerate.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    sc._cinerate_shipped = True


def sizing_conf(shuffled_bytes: int, partition_bytes: int = 256 * 2 ** 20,
                max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan settings for a job that shuffles about ``shuffled_bytes``.

    Shuffle partitions are sized so each holds about ``partition_bytes`` (capped, since every
    map task writes one block per partition); adaptive execution then coalesces the ones that
    turn out small and splits skewed ones larger than four times the target. Scans are split
    at the same size, so one task reads about one partition's worth of parquet. Pass the bytes
    the widest shuffle moves after column pruning, not the raw table size.
    """
    partitions = max(8, min(max_partitions, -(-shuffled_bytes // partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
