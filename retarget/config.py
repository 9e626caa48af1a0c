"""Session settings and storage locations for jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on.  Adaptive execution turns a sort-merge join
# into a broadcast join only when the runtime size of a side is below the
# threshold, and splits skewed partitions of joins; the session time zone makes
# timestamps read and print as UTC.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join partition even where that costs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


MB = 1024 * 1024


def sizing_settings(input_bytes: int, target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Partition sizes for a job reading about ``input_bytes``.

    Scans split files into ``target_partition_bytes`` pieces.  Shuffles start with
    enough partitions for the whole input at that size (a projected, filtered
    shuffle is smaller, and adaptive execution coalesces partitions towards the
    same advisory size), so no shuffle partition has to exceed executor memory.
    At 100 TB this gives about 380,000 partitions before projection and filtering.
    """
    partitions = max(200, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
    }


def size_for_inputs(spark: SparkSession, *paths: str) -> dict[str, str]:
    """Measure the inputs through the Hadoop file system API and apply
    ``sizing_settings`` for their total size to the session."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    settings = sizing_settings(total)
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings


def build_session(app_name: str = "retarget", master: str | None = None,
                  extra: dict | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied, sized for
    ``input_bytes`` of input when given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = sizing_settings(input_bytes) if input_bytes else {}
    for k, v in {**JOB_SETTINGS, **sizing, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime-settable job settings to an existing session."""
    for k, v in JOB_SETTINGS.items():
        if k.startswith("spark.sql.streaming.stateStore"):
            continue
        spark.conf.set(k, v)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system.  Only a local-mode
    session without the setting gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
            configured = tempfile.mkdtemp(prefix="retarget-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir() or configured
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a named input table under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str):
    return spark.read.parquet(table_path(root, name))
