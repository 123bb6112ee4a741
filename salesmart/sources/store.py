"""Where stored tables live and how they are replaced.

Derived tables are plain Parquet folders.  Replacing one uses Spark's own
overwrite, so this module never deletes files by itself.  When a new version
is computed from the version it replaces (a refresh or a merge), the new rows
are first checkpointed to the session's reliable checkpoint folder, which cuts
the lineage to the files about to be overwritten and lets a lost executor's
work be recomputed from the checkpoint instead of from half-replaced files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_SETTING = "spark.salesmart.warehouse"
TARGET_SETTING = "spark.salesmart.target"


def _local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, creating a local one only in local mode.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a
    machine-local temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _local_master(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Folder for tables that a job stores when its caller names no location.

    ``spark.salesmart.warehouse`` wins; otherwise a ``salesmart`` folder beside
    the checkpoints in the shared checkpoint folder is used.
    """
    explicit = spark.conf.get(WAREHOUSE_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    # The context appends a random sub-folder to the configured directory;
    # stored tables go next to it so they are easy to find.
    return base.rstrip("/").rsplit("/", 1)[0] + "/salesmart"


def run_folder(spark: SparkSession, job: str) -> str:
    """Folder for the tables that one run of ``job`` stores.

    With the setting ``spark.salesmart.target`` it is that folder, so a rerun replaces or
    resumes the same tables.  Otherwise it is a fresh one, so concurrent runs never collide.
    """
    target = spark.conf.get(TARGET_SETTING, None)
    if target:
        return target.rstrip("/")
    return f"{warehouse_root(spark)}/{job}/{uuid.uuid4().hex}"


def small_parts(spark: SparkSession) -> SparkSession:
    """A session on the same cluster whose tasks read files in parts of at most 32 MB.

    For jobs whose tasks sort the rows that they read, or what these grow into: their
    memory then does not grow with the table.  The caller's session keeps its settings.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(32 << 20))
    return session


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when the single-file table at ``path`` was written to the end.

    Spark moves a finished file into place when its job commits, so the file itself
    is the proof; success markers may be switched off on a cluster.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/part-*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(files.globStatus(pattern) or []) > 0


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return the copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_table(df: DataFrame, path: str, schema=None, partition_by: list[str] | None = None):
    """Overwrite the table at ``path`` with ``df`` and return it read back from storage."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_stored(df.sparkSession, path, schema)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
