"""Session helpers: the shared work folder, run workspaces and input spreading.

Jobs that write files (tables, exports, streaming checkpoints, model files)
put them under the shared folder that the cluster names in
``spark.checkpoint.dir``.  When the
setting is absent, the folder falls back to a subfolder of the SQL warehouse,
which is shared storage on a cluster as well.  Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for job files, without a trailing slash."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_buyerlens"
    return folder.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one expensive result feeds two branches of a plan: the branches
    then read the checkpoint instead of recomputing it, and a lost executor's
    share is read back from shared storage, not recomputed.  The folder is
    ``spark.checkpoint.dir`` when set, else a subfolder of :func:`shared_dir`.
    """
    try:
        sc = df.sparkSession.sparkContext
    except Exception:
        # Sessions without a SparkContext (Spark Connect) use the server's setting.
        sc = None
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/lineage")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    Like :func:`checkpointed`, but columnar, so later steps read only the
    columns that they need.
    """
    path = f"{shared_dir(df.sparkSession)}/buyerlens/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has made itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


#: Session setting: the number of partitions that inputs of CPU-heavy per-row work are dealt to.
INPUT_PARTITIONS = "spark.buyerlens.inputPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows of ``df`` evenly to ``partitions`` partitions.

    Text parsing on an input that is stored as one file would run on one core.
    Without an argument the session setting :data:`INPUT_PARTITIONS` counts,
    and without that the rows stay where the scan put them.
    """
    partitions = partitions or int(df.sparkSession.conf.get(INPUT_PARTITIONS, "0"))
    # The position in the scan is unique and the same when the scan is repeated.
    return df.repartition(partitions, F.monotonically_increasing_id()) if partitions else df


@dataclass(frozen=True)
class Workspace:
    """A folder and a catalog database that belong to one run of a job."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, label: str = "run") -> Workspace:
    """Create a fresh folder and database so that runs never share tables."""
    token = uuid.uuid4().hex[:12]
    root = f"{shared_dir(spark)}/buyerlens/{label}-{token}"
    database = f"bl_{label}_{token}".replace("-", "_")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/warehouse'")
    return Workspace(root=root, database=database)
