"""Shared scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.sources.folder import Folder


def shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{shared_folder(spark)}/touchline/{label}-{uuid.uuid4().hex}"


def list_scratch_tables(spark: SparkSession) -> list[str]:
    """List all jobs' intermediate tables in the scratch folder. They are safe to delete when no job is running."""
    root = f"{shared_folder(spark)}/touchline"
    return [
        f"{root}/{name}"
        for name in Folder(spark, root).names()
        if name.startswith("step-")
    ]


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a Parquet table in the shared scratch folder and return a DataFrame that reads it.

    Like a checkpoint, this truncates lineage and survives executor loss. Unlike a checkpoint, it is compressed,
    supports downstream column pruning, and gives the planner size statistics for choosing join strategies.
    """
    return CheckpointManager().store(rows)


class CheckpointManager:
    """Materializes a job's intermediate results and deletes those that a later step supersedes.

    It only deletes tables that it wrote itself, at paths that it generated.
    """

    def __init__(self) -> None:
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete any earlier results of this method listed in `superseded`."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, "step")
        rows.write.parquet(path)
        for stale_df in filter(self._paths.__contains__, superseded):
            stale_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
                self._paths.pop(stale_df)
            )
            stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                stale_path, True
            )
        materialized_df = spark.read.schema(rows.schema).parquet(path)
        self._paths[materialized_df] = path
        return materialized_df
