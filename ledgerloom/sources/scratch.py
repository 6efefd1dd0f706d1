"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import COMPACT_PARQUET

# Maximum number of rows of an aggregate to keep in driver memory.
SUMMARY_ROWS = 10_000

# Maps each shared directory used so far to this application's subdirectory in it.
_app_folders: dict[str, str] = {}


def scratch_path(spark: SparkSession, name: str) -> str:
    """An unused path under `spark.checkpoint.dir` that lasts until the application ends."""
    return f"{_get_app_folder(spark)}/{name}-{uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """A new folder under `spark.checkpoint.dir` that lasts until the `with` block ends."""
    return HadoopFiles(spark).temporary_folder(_get_app_folder(spark), name)


def materialize(frame: DataFrame, name: str, compact: bool = False) -> DataFrame:
    """Write `frame` to a scratch Parquet table and read it back.

    This truncates the lineage and freezes nondeterministic values such as generated ids. It also gives the planner
    the actual size, so a join broadcasts the table if it is small and otherwise shuffles it, splitting skewed keys.
    `compact` trades some CPU for smaller files; use it for tables as large as a source feed.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.save(path, "parquet", **(COMPACT_PARQUET if compact else {}))
    return spark.read.schema(frame.schema).parquet(path)


def materialize_summary(frame: DataFrame, name: str) -> DataFrame:
    """Materialize a small aggregate on the driver, falling back to `materialize` above `SUMMARY_ROWS` rows."""
    arrow_table = frame.limit(SUMMARY_ROWS + 1).toArrow()
    if arrow_table.num_rows > SUMMARY_ROWS:
        return materialize(frame, name)
    return frame.sparkSession.createDataFrame(arrow_table, frame.schema)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        HadoopFiles(spark).make_temporary_folder(tempfile.gettempdir(), "ledgerloom")
    )
    return sc.getCheckpointDir()


def _get_app_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    if shared_dir not in _app_folders:
        _app_folders[shared_dir] = HadoopFiles(spark).make_temporary_folder(
            shared_dir, "ledgerloom"
        )
    return _app_folders[shared_dir]
