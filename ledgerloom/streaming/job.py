"""Shared infrastructure for streaming jobs: input sources, query lifecycle and checkpoint recovery."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.joins import union_all
from ledgerloom.sources.feeds import Table
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import nan_as_null
from ledgerloom.sources.warehouse import Warehouse

# Maximum bytes of Parquet per feed in one micro-batch. A larger backlog is split across batches.
BYTES_PER_BATCH = 256 * 2**30


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table: Table, schema: str | None = None
) -> DataFrame:
    """Stream Parquet files recursively from `<landing_dir>/<table>`.

    The landing directory must exist. The table's subdirectory is created if the feed has not delivered any files yet.
    """
    fs = HadoopFiles(spark)
    table_dir = f"{landing_dir}/{table.name}"
    if not fs.exists(landing_dir):
        raise FileNotFoundError(f"The landing folder does not exist: {landing_dir}")
    fs.make_folder(table_dir)
    reader = spark.readStream.schema(schema or table.schema).option(
        "maxBytesPerTrigger", BYTES_PER_BATCH
    )
    return reader.parquet(table_dir, recursiveFileLookup=True)


class StreamJob(ABC):
    """Base class for jobs that consume one stream per table in `inputs`.

    The checkpoint and tables are stored together in the warehouse subdirectory `name`, so a job restarted on
    the same warehouse resumes where the previous run stopped. Spark replays an interrupted micro-batch, so
    `process` must be idempotent.
    """

    name: ClassVar[str]
    inputs: ClassVar[tuple[Table, ...]]

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.home = Warehouse(
            warehouse.spark, warehouse.path(self.name), warehouse.text_ids
        )

    @abstractmethod
    def process(self, batch_id: int, *input_dfs: DataFrame) -> None:
        """Apply one micro-batch to the stored tables, given one DataFrame per input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stored tables."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `10 minutes`), or else process available data and stop."""
        combined_stream = union_all(
            nan_as_null(stream, table).select(struct(*table.columns).alias(table.name))
            for table, stream in zip(self.inputs, streams, strict=True)
        )
        writer = combined_stream.writeStream.foreachBatch(self._dispatch).option(
            "checkpointLocation", self._checkpoint
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def follow(self, landing_dir: str, every: str | None = None) -> None:
        """Process files from `landing_dir`, blocking indefinitely if `every` is set and otherwise until caught up."""
        streams = [
            read_landing_stream(
                self.spark, landing_dir, table, self.home.typed(table.schema)
            )
            for table in self.inputs
        ]
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @property
    def _checkpoint(self) -> str:
        return self.home.path("checkpoint")

    def _dispatch(self, batch_df: DataFrame, batch_id: int) -> None:
        names = [table.name for table in self.inputs]
        self.process(
            batch_id,
            *[
                batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in names
            ],
        )
