"""Replay of historical input data through a streaming job to simulate a live run."""

from ledgerloom.books import Books
from ledgerloom.concurrency import parallel_map
from ledgerloom.sources.batches import NUM_BATCHES, split_into_batches
from ledgerloom.sources.feeds import Table
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.scratch import scratch_folder
from ledgerloom.streaming.job import StreamJob


def replay(job: StreamJob, feeds: Books, num_batches: int = NUM_BATCHES) -> None:
    """Publish each input's raw rows to a landing directory in arrival order, resuming the job after each batch."""
    fs = HadoopFiles(job.spark)
    with scratch_folder(job.spark, "landing") as landing_dir:
        parallel_map(
            job.spark,
            job.inputs,
            lambda table: _stage_batches(feeds, table, num_batches, landing_dir),
        )
        for batch in range(num_batches):
            for table in job.inputs:
                fs.publish(
                    f"{landing_dir}/{table.name}/_{batch}",
                    f"{landing_dir}/{table.name}/{batch}",
                )
            job.follow(landing_dir)


def _stage_batches(
    feeds: Books, table: Table, num_batches: int, landing_dir: str
) -> None:
    """Write each batch to an underscore-prefixed directory, which the file stream source ignores."""
    order_col = "received_at" if "received_at" in table.columns else table.key
    batches = split_into_batches(feeds.delivered(table), order_col, num_batches)
    folder = f"{landing_dir}/{table.name}"
    parallel_map(
        feeds.spark,
        range(num_batches),
        lambda batch: batches[batch].write.parquet(f"{folder}/_{batch}"),
    )
