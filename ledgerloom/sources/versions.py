"""Atomic table commits, so that readers and restarted jobs never see a partial write."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import COMPACT_PARQUET, create_small_df

MANIFEST_DIR = "_versions"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its `parts` and the id of the last committed streaming `batch`.

    Each part holds a file or directory `path` relative to the table root, plus any metadata added by its writer.
    """

    number: int = 0
    parts: Sequence[dict] = ()
    batch: int = -1


class VersionLog:
    """A single-writer commit log for a table. Each commit writes a new subdirectory, then publishes a manifest.

    Parts not referenced by the last two versions are deleted if this application wrote them. Parts from earlier
    runs are left to the storage retention job, which can list them with `obsolete`.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._files = HadoopFiles(spark)
        self._folder = table_dir

    def latest(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written."""
        manifests = [
            name
            for name in self._files.names(self.path(MANIFEST_DIR))
            if name.endswith(".json")
        ]
        return (
            self._version(int(manifests[-1].removesuffix(".json")))
            if manifests
            else Version()
        )

    def path(self, relative_path: str) -> str:
        return f"{self._folder}/{relative_path}"

    def names(self, subdir: str) -> list[str]:
        """List the data files or partitions in `subdir` as paths relative to the table root."""
        return [
            f"{subdir}/{name}"
            for name in self._files.names(self.path(subdir))
            if name[0] not in "_."
        ]

    def scan(self, parts: Sequence[dict], schema: str | StructType) -> DataFrame:
        if not parts:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *[self.path(part["path"]) for part in parts]
        )

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Stage `df` in a new subdirectory, not yet visible to readers, and return the subdirectory's name."""
        output_dir = self._files.make_new_folder(self._folder, "rows")
        df.write.save(output_dir, "parquet", "append", partition_by, **COMPACT_PARQUET)
        return output_dir.rpartition("/")[2]

    def publish(
        self, current: Version, parts: Sequence[dict], batch_id: int = -1
    ) -> None:
        """Commit `parts` as the version after `current`. Fails if a concurrent writer has committed first."""
        version = Version(current.number + 1, parts, max(batch_id, current.batch))
        self._files.publish_text(
            self.path(_manifest_path(version.number)), json.dumps(vars(version))
        )
        if current.number > 1:
            self.discard(
                self._version(current.number - 1).parts, [*current.parts, *parts]
            )
            self._files.remove_own(self.path(_manifest_path(current.number - 1)))

    def discard(self, parts: Sequence[dict], needed: Sequence[dict]) -> None:
        """Delete the `parts` that this application wrote and that `needed` does not reference."""
        for path in _referenced_paths(parts) - _referenced_paths(needed):
            self._files.remove_own(self.path(path))

    def obsolete(self) -> list[str]:
        """List the paths not referenced by the last two versions. Only reliable while no write is in progress."""
        latest = self.latest()
        previous = self._version(latest.number - 1)
        parts = [
            *latest.parts,
            *previous.parts,
            *({"path": _manifest_path(v.number)} for v in (latest, previous)),
        ]
        parent_dirs = {dirname(part["path"]) for part in parts} - {""}
        all_paths = [
            *self._files.names(self._folder),
            *(path for subdir in parent_dirs for path in self.names(subdir)),
        ]
        return sorted(
            self.path(path) for path in set(all_paths) - _referenced_paths(parts)
        )

    def _version(self, number: int) -> Version:
        path = self.path(_manifest_path(number))
        return (
            Version(**json.loads(self._files.read_text(path)))
            if self._files.exists(path)
            else Version()
        )


def _manifest_path(number: int) -> str:
    return f"{MANIFEST_DIR}/{number:010d}.json"


def _referenced_paths(parts: Sequence[dict]) -> set[str]:
    return {
        path for part in parts for path in (part["path"], dirname(part["path"])) if path
    }
