"""The warehouse directory of Parquet tables that jobs read and write."""

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructType

from ledgerloom.functions.dates import year_from_key
from ledgerloom.functions.period import Days
from ledgerloom.sources.feeds import with_text_ids
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.scratch import scratch_path
from ledgerloom.sources.versions import MANIFEST_DIR, VersionLog

# Partition column for tables that grow over time. Null for rows without a date.
BOOKING_YEAR = "booking_year"


class UnreadableTableError(RuntimeError):
    """Raised when a job's input table or view has not been built or cannot be read."""


class Warehouse:
    """A collection of named tables, one directory each. `root` defaults to a new scratch directory.

    With `text_ids`, merged and streaming tables store business ids as strings instead of integers.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, text_ids: bool = False
    ):
        self.spark = spark
        self.root = (root or scratch_path(spark, "warehouse")).rstrip("/")
        self.text_ids = text_ids

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def typed(self, schema: str) -> str:
        """Return `schema` with its id columns converted to this warehouse's id type."""
        return with_text_ids(schema) if self.text_ids else schema

    def write(self, name: str, df: DataFrame, day: str | None = None) -> DataFrame:
        """Overwrite the table and read it back. Readers see the previous version until the write commits.

        `day` names a date or yyyymmdd column. If given, the table is partitioned by that column's year, whose
        cardinality is low enough for each task to write its own files. Each file is sorted by `day`, so that
        Parquet can skip months outside a query's range.
        """
        if day:
            year = (
                F.year(day)
                if df.schema[day].dataType == DateType()
                else year_from_key(day)
            )
            df = df.withColumn(BOOKING_YEAR, year).sortWithinPartitions(
                BOOKING_YEAR, day
            )
        version_log = self._versions(name)
        part = {
            "path": version_log.write(df, day and BOOKING_YEAR),
            "schema": df.schema.jsonValue(),
        }
        version_log.publish(version_log.latest(), [part])
        return version_log.scan([part], df.schema).drop(BOOKING_YEAR)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and register it as a temp view of the same name."""
        stored_df = self.write(name, df)
        stored_df.createOrReplaceTempView(name)
        return stored_df

    def read(self, name: str, period: Days | None = None) -> DataFrame:
        """Read the table. If it is partitioned, prune it to the years that overlap `period`."""
        df = self._open(name)
        if period and BOOKING_YEAR in df.columns:
            df = df.filter(
                col(BOOKING_YEAR).between(period.first_day.year, period.last_day.year)
            )
        return df.drop(BOOKING_YEAR)

    def location(self, name: str) -> str:
        """Return the plain Parquet directory of the table's current version, for use by external tools."""
        return self._versions(name).path(self._part(name)["path"])

    def has(self, name: str) -> bool:
        """Return whether `write` has stored a table with this name."""
        return any("schema" in part for part in self._versions(name).latest().parts)

    def tables(self) -> list[str]:
        """List the names of all tables stored by `write`."""
        return [
            name for name in HadoopFiles(self.spark).names(self.root) if self.has(name)
        ]

    def attach(self) -> None:
        """Register every stored table as a temp view, including its partition column if it has one."""
        for name in self.tables():
            self._open(name).createOrReplaceTempView(name)

    def obsolete(self) -> Iterator[str]:
        """Yield unreferenced paths left by earlier runs across all tables, including merged and streaming ones."""
        fs = HadoopFiles(self.spark)
        for name in fs.names(self.root):
            entries = fs.names(self.path(name))
            for table in (
                [name]
                if MANIFEST_DIR in entries
                else [f"{name}/{entry}" for entry in entries]
            ):
                if fs.exists(self.path(f"{table}/{MANIFEST_DIR}")):
                    yield from self._versions(table).obsolete()

    def _versions(self, name: str) -> VersionLog:
        return VersionLog(self.spark, self.path(name))

    def _part(self, name: str) -> dict:
        parts = [
            part for part in self._versions(name).latest().parts if "schema" in part
        ]
        if not parts:
            raise UnreadableTableError(f"There is no table {name} in {self.root}")
        return parts[0]

    def _open(self, name: str) -> DataFrame:
        part = self._part(name)
        try:
            return self._versions(name).scan(
                [part], StructType.fromJson(part["schema"])
            )
        except (PySparkException, Py4JJavaError) as error:
            raise UnreadableTableError(
                f"Cannot read {name} from {self.root}"
            ) from error
