"""Read and write the daily delivery: a directory with one CSV export per feed."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.dates import DateFormats
from ledgerloom.functions.text import null_if_marker, quoted
from ledgerloom.sources.csv_files import read_csv
from ledgerloom.sources.feeds import FEEDS, Feed
from ledgerloom.sources.files import HadoopFiles
from ledgerloom.sources.tables import nan_as_null

# Optional manifest describing a delivery's format: a JSON object with `text_ids` or `date_format`.
MANIFEST_FILE = "delivery.json"

# Quotes within a field are escaped by doubling; there is no other escape character.
_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Gzip is not splittable, so cap each compressed file at a size that a single task can handle.
ROWS_PER_COMPRESSED_FILE = 500_000


@dataclass(frozen=True)
class Delivery:
    """A directory in which each feed's `file_name` is a CSV file with a header, or a directory of such files.

    With `text_ids`, IDs are kept as strings instead of being cast to integers. `date_format` is for dates
    that are not yyyy-M-d: either one Spark datetime pattern for all date columns, or a pattern per column name.
    """

    folder: str
    text_ids: bool = False
    date_format: DateFormats = None

    @classmethod
    def described_in(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Create a delivery for `folder`, using the options in its `MANIFEST_FILE` if present."""
        files = HadoopFiles(spark)
        path = f"{folder}/{MANIFEST_FILE}"
        return (
            cls(folder, **json.loads(files.read_text(path)))
            if files.exists(path)
            else cls(folder)
        )

    def path(self, feed: Feed) -> str:
        return f"{self.folder.rstrip('/')}/{feed.file_name}"

    def has(self, spark: SparkSession, feed: Feed) -> bool:
        return HadoopFiles(spark).exists(self.path(feed))

    def require(self, spark: SparkSession) -> None:
        """Raise `FileNotFoundError` listing what is missing if the delivery is incomplete."""
        if not HadoopFiles(spark).exists(self.folder):
            raise FileNotFoundError(
                f"The delivery folder does not exist: {self.folder}"
            )
        missing = [feed.file_name for feed in FEEDS if not self.has(spark, feed)]
        if missing:
            raise FileNotFoundError(
                f"The delivery in {self.folder} lacks {', '.join(missing)}"
            )

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a feed, matching columns by header name and casting them to their declared types.

        Null markers become null and other strings are unchanged. Columns that the feed does not
        declare are kept as strings. A value that cannot be cast fails the job instead of silently
        becoming null.
        """
        raw_df = read_csv(spark, self.path(feed))
        aliases = {
            alias: name
            for alias, name in feed.header_aliases.items()
            if name not in raw_df.columns
        }
        columns = [aliases.get(name, name) for name in raw_df.columns]
        normalized_df = raw_df.select(
            [null_if_marker(quoted(name)) for name in raw_df.columns]
        ).toDF(*columns)
        return nan_as_null(
            normalized_df.selectExpr(*[self._typed(feed, name) for name in columns]),
            feed,
        )

    def write(self, rows: DataFrame, feed: Feed, compressed: bool = False) -> None:
        """Export a feed's rows unchanged, as a directory of CSV files with headers. Fails if the path exists.

        With `compressed`, files are gzipped and can be read back the same way.
        """
        compression_options = (
            {"compression": "gzip", "maxRecordsPerFile": ROWS_PER_COMPRESSED_FILE}
            if compressed
            else {}
        )
        rows.write.options(
            **_DIALECT,
            **compression_options,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        ).csv(self.path(feed))

    def _typed(self, feed: Feed, name: str) -> str:
        data_type = (
            "string"
            if self.text_ids and name in feed.ids
            else feed.columns.get(name, "string")
        )
        if data_type == "string":
            return quoted(name)
        error_expr = (
            f"raise_error('{feed.file_name}: {name} is not a {data_type}: ' || {name})"
        )
        return f"coalesce(try_cast({name} AS {data_type}), CASE WHEN trim({name}) != '' THEN {error_expr} END) AS {name}"
