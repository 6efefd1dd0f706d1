"""A copy-on-write Parquet table in which each merge rewrites only the affected files."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from ledgerloom.functions.search import search_sorted
from ledgerloom.operators.joins import join_skewed, union_all
from ledgerloom.sources.versions import Version, VersionLog
from ledgerloom.sources.warehouse import Warehouse

# Target number of keys per part. A part is split at 1.5x this size, and small adjacent parts are compacted.
KEYS_PER_PART = 2_000_000

_SAMPLES_PER_PART = 16

Change = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A table that is range-partitioned into parts on a non-null `key`.

    Each part covers the range from its `start` up to the next part's, so every existing or new key maps to exactly one
    part and small files cannot accumulate. Without a key the table has a single part, which suits summaries that are
    rewritten in full. An update with a streaming `batch` id is skipped if that batch has already been committed.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, key: str | None = None
    ):
        self._versions = VersionLog(warehouse.spark, warehouse.path(name))
        self._schema = warehouse.typed(schema)
        self._key = key

    def version(self) -> Version:
        return self._versions.latest()

    def read(self) -> DataFrame:
        return self._versions.scan(self.version().parts, self._schema)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`, scanning only the parts that cover those keys."""
        parts = self.version().parts
        stored_df = self._versions.scan(
            [parts[i] for i in self._owners(parts, keys)], self._schema
        )
        return join_skewed(
            stored_df, keys.select(self._key).distinct(), [self._key], "semi"
        )

    def update(
        self, change: Change, batch: int | None = None, keys: DataFrame | None = None
    ) -> None:
        """Apply `change` to the stored rows and commit the result. With `keys`, rewrite only the parts covering them."""
        current = self.version()
        if batch is not None and batch <= current.batch:
            return
        affected = (
            range(len(current.parts))
            if keys is None
            else self._owners(current.parts, keys)
        )
        stored_df = self._versions.scan(
            [current.parts[i] for i in affected], self._schema
        )
        updated_df = change(stored_df)
        if not self._key:
            parts = [{"path": self._versions.write(updated_df)}]
        elif affected or not current.parts:
            all_keys = (
                updated_df
                if keys is None
                else union_all([stored_df.select(self._key), keys.select(self._key)])
            )
            parts = self._rewrite(
                current.parts or [{"start": None}],
                set(affected or [0]),
                updated_df,
                all_keys,
            )
        else:
            parts = current.parts
        self._versions.publish(current, parts, -1 if batch is None else batch)

    def merge(self, updates: DataFrame, resolve: Change) -> None:
        """Upsert `updates`, replacing the rows of each key with `resolve` applied to its stored and incoming rows."""
        keys = updates.select(self._key).distinct()

        def upsert(stored_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = (
                join_skewed(stored_df, keys, [self._key], how)
                for how in ("semi", "anti")
            )
            return union_all([unmatched_df, resolve(union_all([matched_df, updates]))])

        self.update(upsert, keys=updates)

    def _owners(self, parts: Sequence[dict], keys: DataFrame) -> list[int]:
        if len(parts) < 2:
            return list(range(len(parts)))
        return sorted(
            row[0] for row in keys.select(self._owner(parts, keys)).distinct().collect()
        )

    def _owner(self, parts: Sequence[dict], rows: DataFrame) -> Column:
        return search_sorted(
            col(self._key),
            [part["start"] for part in parts[1:]],
            rows.schema[self._key].dataType,
        )

    def _rewrite(
        self,
        parts: Sequence[dict],
        affected: set[int],
        rows: DataFrame,
        census: DataFrame,
    ) -> list[dict]:
        """Replace the `affected` parts with `rows`, re-splitting each contiguous run on keys sampled from `census`."""
        step = max(KEYS_PER_PART // _SAMPLES_PER_PART, 1)
        sample = (
            census.select(self._key).filter(xxhash64(self._key) % step == 0).distinct()
        )
        samples_by_part = defaultdict(list)
        for _, i, key_str in sorted(
            sample.select(
                "*", self._owner(parts, rows), sample[0].cast("string")
            ).collect()
        ):
            samples_by_part[i].append(key_str)

        new_parts = []
        for is_affected, run in groupby(range(len(parts)), affected.__contains__):
            run = list(run)
            if is_affected:
                new_parts += [
                    {"start": start}
                    for start in (
                        parts[run[0]]["start"],
                        *_split_points(run, samples_by_part, step),
                    )
                ]
            else:
                new_parts += [parts[i] for i in run]

        partitioned_df = rows.withColumn("part", self._owner(new_parts, rows)).hint(
            "rebalance", "part"
        )
        output_dir = self._versions.write(
            partitioned_df.sortWithinPartitions("part", self._key), "part"
        )
        for path in self._versions.names(output_dir):
            new_parts[int(path.rpartition("=")[2])]["path"] = path
        return [part for part in new_parts if "path" in part]


def _split_points(
    part_indices: list[int], samples_by_part: dict[int, list[str]], step: int
) -> list[str]:
    keys = [key for i in part_indices for key in samples_by_part[i]]
    num_parts = round(len(keys) * step / KEYS_PER_PART)
    return [keys[len(keys) * i // num_parts] for i in range(1, num_parts)]
