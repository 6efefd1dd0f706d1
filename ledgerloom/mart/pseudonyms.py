"""A pseudonymised copy of the star schema for analysts who must not have access to the source ids."""

import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    lit,
    lower,
    sha2,
    substring,
    unhex,
    zeroifnull,
)

from ledgerloom.concurrency import parallel_map
from ledgerloom.mart.star import StarTable
from ledgerloom.operators.joins import union_all
from ledgerloom.sources.tables import create_small_df
from ledgerloom.sources.warehouse import Warehouse

LOOKUP_TABLE = "pseudonym_lookup"

_HEX_DIGITS = 32

# The block size of SHA-256 in bytes, and HMAC's inner and outer pads.
_BLOCK, _PADS = 64, (0x36, 0x5C)


class Pseudonymiser:
    """Generates pseudonyms as the HMAC-SHA-256 of `<kind>:<id>`, keyed with a secret and truncated to 128 bits."""

    def __init__(self, spark: SparkSession, secret: bytes):
        if not secret:
            raise ValueError("Pseudonyms need a secret")
        key = (
            secret if len(secret) <= _BLOCK else hashlib.sha256(secret).digest()
        ).ljust(_BLOCK, b"\0")
        # Use scalar subqueries: literals would leak the key into query plans, and so into event logs and error messages.
        self._inner, self._outer = (
            create_small_df(
                spark, [(bytes(byte ^ pad for byte in key),)], "pad binary"
            ).scalar()
            for pad in _PADS
        )

    def of(self, kind: Column, source_id: Column) -> Column:
        """Return the pseudonym for a string id, or null if the id is null."""
        message = concat(kind, lit(":"), source_id).cast("binary")
        inner_digest = unhex(sha2(concat(self._inner, message), 256))
        return substring(sha2(concat(self._outer, inner_digest), 256), 1, _HEX_DIGITS)


def publish(
    tables: Mapping[StarTable, DataFrame],
    pseudonymiser: Pseudonymiser,
    warehouse: Warehouse,
) -> dict[StarTable, DataFrame]:
    """Pseudonymise all id columns, overwrite each table in `warehouse`, and return the written tables."""

    def write_table(table: StarTable) -> DataFrame:
        masked_cols = {
            name: pseudonymiser.of(lit(kind), col(name))
            for name, kind in _get_id_kinds(table).items()
        }
        return warehouse.write(
            table.name, tables[table].withColumns(masked_cols), table.booking_day
        )

    return dict(
        zip(tables, parallel_map(warehouse.spark, tables, write_table), strict=True)
    )


def store_lookup(
    tables: Mapping[StarTable, DataFrame],
    pseudonymiser: Pseudonymiser,
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite the lookup table that maps each `kind` and `source_id` to its `pseudonym`.

    `warehouse` must not be accessible to readers of the published tables.
    """
    ids = (
        _extract_id_references(tables)
        .select("kind", col("id").alias("source_id"))
        .distinct()
    )
    return warehouse.write(
        LOOKUP_TABLE,
        ids.withColumn("pseudonym", pseudonymiser.of(col("kind"), col("source_id"))),
    )


def count_pseudonym_usage(
    published_tables: Mapping[StarTable, DataFrame],
    lookup: DataFrame,
    pseudonymiser: Pseudonymiser,
) -> DataFrame:
    """Return the lookup with counts of published rows that use each pseudonym as their own key or as a foreign key.

    Pseudonyms don't compress in a shuffle. To reduce shuffle size, published pseudonyms are shuffled as binary
    rather than hex, and the lookup is shuffled without its pseudonym column, which the join recomputes as needed.
    """
    counts = (
        _extract_id_references(published_tables)
        .groupBy(unhex("id").alias("digest"))
        .agg(
            count_if("is_own").alias("own_rows"),
            count_if(~col("is_own")).alias("referring_rows"),
        )
    )
    pseudonym = pseudonymiser.of(col("kind"), col("source_id"))
    joined = lookup.select("kind", "source_id").join(
        counts, unhex(pseudonym) == col("digest"), "left"
    )
    return joined.select(
        "kind",
        "source_id",
        coalesce(lower(F.hex("digest")), pseudonym).alias("pseudonym"),
        *[zeroifnull(name).alias(name) for name in ("own_rows", "referring_rows")],
    )


def _get_id_kinds(table: StarTable) -> dict[str, str]:
    return {
        name: source.removesuffix("_id")
        for name, source in table.columns.items()
        if source in table.feed.ids
    }


def _extract_id_references(tables: Mapping[StarTable, DataFrame]) -> DataFrame:
    return union_all(
        df.selectExpr(
            f"'{kind}' AS kind", f"{name} AS id", f"{index == 0} AS is_own"
        ).filter("id IS NOT NULL")
        for table, df in tables.items()
        for index, (name, kind) in enumerate(_get_id_kinds(table).items())
    )
