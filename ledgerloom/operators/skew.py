"""Hot key detection for choosing between a cheap plan and a skew-tolerant one. Both return the same rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

SAMPLE_FRACTION = 0.001

# With fewer sampled rows than this, a hot key is indistinguishable from sampling noise.
_MIN_SAMPLE_HITS = 5


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicate rows, partitioning by `key` unless one of its values (including null) is hot.

    Duplicates share a key, so a single shuffle serves both deduplication and any later aggregation or join on
    that key. A hot key would land in a single task, so skewed data is partitioned by all columns instead.
    """
    return (df if has_hot_key(df, key) else df.repartition(key)).distinct()


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Estimate from a sample whether any key value would fill more than half of an average shuffle partition."""
    counts_df = df.select(key).sample(SAMPLE_FRACTION, seed=1).groupBy(key).count()
    max_count, sample_size = counts_df.select(
        zeroifnull(F.max("count")), F.sum("count")
    ).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        max_count >= _MIN_SAMPLE_HITS and max_count > sample_size / num_partitions / 2
    )
