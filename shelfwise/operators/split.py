"""Train/test splits.

``hash_split`` is the default: a row is a training row when the MD5 bucket of
``'<seed>:<user>:<item>'`` is below ``train_share * 10000``.  It is a pure
function of the values, so it does not change with partitioning, row order or
re-execution after a lost executor, and all rows of one pair land on the same
side.  ``random_split`` reproduces a row-level random split (each row
independently, seeded), which only repeats on the same partition layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import seeded_bucket

BUCKETS = 10000


def hash_split(
    rows: DataFrame, seed: int = 42, train_share: float = 0.8, user: str = "user", item: str = "item", split: str = "split"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') from the seeded hash of the pair."""
    cut = int(round(train_share * BUCKETS))
    bucket = seeded_bucket(seed, user, item, buckets=BUCKETS)
    return rows.withColumn(split, F.when(bucket < cut, F.lit("train")).otherwise(F.lit("test")))


def random_split(rows: DataFrame, seed: int = 42, train_share: float = 0.8, split: str = "split") -> DataFrame:
    """Add ``split``: each row independently 'train' with probability ``train_share``.

    The draws go by position, so rows are sorted within their partitions first.  They
    are dealt out evenly before, so that no task sorts all rows of a busy reader."""
    rows = rows.repartition(*rows.columns).sortWithinPartitions(*rows.columns)
    return rows.withColumn(split, F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test")))
