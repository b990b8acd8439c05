"""Spark session settings that control partitioning and batch sizes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Minimum row count for a key to be treated as skewed, and for a slice of an ordered window.
MIN_SLICE_ROWS = Setting("spark.tierhouse.minSliceRows", 20_000)

# A keyed table of n^2 times this size has n directories: 64 at 1 GB and about 20,000 at 100 TB.
FOLDER_SCALE_BYTES = Setting("spark.tierhouse.folderScaleBytes", 256 << 10)

# Maximum number of new files a stream processes per batch. Each batch is committed separately.
FILES_PER_STEP = Setting("spark.tierhouse.filesPerStep", 10_000)
