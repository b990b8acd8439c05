"""Range partitioning of any sortable value into ranges with roughly equal row counts."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierhouse.functions.times import MICROSECOND_FORMAT

_SAMPLES_PER_RANGE = 64
_JSON_OPTIONS = {"timestampNTZFormat": MICROSECOND_FORMAT}


def sample_for_ranges(df: DataFrame, ranges: int, row_count: int) -> DataFrame:
    """Sample `df` (about `row_count` rows) to estimate range boundaries. The sample size depends only on `ranges`."""
    return df.sample(min(ranges * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0), seed=0)


@dataclass(frozen=True)
class RangeBoundaries:
    """Ascending range boundaries, stored as a literal so that they are identical across tasks and retries.

    Boundaries are estimated from a sample, which affects only how balanced the ranges are, never the result rows.
    """

    text: str
    data_type: ArrayType

    @classmethod
    def of(
        cls, df: DataFrame, value: Column, ranges: int, row_count: int
    ) -> RangeBoundaries:
        """Compute boundaries that split about `row_count` rows into about `ranges` ranges by the struct `value`."""
        sample_df = sample_for_ranges(
            df.select(value.alias("value")), ranges, row_count
        )
        sorted_sample_df = sample_df.agg(
            F.sort_array(F.collect_list("value")).alias("sample")
        )
        indices = F.sequence(
            F.lit(1), F.lit(ranges)
        )  # The last index maps past the sample and yields no boundary.
        boundaries = F.transform(
            indices,
            lambda i: F.get("sample", (i / ranges * F.size("sample")).cast("int")),
        )
        boundaries_json = sorted_sample_df.select(
            F.to_json(F.array_compact(boundaries), _JSON_OPTIONS)
        ).first()[0]
        return cls(boundaries_json, ArrayType(sample_df.schema["value"].dataType))

    @property
    def values(self) -> list[dict]:
        return json.loads(self.text)

    def number(self, df: DataFrame, value: Column, output_column: str) -> DataFrame:
        """Add the range index as `output_column`: the number of boundaries at or below `value`, or 0 for null.

        The binary search is unrolled into one projection per step, which keeps it within whole-stage codegen.
        """
        boundaries = F.sort_array(
            F.from_json(F.lit(self.text), self.data_type, _JSON_OPTIONS)
        )
        df = df.withColumns({"_sought": value, output_column: F.lit(0)})
        range_index = F.col(output_column)
        for bit in reversed(range(len(self.values).bit_length())):
            step = 1 << bit
            should_advance = F.get(boundaries, range_index + (step - 1)) <= F.col(
                "_sought"
            )
            df = df.withColumn(
                output_column,
                F.when(should_advance, range_index + step).otherwise(range_index),
            )
        return df.drop("_sought")
