"""Reports on late-arriving records, and on the records that a load-time watermark misses or duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.columns import column, quoted
from tierhouse.functions.times import as_utc, moment


@dataclass(frozen=True)
class DailySchedule:
    """A daily load schedule from `first_day` through `last_day`, running at `hour` in the time zone `zone`."""

    first_day: date
    last_day: date
    hour: int = 6
    zone: str = "America/New_York"

    @property
    def run_times(self) -> list[datetime]:
        """The scheduled run times in UTC, accounting for daylight saving time."""
        run_dates = (
            self.first_day + timedelta(offset)
            for offset in range((self.last_day - self.first_day).days + 1)
        )
        return [
            as_utc(datetime.combine(run_date, time(self.hour), ZoneInfo(self.zone)))
            for run_date in run_dates
        ]


def times_loaded(
    df: DataFrame, landed_at_col: str, changed_at_col: str, schedule: DailySchedule
) -> DataFrame:
    """Simulate the schedule with a load-time watermark, adding first_seen_at and times_loaded to each record.

    The first run loads every record that has landed. Later runs load the landed records that changed after the previous
    run. The runs that load a record therefore form a contiguous index range and are counted without enumerating them.
    """
    run_times = schedule.run_times
    run_array = F.split(F.lit(",".join(map(str, run_times))), ",").cast(
        "array<timestamp_ntz>"
    )
    last_index = len(run_times) - 1

    def next_run_index(timestamp_col: str) -> Column:
        """Return the index of the first run at or after a timestamp: `last_index + 1` if there is none, 0 for null."""
        days = (
            (column(timestamp_col) - moment(run_times[0] - timedelta(hours=12)))
            .cast("interval day")
            .cast("int")
        )
        nearest = F.least(F.greatest(days, F.lit(0)), F.lit(last_index))
        return F.when(
            F.get(run_array, nearest) < column(timestamp_col), nearest + 1
        ).otherwise(nearest)

    index_columns = {
        "_seen": next_run_index(landed_at_col),
        "_overtaken": next_run_index(changed_at_col),
    }
    load_count = F.expr(
        f"int(_seen = 0) + greatest(least(_overtaken, {last_index}) - greatest(_seen, 1) + 1, 0)"
    )
    result_df = df.withColumns(index_columns).withColumns(
        {"first_seen_at": F.get(run_array, "_seen"), "times_loaded": load_count}
    )
    return result_df.drop(*index_columns)


def compute_lateness_percentiles(
    df: DataFrame, event_date_col: str, landed_at_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the maximum and approximate percentiles of arrival delay per group, in days since the event date."""
    days_late = F.datediff(column(landed_at_col).cast("date"), column(event_date_col))
    return (
        df.where(column(event_date_col).isNotNull())
        .groupBy(*map(quoted, group_by))
        .agg(
            F.count("*").alias("row_count"),
            F.max(days_late).alias("max_days"),
            F.percentile_approx(days_late, [0.5, 0.9, 0.99], 2000).alias("_estimates"),
        )
        .withColumns(
            {
                f"p{percentile}_days": F.get("_estimates", i)
                for i, percentile in enumerate((50, 90, 99))
            }
        )
        .drop("_estimates")
    )
