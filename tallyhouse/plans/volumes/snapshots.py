"""Configuration and snapshot filters for the row-count monitor and its reports."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal

TABLE = ["table_name"]
SNAPSHOT_ORDER = ["create_time", "id"]


@dataclass(frozen=True)
class MonitorConfig:
    """Configuration for a single monitor run."""

    run_time: datetime
    lookback_days: int = 7
    """Maximum snapshot age in whole days, so 7 includes anything under eight days old."""
    excluded_prefix: str = "dwd"
    """Case-sensitive prefix of table names to exclude from monitoring. An empty string excludes none."""
    stable_share: float = 1.0
    """A table is muted when at least this fraction of its snapshots is at its maximum row count."""
    tolerated_repeats: int = 1
    """Number of consecutive repeats of a row count allowed before the table is labelled as unchanged."""

    @property
    def lookback(self) -> timedelta:
        """The age at which a snapshot leaves the lookback window."""
        return timedelta(days=self.lookback_days + 1)

    @property
    def start(self) -> datetime:
        """The exclusive start of the lookback window. Snapshots dated after the run time are also included."""
        return self.run_time - self.lookback

    @property
    def is_excluded(self) -> Column:
        """Whether ``table_name`` is excluded from monitoring."""
        return (
            F.col("table_name").startswith(self.excluded_prefix)
            if self.excluded_prefix
            else F.lit(False)
        )


def usable(snapshots: DataFrame) -> DataFrame:
    """Return valid snapshots: those with a table name, a timestamp and a non-negative row count."""
    return snapshots.where(
        "table_name IS NOT NULL AND create_time IS NOT NULL AND row_count >= 0"
    )


def filter_monitored_snapshots(
    snapshots: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return the valid snapshots of monitored tables within the lookback window."""
    return usable(snapshots).where(
        (F.col("create_time") > timestamp_ntz_literal(config.start))
        & ~config.is_excluded
    )
