"""Row-count monitoring over a stream of snapshots."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.volumes.alerts import find_conflicting_rules
from tallyhouse.plans.volumes.incremental import IncrementalMonitor
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources import schemas
from tallyhouse.sources.table import Load, Table
from tallyhouse.streaming.feeds import Feed, read_parquet_stream

logger = logging.getLogger(__name__)

DEFAULT_REFRESH_INTERVAL = timedelta(hours=3)


def create_snapshot_feed(
    spark: SparkSession,
    path: str,
    checkpoint: str,
    interval: timedelta | None = DEFAULT_REFRESH_INTERVAL,
) -> Feed:
    """Create a snapshot feed that polls ``path`` every ``interval``. If None, it reads available files and stops."""
    return Feed(
        read_parquet_stream(spark, path, schemas.ROW_SNAPSHOTS), checkpoint, interval
    )


def monitor_row_counts(
    feed: Feed,
    rules: DataFrame,
    snapshots: Table,
    warnings: Table,
    get_config: Callable[[], MonitorConfig],
    conflicts: Table,
) -> StreamingQuery:
    """Store incoming snapshots, and update the warnings and the labels of the current day's snapshots.

    ``get_config`` supplies the run time and is called once per refresh. A refresh runs on every start and trigger
    interval, even without new data, so warnings still expire when the feed is idle. Only tables affected by a new
    snapshot, a rule change or elapsed time are re-evaluated.
    """
    conflicts.replace(find_conflicting_rules(rules))
    monitor = IncrementalMonitor(snapshots, warnings, feed.own_table("timers"))

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        config = get_config()
        logger.info(
            "Judged %d tables as of %s",
            monitor.refresh(batch_df, load_id, rules, config),
            config.run_time,
        )

    return feed.with_heartbeat().follow(
        process_batch, snapshots, warnings, monitor.timers
    )
