"""Row-count snapshot collection for the monitor."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.sources import schemas
from tallyhouse.sources.table import Table

logger = logging.getLogger(__name__)


def collect_row_counts(
    table_names: Sequence[str],
    read_table: Callable[[str], DataFrame],
    history: Table,
    run_time: datetime,
    max_workers: int = 8,
) -> list[str]:
    """Append each table's exact row count to ``history`` and return the names of tables that could not be read.

    Tables that already have a snapshot at ``run_time`` are skipped, so a rerun adds only the missing ones.
    Most count jobs are too small to saturate a cluster, so up to ``max_workers`` run concurrently.
    """

    def try_count_rows(name: str) -> int | None:
        try:
            return read_table(name).count()
        except (PySparkException, Py4JJavaError, OSError) as error:
            logger.error("Cannot count %s: %s", name, error)
            return None

    existing_snapshots = history.create(schemas.ROW_SNAPSHOTS).read()
    is_counted = (F.col("create_time") == timestamp_ntz_literal(run_time)) & F.col(
        "table_name"
    ).isin(list(table_names))
    max_id, counted_tables = existing_snapshots.agg(
        F.max("id"), F.collect_set(F.when(is_counted, F.col("table_name")))
    ).first()
    pending_tables = sorted(set(table_names) - set(counted_tables))
    with ThreadPoolExecutor(max_workers) as pool:
        row_counts = {
            name: count
            for name, count in zip(
                pending_tables, pool.map(try_count_rows, pending_tables)
            )
            if count is not None
        }
    if row_counts:
        records = [
            (snapshot_id, *entry)
            for snapshot_id, entry in enumerate(row_counts.items(), (max_id or 0) + 1)
        ]
        new_snapshots = existing_snapshots.sparkSession.createDataFrame(
            records, "id bigint, table_name string, row_count bigint"
        )
        history.append(
            new_snapshots.withColumn(
                "create_time", timestamp_ntz_literal(run_time)
            ).coalesce(1)
        )
    return [name for name in pending_tables if name not in row_counts]
