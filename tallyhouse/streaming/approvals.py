"""Daily decision counts from a feed in which actions may be duplicated or arrive weeks late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.approvals.status import DECISIONS, get_item_departments
from tallyhouse.scratch import materialize
from tallyhouse.sources.parquet_table import ParquetTable, Rollup, by_day
from tallyhouse.sources.table import Load
from tallyhouse.streaming.feeds import Feed

# Duplicates of an action fall on the same day, so a batch only needs to read the partitions for its own days.
DECISION_LAYOUT = by_day("decision_day")

_DECISION_TOTALS_ROLLUP = Rollup(
    ["department", "decision_day"], {status: f"sum({status})" for status in DECISIONS}
)


def count_decisions(
    feed: Feed, items: DataFrame, counts: ParquetTable, processed: ParquetTable
) -> StreamingQuery:
    """Maintain daily counts of approvals, refusals and withdrawals per department.

    ``processed`` stores the serial numbers already counted, so duplicates are detected however late they
    arrive. It is written last, so a replayed batch still treats the same actions as new.
    """
    departments = materialize(get_item_departments(items))
    dedup_keys = processed.create("serial_no bigint, decision_day date").schema.names

    def process_batch(batch_df: DataFrame, load_id: Load) -> None:
        decisions = materialize(
            batch_df.where(
                F.col("status").isin(DECISIONS) & F.col("handled_at").isNotNull()
            )
            .select(
                "serial_no",
                "item_id",
                "status",
                to_calendar_date("handled_at").alias("decision_day"),
            )
            .distinct()
        )
        new_df = decisions.join(
            processed.read_matching(decisions.select(*dedup_keys)),
            "serial_no",
            "left_anti",
        )
        flags = (
            (F.col("status") == status).cast("long").alias(status)
            for status in DECISIONS
        )
        increments = skew_join(new_df, departments, ["item_id"], "left").select(
            *_DECISION_TOTALS_ROLLUP.keys, *flags
        )
        counts.accumulate(increments, _DECISION_TOTALS_ROLLUP, load_id)
        processed.append(new_df.select(*dedup_keys), load_id)

    return feed.follow(process_batch, counts, processed)
