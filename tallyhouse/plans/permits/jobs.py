"""Jobs that run the permit repair pipeline end to end or one stage at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.spread import widen
from tallyhouse.plans.loading.jobs import update_table
from tallyhouse.plans.permits.backfill import (
    DETAILS_LIST,
    backfill,
    conflicts,
    build_licence_candidates,
    manual_permits,
)
from tallyhouse.plans.permits.matching import match_registry
from tallyhouse.scratch import materialize
from tallyhouse.sources.table import Load, Table


def repair_permits(
    permits: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the result of ``refresh_permits`` without writing it to a table, for use in reports."""
    return _append_manual_and_match(
        backfill(permits, build_licence_candidates(sources)), sources, registry
    )


def refresh_permits(
    permits: DataFrame,
    sources: DataFrame,
    registry: DataFrame,
    target: Table,
    rejects: Table,
    strict: bool = False,
    load: Load | None = None,
) -> None:
    """Backfill the codes, append the manual permits, match all rows to the registry and publish atomically.

    If ``permits`` is read from ``target`` itself, pass a ``load`` ID to make retries idempotent.
    Otherwise a retry would append the manual permits again.
    """
    backfilled = _backfill_and_reject(permits, sources, rejects, strict, load)
    target.replace(_append_manual_and_match(backfilled, sources, registry), load)


def backfill_permits(
    permits: DataFrame,
    sources: DataFrame,
    target: Table,
    rejects: Table,
    strict: bool = False,
) -> None:
    """Backfill codes by licence, writing the permits to ``target`` and ambiguous licences to ``rejects``."""
    target.replace(_backfill_and_reject(permits, sources, rejects, strict))


def append_manual_permits(
    sources: DataFrame, target: Table, load: Load | None = None
) -> None:
    """Append the manually maintained permits to ``target``. Missing columns are set to null."""
    target.append(manual_permits(sources), load)


def match_permits(permits: DataFrame, registry: DataFrame, target: Table) -> None:
    """Fill in codes by matching names against the registry and write the permits to ``target``."""
    target.replace(match_registry(permits, registry))


def update_details(sources: DataFrame, target: Table) -> None:
    """Update each permit's date and price from its licence's latest details row, breaking ties by highest price."""
    details = sources.where(F.col("source_name") == DETAILS_LIST)
    columns = ["date_of_issue", "contract_price"]
    update_table(
        target,
        details,
        {"builders_license": "licence"},
        dict(zip(columns, columns)),
        order=columns,
    )


def _backfill_and_reject(
    permits: DataFrame,
    sources: DataFrame,
    rejects: Table,
    strict: bool,
    load: Load | None = None,
) -> DataFrame:
    candidates = materialize(build_licence_candidates(sources))
    rejects.replace(conflicts(permits, candidates), load)
    return backfill(permits, candidates, strict)


def _append_manual_and_match(
    backfilled: DataFrame, sources: DataFrame, registry: DataFrame
) -> DataFrame:
    all_permits = backfilled.unionByName(
        manual_permits(sources), allowMissingColumns=True
    )
    return match_registry(widen(materialize(all_permits)), registry)
