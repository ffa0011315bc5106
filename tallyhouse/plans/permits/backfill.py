"""Backfill each permit's project and works codes from prioritized licence lookup sources.

The steps behave like sequential UPDATE statements, but the permits are joined only once: all sources are
first aggregated into a small array of candidates per licence, which is then applied to each permit in order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import many_to_many_join, update_from
from tallyhouse.plans.permits.codes import (
    MARKER,
    PROJECT_CODE_LENGTH,
    extract_project_code,
)


@dataclass(frozen=True)
class BackfillStep:
    """Configuration for a licence lookup against one source."""

    source_name: str
    where: str = "true"
    """A Spark SQL predicate that filters the source rows."""
    derives_project: bool = False
    """Derive the project code from the works code prefix, for sources that only have works codes."""
    unique_codes: bool = False
    """Use a works code only if it occurs in exactly one row of the source."""
    overwrites: bool = False
    """Also update permits that already have a works code."""


_HAS_MARKER = f"contains(works_code, '{MARKER}')"

DEFAULT_STEPS = (
    BackfillStep(
        "coded_1",
        f"NOT {_HAS_MARKER}",
        derives_project=True,
        unique_codes=True,
        overwrites=True,
    ),
    BackfillStep(
        "coded_1", _HAS_MARKER, derives_project=True, unique_codes=True, overwrites=True
    ),
    BackfillStep("coded_2", f"NOT {_HAS_MARKER}", derives_project=True),
    BackfillStep("coded_2", _HAS_MARKER, derives_project=True),
    BackfillStep("pair_1"),
    BackfillStep("pair_2"),
    BackfillStep("pair_3"),
    BackfillStep("pair_4", "prj_code IS NOT NULL"),
    BackfillStep("override", "works_code IS NOT NULL", overwrites=True),
)

MANUAL_LISTS = ("manual_1", "manual_2")
DETAILS_LIST = "details"

_CANDIDATES_SCHEMA = """array<struct<
    step_no: int, source_name: string, overwrites: boolean,
    pair_count: bigint, source_rows: bigint, pair: struct<prj_code: string, works_code: string>
>>"""


def build_licence_candidates(
    sources: DataFrame, steps: Sequence[BackfillStep] = DEFAULT_STEPS
) -> DataFrame:
    """Return one row per ``licence`` with its candidates, in step order, in the ``offers`` column.

    Each candidate holds a code ``pair`` and the number of distinct pairs that the step found.
    """

    def build_candidate(step_no: int, step: BackfillStep) -> Column:
        agg_exprs = ["count(*)", "sum(times)", "min(struct(prj_code, works_code))"]
        step_aggs = (
            F.expr(f"{expr} FILTER (WHERE step_no = {step_no})") for expr in agg_exprs
        )
        return F.struct(
            F.lit(step_no), F.lit(step.source_name), F.lit(step.overwrites), *step_aggs
        )

    source_rows = sources.select("source_name", "licence", "prj_code", "works_code")
    numbered_steps = dict(enumerate(steps, start=1))
    unique_code_steps = {
        step_no: step for step_no, step in numbered_steps.items() if step.unique_codes
    }
    other_steps = {
        step_no: step
        for step_no, step in numbered_steps.items()
        if not step.unique_codes
    }
    unique_code_rows = (
        source_rows.groupBy("source_name", "works_code")
        .agg(
            F.expr("count(*) AS times"),
            F.expr("max(licence) AS licence"),
            F.expr("max(prj_code) AS prj_code"),
        )
        .where("times = 1")
    )
    candidates = F.array(
        *(build_candidate(step_no, step) for step_no, step in numbered_steps.items())
    ).cast(_CANDIDATES_SCHEMA)
    # Both aggregations combine map-side before shuffling, so a placeholder licence with many pairs causes no skew.
    return (
        _candidate_code_pairs(unique_code_rows, unique_code_steps)
        .union(_candidate_code_pairs(source_rows, other_steps))
        .groupBy("licence", "step_no", "prj_code", "works_code")
        .agg(F.expr("count(*) AS times"))
        .groupBy("licence")
        .agg(
            F.filter(candidates, lambda candidate: candidate["pair_count"] > 0).alias(
                "offers"
            )
        )
    )


def backfill(
    permits: DataFrame, candidates: DataFrame, strict: bool = False
) -> DataFrame:
    """Backfill ``prj_code_auto`` and ``sub_prj_code_auto`` from the output of ``build_licence_candidates``.

    Each step sets both codes together, including nulls. A step with conflicting pairs is skipped or,
    if ``strict``, fails the job when it would apply to a permit.
    """

    def apply_step(current_pair: Column, candidate: Column) -> Column:
        should_update = candidate["overwrites"] | current_pair["works_code"].isNull()
        updated_pair = F.when(
            should_update & (candidate["pair_count"] == 1), candidate["pair"]
        )
        if strict:
            error_message = F.format_string(
                "step %d has several pairs for %s",
                candidate["step_no"],
                "builders_license",
            )
            updated_pair = updated_pair.when(
                should_update, F.raise_error(error_message)
            )
        return updated_pair.otherwise(current_pair)

    pruned_candidates = F.transform(
        "offers", lambda candidate: candidate.dropFields("source_name", "source_rows")
    )
    licence_lookup = candidates.select(
        F.col("licence").alias("builders_license"), pruned_candidates.alias("offers")
    )
    initial_pair = F.expr(
        "named_struct('prj_code', prj_code_auto, 'works_code', sub_prj_code_auto)"
    )
    final_pair = F.aggregate("offers", initial_pair, apply_step)
    assignments = {
        "prj_code_auto": final_pair["prj_code"],
        "sub_prj_code_auto": final_pair["works_code"],
    }
    return update_from(
        permits, licence_lookup, ["builders_license"], assignments, unique_keys=True
    )


def conflicts(permits: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return licences with conflicting code pairs within a step, and the number of permits affected."""
    permit_counts = permits.groupBy(F.col("builders_license").alias("licence")).agg(
        F.expr("count(*) AS permit_rows")
    )
    return (
        candidates.select("licence", F.inline("offers"))
        .where("pair_count > 1")
        .join(permit_counts, "licence", "left")
        .fillna(0, ["permit_rows"])
        .select(
            "step_no",
            "source_name",
            "licence",
            "pair_count",
            "source_rows",
            "permit_rows",
        )
    )


def manual_permits(sources: DataFrame) -> DataFrame:
    """Left join manually maintained permits to their details on licence and select the available permit columns.

    Rows are not deduplicated, and the project code always uses the short form, even if the marker is present.
    """
    manual = sources.where(F.col("source_name").isin(*MANUAL_LISTS)).drop(
        "date_of_issue", "contract_price"
    )
    details = sources.where(F.col("source_name") == DETAILS_LIST).select(
        "licence", "date_of_issue", "contract_price"
    )
    return many_to_many_join(manual, details, ["licence"], how="left").selectExpr(
        "licence AS builders_license",
        f"left(works_code, {PROJECT_CODE_LENGTH}) AS prj_code_auto",
        "works_code AS sub_prj_code_auto",
        "works_name AS sub_prj_name",
        "address AS construction_address",
        "date_of_issue",
        "contract_price",
    )


def _candidate_code_pairs(
    source_rows: DataFrame, steps: dict[int, BackfillStep]
) -> DataFrame:
    """Return one code pair for each source row and matching step."""
    derives_project = F.col("step_no").isin(
        [step_no for step_no, step in steps.items() if step.derives_project]
    )
    source = F.col("source_name")
    matching_steps = [
        F.when((source == step.source_name) & F.expr(step.where), step_no)
        for step_no, step in steps.items()
    ]
    return (
        source_rows.where(
            F.col("licence").isNotNull()
            & source.isin([step.source_name for step in steps.values()])
        )
        .withColumn("step_no", F.explode(F.array(*matching_steps).cast("array<int>")))
        .where("step_no IS NOT NULL")
        .select(
            "licence",
            "step_no",
            "works_code",
            F.when(derives_project, extract_project_code("works_code"))
            .otherwise(F.col("prj_code"))
            .alias("prj_code"),
        )
    )
