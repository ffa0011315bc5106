"""Update a stored table from the rows of another table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import update_from
from tallyhouse.sources.table import SchemaMismatch, Table


def update_table(
    target: Table,
    source: DataFrame,
    keys: Mapping[str, str],
    columns: Mapping[str, str],
    order: Sequence[Column | str] = (),
) -> None:
    """Update ``columns`` in rows that match ``source`` on ``keys``. Both map target to source column names.

    For duplicate source keys, all values come from the last row in ascending ``order``. Without an order,
    conflicting duplicates fail the update. Rows are never inserted or deleted, and a failed update leaves the
    table unchanged.
    """
    target_df = target.read()
    if missing_columns := {*keys, *columns} - set(target_df.columns):
        raise SchemaMismatch(
            f"the table has no column {', '.join(sorted(missing_columns))}"
        )
    aliases = {name: f"_new_{index}" for index, name in enumerate(columns)}
    updates = source.select(
        *(
            F.col(source_col).alias(target_col)
            for target_col, source_col in keys.items()
        ),
        *(
            F.col(source_col).alias(aliases[target_col])
            for target_col, source_col in columns.items()
        ),
        *([F.struct(*order).alias("_order")] if order else []),
    )
    assignments = {name: F.col(alias) for name, alias in aliases.items()}
    target.replace(
        update_from(
            target_df,
            updates,
            list(keys),
            assignments,
            order=["_order"] if order else [],
        )
    )
