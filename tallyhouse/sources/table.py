"""Storage-independent interface for the tables that jobs write to."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, NumericType, StructType

from tallyhouse.functions.times import timestamp_ntz_literal

logger = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """Raised when a DataFrame's schema is incompatible with the target table."""


class WriteFailedError(RuntimeError):
    """Raised when a write has exhausted all retry attempts."""


@dataclass(frozen=True)
class Load:
    """An idempotency key that lets a table detect a write it has already committed.

    A one-off load needs only a name. A recurring feed reuses its name with an increasing ``sequence``, so the
    table only has to store one high-water mark per feed.
    """

    name: str
    sequence: int = 0


@dataclass(frozen=True)
class Retry:
    """The maximum number of write attempts and the delay between them."""

    attempts: int = 10
    wait_seconds: float = 5.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a write needs at least one attempt")

    def run(self, write_fn: Callable[[], None]) -> None:
        """Call ``write_fn`` with retries, raising ``WriteFailedError`` if all fail. ``ValueError`` is not retried."""
        for attempt in range(1, self.attempts + 1):
            try:
                write_fn()
                return
            except ValueError:
                raise
            except Exception as error:
                if attempt == self.attempts:
                    raise WriteFailedError(
                        f"gave up after {attempt} attempts"
                    ) from error
                logger.warning(
                    "Attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                time.sleep(self.wait_seconds)


class Table(ABC):
    """A table with atomic writes.

    Input columns are matched by name, and missing columns are filled with nulls. Writing to a table
    that does not exist creates it with the input schema.
    """

    @abstractmethod
    def create(self, schema: StructType | str) -> Self:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append rows, retrying on failure. An already committed ``load`` is skipped."""

    @abstractmethod
    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""

    @abstractmethod
    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""

    @abstractmethod
    def truncate(self) -> None:
        """Remove all rows and keep the schema."""

    @property
    def schema(self) -> StructType:
        """The table's schema."""
        return self.read().schema

    def read_after(self, column: str, start: datetime) -> DataFrame:
        """Return the rows whose timestamp ``column`` is after ``start``."""
        return self.read().where(F.col(column) > timestamp_ntz_literal(start))

    def revise_day(
        self, rows: DataFrame, keys: Sequence[str], column: str, day: date
    ) -> None:
        """Upsert ``rows``, which must be new versions of all existing rows whose timestamp ``column`` is on ``day``."""
        self.upsert(rows, keys)

    def reclaim(self) -> None:
        """Free the storage used by replaced rows. A no-op for backends that handle this themselves, such as databases."""


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer can recognize as empty."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).where(F.lit(False)).select().to(parsed_schema.toNullable())


def align_schema_by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by name, filling missing ones with nulls. Reject extra or incompatible columns."""
    errors = []
    for field in rows.schema:
        if field.name not in schema.names:
            errors.append(f"the table has no column {field.name}")
        elif not _is_assignable(
            field.dataType, target_type := schema[field.name].dataType
        ):
            errors.append(
                f"{field.name} is {field.dataType.simpleString()}, not {target_type.simpleString()}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
    return rows.to(schema)


def align_schema_by_position(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align columns to ``schema`` by position, validating the column count and types."""
    if len(rows.columns) != len(schema):
        raise SchemaMismatch(
            f"{len(rows.columns)} columns cannot fill a table of {len(schema)}"
        )
    return align_schema_by_name(rows.toDF(*schema.names), schema)


def _is_assignable(source_type: DataType, target_type: DataType) -> bool:
    both_numeric = isinstance(source_type, NumericType) and isinstance(
        target_type, NumericType
    )
    return (
        both_numeric
        or isinstance(source_type, NullType)
        or source_type.simpleString() == target_type.simpleString()
    )
