"""Project and works codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The project code is a prefix of the works code, and is longer when the marker is present.
PROJECT_CODE_LENGTH = 24
MARKED_PROJECT_CODE_LENGTH = 30
MARKER = "FS"

# Placeholder that clerks enter when a permit has no licence number.
NO_LICENCE = "无"


def extract_project_code(works_code: str) -> Column:
    """Extract the project code prefix from a works code. Codes shorter than the prefix are returned unchanged."""
    has_marker = F.col(works_code).contains(MARKER)
    return F.left(
        works_code,
        F.when(has_marker, MARKED_PROJECT_CODE_LENGTH).otherwise(PROJECT_CODE_LENGTH),
    )
