"""Text cleanup shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(c: Column | str) -> Column:
    """Status or code text trimmed of surrounding spaces and upper-cased; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))

