"""Text labels as people mean them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_label(col: Column | str) -> Column:
    """A label without its case variants and outer spaces."""
    return F.lower(F.trim(col))
