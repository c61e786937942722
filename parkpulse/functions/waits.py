"""Wait-time categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wait_category(wait: Column) -> Column:
    """First match wins: 0 'None', <= 15 'Short' (negatives too), <= 45 'Medium',
    > 45 'Long', NULL 'Unknown'.  Whether the ride is open plays no part."""
    return (
        F.when(wait == 0, "None")
        .when(wait <= 15, "Short")
        .when(wait <= 45, "Medium")
        .when(wait > 45, "Long")
        .otherwise("Unknown")
    )
