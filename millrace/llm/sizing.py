"""Join strategy selection based on the measured size of the smaller side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import settings


def broadcast_if_small(df: DataFrame, measured_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the ``BROADCAST_KEYS`` limit, at 8 bytes per key hash.

    Larger DataFrames fall back to a shuffle join, which gives the same result.
    """
    max_bytes = 8 * settings.get_tuning_value(df.sparkSession, settings.BROADCAST_KEYS)
    return F.broadcast(df) if (measured_bytes or 0) <= max_bytes else df
