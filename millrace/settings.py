"""Default job parameters, and tuning options read from the Spark session config."""

from datetime import datetime

from pyspark.sql import SparkSession

# The timestamp that reports and replayed loads use as the current time. No plan reads the wall
# clock, so task retries and report reruns are deterministic.
AS_OF = datetime(2026, 1, 1)

# When a warehouse is rebuilt from feed history, earlier loads are replayed at these cutoffs,
# followed by a final load with no cutoff.
DOCUMENT_CUTOFF = datetime(2025, 10, 1)
DIMENSION_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 7, 1))

BASE_CURRENCY = "USD"
BASE_CURRENCY_NAME = "US Dollar"
CALENDAR_YEARS = (2020, 2030)
UNKNOWN = "Unknown"
UNKNOWN_KEY = -1

BATCH_SIZE = 10_000
DEDUP_WINDOW_DAYS = 30
MAX_RETRIES = 3
SLOW_MS = 5000
SLOW_WINDOW_DAYS = 7
STALE_HOURS = 24
WATERMARK_RETENTION_DAYS = 30

SLICE_ROWS = "spark.millrace.sliceRows"
BROADCAST_KEYS = "spark.millrace.broadcastKeys"
PRUNE_ABOVE_ROWS = "spark.millrace.pruneAboveRows"
PROBED_VERSIONS = "spark.millrace.probedVersions"

# These thresholds only affect the execution plan, never the results.
_TUNING_DEFAULTS = {
    # Order-dependent processing of keys with more rows than this is split into parallel slices.
    SLICE_ROWS: 20_000,
    # Maximum number of 8-byte key hashes to broadcast when pruning a table to a batch's keys.
    BROADCAST_KEYS: 4_000_000,
    # Pruning the target table before a merge is only worthwhile above this row count.
    PRUNE_ABOVE_ROWS: 5_000_000,
    # An as-of join scans a record's versions linearly up to this count, and sorts above it.
    PROBED_VERSIONS: 128,
}


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return a tuning option from the session config, or its default if unset."""
    return int(spark.conf.get(name, str(_TUNING_DEFAULTS[name])))
