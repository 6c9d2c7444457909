"""End-date the last version of each deleted record, even when changes arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.latest import change_sort_key, latest


def get_deleted_records(
    versions: DataFrame, deletions: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per record that was deleted after its latest version or has only deletions.

    Each row holds that version, with its timestamp as ``valid_from`` and its change id as
    ``version_change_id``. ``valid_to`` is the timestamp of the first subsequent deletion. The
    ``deletions`` columns come from the last deletion, so the row supersedes all earlier changes.
    """
    sort_key = change_sort_key()
    metadata_cols = [name for name in deletions.columns if name not in key_cols]
    version_cols = {
        "valid_from": F.col("last_modified"),
        "version_change_id": F.col("change_id"),
    }
    latest_df = (
        latest(versions, key_cols)
        .withColumns(version_cols)
        .withColumn("_seen", sort_key)
        .drop(*metadata_cols)
    )
    later_deletions = lookup_join(deletions, latest_df, key_cols).filter(
        F.isnull("_seen") | (sort_key > F.col("_seen"))
    )
    deleted_df = later_deletions.groupBy(*key_cols).agg(
        F.min_by("last_modified", sort_key).alias("valid_to"),
        F.max_by(
            F.struct(*later_deletions.drop(*key_cols, "_seen").columns), sort_key
        ).alias("_final"),
    )
    return deleted_df.select(*key_cols, "valid_to", "_final.*")
