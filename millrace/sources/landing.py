"""Reader for ERP extracts in the landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.config.feeds import Feed, get_all_feeds
from millrace.functions.dates import timestamp_ntz_lit
from millrace.sources.records import FeedRowSource
from millrace.storage.files import Folder
from millrace.storage.warehouse import TableVersions

CONTROL_SCHEMAS = {
    "job_log": """
        log_id bigint, job_name string, job_id string, start_time timestamp_ntz,
        end_time timestamp_ntz, status string, rows_processed int, error_message string,
        created_at timestamp_ntz
    """,
    "dead_letter": """
        dead_letter_id bigint, source_system string, source_table string, source_id string,
        payload string, error_message string, created_at timestamp_ntz, retry_count int,
        last_retry_at timestamp_ntz, resolved_at timestamp_ntz
    """,
}


@dataclass(frozen=True)
class Landing(FeedRowSource):
    """A landing folder with one ``<feed>.<format>`` file or subfolder per feed.

    ``start`` (inclusive) and ``end`` (exclusive) optionally filter rows by extraction time. Feeds
    listed in ``whole`` are never filtered.
    """

    spark: SparkSession
    folder: str
    start: datetime | None = None
    end: datetime | None = None
    checked: bool = True
    whole: Sequence[str] = ()

    def path(self, name: str, file_format: str = "parquet") -> str:
        return f"{self.folder}/{name}.{file_format}"

    def before(self, end: datetime) -> "Landing":
        return replace(self, end=end)

    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        if feed.format == "jdbc":
            cast_columns = [
                F.col(name).cast(dtype).alias(name)
                for name, dtype in feed.types.items()
            ]
            df = self.as_delivered(feed).select(cast_columns)
        else:
            path = self.path(feed.name, feed.format)
            df = self.spark.read.load(path, feed.format, feed.schema, **feed.options)
        return self._limited(df, feed)

    def files(self, feed: Feed) -> dict[str, list[int]]:
        """Return the size and modification time of each of a feed's files, keyed by path."""
        return Folder(self.spark, self.path(feed.name, feed.format)).data_files()

    def read_files(self, feed: Feed, paths: Sequence[str]) -> DataFrame:
        """Read a feed's rows from the given files."""
        if not paths:
            return self.spark.createDataFrame([], feed.schema).limit(0)
        options = {"basePath": self.path(feed.name, feed.format), **feed.options}
        df = self.spark.read.load(list(paths), feed.format, feed.schema, **options)
        return self._limited(df, feed)

    def shows_all(self, feed: Feed) -> bool:
        return feed.name in self.whole or not (self.start or self.end)

    def _limited(self, df: DataFrame, feed: Feed) -> DataFrame:
        if self.shows_all(feed):
            return df
        if self.start:
            df = df.filter(F.col("extracted_at") >= timestamp_ntz_lit(self.start))
        if self.end:
            df = df.filter(F.col("extracted_at") < timestamp_ntz_lit(self.end))
        return df

    def as_delivered(self, feed: Feed) -> DataFrame:
        """Read a feed with its actual source schema instead of the declared one."""
        path = None if feed.format == "jdbc" else self.path(feed.name, feed.format)
        return self.spark.read.load(path, feed.format, **feed.options)

    def table(self, name: str) -> DataFrame:
        """Read a feed or control table by name."""
        if name in CONTROL_SCHEMAS:
            return self.spark.read.schema(CONTROL_SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self.read(get_all_feeds()[name])
