"""Shared streaming utilities: file sources, checkpoints and idempotent micro-batch processing."""

from collections.abc import Callable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.config.feeds import Feed, get_entity_feeds
from millrace.functions.conditions import fails_any_check
from millrace.model import Entity
from millrace.operators.frames import union_all
from millrace.sources.landing import CONTROL_SCHEMAS, Landing
from millrace.sources.payloads import letter
from millrace.sources.records import (
    FeedRowSource,
    RecordSource,
    get_validation_checks,
    conform,
    entity_ownership_filter,
)
from millrace.storage.files import Folder
from millrace.storage.warehouse import Load, TableVersions, Warehouse

_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(1024**4)}
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Streams(FeedRowSource):
    """Streams files from a landing folder into a warehouse.

    Attributes:
        interval: Processing-time trigger interval, such as '1 minute'. If unset, a stream
            processes all available files and stops.
        limits: File source options that limit the micro-batch size.
    """

    landing: Landing
    warehouse: Warehouse
    interval: str | None = None
    limits: dict[str, str] = field(default_factory=_BATCH_LIMIT_OPTIONS.copy)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> "Streams":
        return cls(Landing(spark, data_dir), Warehouse(spark, warehouse_dir))

    def read(self, feed: Feed, since: TableVersions | None = None) -> DataFrame:
        return self._files(feed.name, feed.format, feed.schema, feed.options)

    def control_table(self, name: str) -> DataFrame:
        return self._files(name, "parquet", CONTROL_SCHEMAS[name], {})

    def judged(self, entity: Entity) -> DataFrame:
        """Validate and union an entity's feeds. Invalid rows carry a dead letter in ``letter``."""

        def read_validated_feed(feed: Feed) -> DataFrame:
            checks = get_validation_checks(feed)
            dead_letter = F.struct(
                *(value.alias(name) for name, value in letter(feed, checks).items())
            )
            feed_df = self.read(feed).filter(entity_ownership_filter(feed, entity))
            validated_df = feed_df.withColumn(
                "letter", F.when(fails_any_check(checks), dead_letter)
            )
            return conform(validated_df, feed, entity, "letter")

        return union_all(map(read_validated_feed, get_entity_feeds(entity.name)))

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = self._checkpoint(name).path
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def each_batch(
        self,
        name: str,
        rows: DataFrame,
        batch_handler: Callable[[DataFrame, Load], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that processes each micro-batch as a load.

        A batch replayed after a restart keeps its load ID, so tables that already committed it
        are skipped. Resetting the checkpoint produces new load IDs.
        """
        checkpoint_dir = self._checkpoint(name)
        if not checkpoint_dir.has("id"):
            checkpoint_dir.create("id", uuid4().hex)
        stream_id = checkpoint_dir.read("id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, Load(f"{name}-{stream_id}-{batch_id}"))

        return self.start(
            name, rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def _checkpoint(self, name: str) -> Folder:
        return Folder(self.warehouse.spark, f"{self.warehouse.root}/streams/{name}")

    def _files(
        self, name: str, file_format: str, schema: str, options: dict
    ) -> DataFrame:
        # The file source requires a directory or a glob; a glob also matches a single file.
        pattern = self.landing.path(f"{{{name}}}", file_format)
        reader_options = _UNLIMITED_FILE_AGE_OPTIONS | self.limits | options
        return self.landing.spark.readStream.load(
            pattern, file_format, schema, **reader_options
        )


class Batch(RecordSource):
    """Record source backed by one micro-batch of ``Streams.judged``."""

    def __init__(self, rows: DataFrame):
        self._rows = rows

    def conformed(
        self, entity: Entity, since: TableVersions | None = None
    ) -> DataFrame:
        return self._rows.filter("letter IS NULL").drop("letter")

    def rejects(
        self, entity: Entity, since: TableVersions | None = None
    ) -> list[DataFrame]:
        return [self._rows.filter("letter IS NOT NULL").select("letter.*")]
