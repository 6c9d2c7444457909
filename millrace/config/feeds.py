"""Source feeds as declared in ``sources.json``."""

from dataclasses import dataclass, field

from millrace.config import ConfigError, read_config
from millrace.model import ENTITIES


@dataclass(frozen=True)
class Feed:
    """A CDC feed in which every row is the full after-image of a changed record.

    Attributes:
        columns: source column names and types, excluding ingestion metadata columns.
        source_system: the ERP that owns the feed; None if each row specifies its source system.
        natural_key: columns concatenated into the staged natural key; defaults to the record key.
        checks: named SQL conditions; rows that violate any of them are not staged.
        column_mapping: source-to-target column mapping, for plain extracts.
        entities: per canonical entity, an optional ``where`` filter and the ``columns``
            expressions for canonical columns that have no source column of the same name.
        options: Spark reader options for ``format``.
        keeps_payload: whether each staged row is also stored as JSON, for audit and rebuilds.
    """

    name: str
    source_table: str
    columns: dict[str, str]
    record_key: list[str]
    watermark_column: str
    source_system: str | None = None
    natural_key: list[str] | None = None
    amount_column: str | None = None
    checks: dict[str, str] = field(default_factory=dict)
    column_mapping: dict[str, str] = field(default_factory=dict)
    entities: dict[str, dict] = field(default_factory=dict)
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    keeps_payload: bool = True

    def __post_init__(self) -> None:
        referenced_cols = {
            *self.record_key,
            *(self.natural_key or ()),
            *self.column_mapping,
        }
        referenced_cols |= {self.watermark_column, self.amount_column} - {None}
        if missing := sorted(referenced_cols - set(self.types)):
            raise ConfigError(f"feed {self.name} has no column {', '.join(missing)}")
        if unknown := sorted(self.entities.keys() - ENTITIES.keys()):
            raise ConfigError(
                f"feed {self.name} supplies the unknown entity {', '.join(unknown)}"
            )

    @property
    def types(self) -> dict[str, str]:
        """Data types by column name, including the ingestion metadata columns."""
        metadata_cols = {"is_deleted": "boolean", "extracted_at": "timestamp_ntz"}
        return {"change_id": "bigint", **self.columns, **metadata_cols}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def claim(self, entity: str) -> str | None:
        """Return the SQL predicate that selects the entity's rows, or None if all rows apply."""
        return self.entities[entity].get("where")

    def supplies(self, canonical_column: str) -> bool:
        """Return whether the feed provides the column, directly or through an entity mapping."""
        mappings = [entity.get("columns", {}) for entity in self.entities.values()]
        return any(canonical_column in columns for columns in (self.columns, *mappings))


def get_all_feeds() -> dict[str, Feed]:
    """Return all configured feeds by name, in source precedence order."""
    return {
        name: Feed(name, **spec) for name, spec in read_config("sources.json").items()
    }


def get_erp_feeds() -> list[Feed]:
    """Return the feeds that belong to a single ERP: orders, invoices and stock readings."""
    return [feed for feed in get_all_feeds().values() if feed.source_system]


def get_entity_feeds(*entities: str) -> list[Feed]:
    """Return the feeds that supply any of the given canonical entities."""
    return [
        feed
        for feed in get_all_feeds().values()
        if feed.entities.keys() & set(entities)
    ]
