"""Driver-side representation of a control table row."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from tabsync.functions.names import parse_key
from tabsync.operators.configs import filter_active_configs
from tabsync.runtime import collect_metadata


def is_given(text: str | None) -> bool:
    """Return whether a control table field is non-null and contains a non-space character."""
    return bool(text and text.strip(" "))


@dataclass(frozen=True, kw_only=True)
class LoadConfig:
    """Source, target and load settings for a single load.

    ``cursor_column`` is optional in the control table. A load is incremental only if it is set and
    ``load_type`` is INCREMENTAL; otherwise the source is read in full.
    """

    config_id: int | None = None
    source_system: str | None
    source_database: str | None = None
    source_table: str | None
    file_path: str | None = None
    target_system: str | None = None
    target_schema: str | None
    target_table: str | None
    primary_key: str | None
    load_type: str | None = "FULL"
    cursor_column: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "source_system", self.source_system and self.source_system.upper()
        )

    @property
    def source(self) -> tuple[str | None, str | None]:
        """The ``(source_system, source_table)`` pair that identifies the source in the logs."""
        return self.source_system, self.source_table

    @property
    def target_name(self) -> str | None:
        """``schema.table``, trimmed and lower-cased, or None if either part is blank."""
        parts = (self.target_schema, self.target_table)
        return (
            ".".join(part.strip(" ").lower() for part in parts)
            if all(map(is_given, parts))
            else None
        )

    @property
    def keys(self) -> tuple[str, ...]:
        """The primary key columns, in order."""
        return parse_key(self.primary_key)

    @property
    def cursor(self) -> str | None:
        """The cursor column for an incremental load, or None for a full load."""
        is_incremental = (self.load_type or "").upper() == "INCREMENTAL" and is_given(
            self.cursor_column
        )
        return self.cursor_column.strip(" ").lower() if is_incremental else None


def fetch_active_configs(control_table: DataFrame) -> list[LoadConfig]:
    """Collect the active configs in execution order (by ``config_id``)."""
    config_columns = [
        field.name
        for field in fields(LoadConfig)
        if field.name in control_table.columns
    ]
    rows = collect_metadata(
        filter_active_configs(control_table).select(*config_columns)
    )
    return sorted(
        (LoadConfig(**row.asDict()) for row in rows),
        key=lambda config: config.config_id,
    )
