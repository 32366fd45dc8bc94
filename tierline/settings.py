"""Per-environment ingestion settings for each source system."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any, NamedTuple

from tierline.sources.database import DatabaseTable

Entries = Mapping[str, Mapping[str, Any]]

# Schema evolution policies: add a new field as a column, or keep it in _rescued_data.
NEW_FIELD_POLICIES = ("add", "rescue")


class DeliveryConfig(NamedTuple):
    """File ingestion settings for one entity.

    ``folder`` is the input path relative to ``landing``, and ``schema`` is the schema location.
    ``files_per_batch`` splits a large backlog into micro-batches so that progress survives a crash.
    """

    landing: str
    folder: str
    schema: str
    adds_columns: bool
    files_per_batch: int | None


@dataclass(frozen=True)
class Settings:
    """The defaults, file sources and database tables configured for one environment."""

    defaults: Mapping[str, Any]
    sources: Entries
    database_tables: Entries

    @classmethod
    def load(cls, environment: str = "dev", path: str | None = None) -> "Settings":
        """Load and validate a settings file, defaulting to the packaged ``sources.toml``."""
        file = Path(path) if path else resources.files("tierline") / "sources.toml"
        config = tomllib.loads(file.read_text(encoding="utf-8"))
        environments = config["environments"]
        if environment not in environments:
            raise ValueError(
                f"unknown environment {environment!r}; known: {sorted(environments)}"
            )

        def resolve_section(
            section: str, defaults: Mapping[str, Any], *required: str
        ) -> Entries:
            entries = {}
            for name, entry in config.get(section, {}).items():
                overrides = entry.get("environments", {})
                if unknown := sorted(overrides.keys() - environments.keys()):
                    raise ValueError(f"{name!r} names unknown environments {unknown}")
                entries[name] = {**defaults, **entry, **overrides.get(environment, {})}
                if missing := [
                    field for field in required if not entries[name].get(field)
                ]:
                    raise ValueError(f"{name!r} lacks {missing} in {environment!r}")
            return entries

        defaults = {"new_fields": "add"} | environments[environment]
        sources = resolve_section(
            "sources", defaults, "description", "zone", "landing", "schemas"
        )
        for name, source in sources.items():
            if source["new_fields"] not in NEW_FIELD_POLICIES:
                raise ValueError(
                    f"new_fields of {name!r} must be one of {NEW_FIELD_POLICIES}"
                )
        return cls(
            defaults,
            sources,
            resolve_section("database_tables", {}, "url", "table", "cursor"),
        )

    def landing(self, root: str) -> str:
        """Return the environment's default landing folder."""
        return self.defaults["landing"].format(root=root)

    def delivery(self, root: str, source: str, entity: str) -> DeliveryConfig:
        """Return an entity's delivery config. A source can add entities without new settings."""
        if source not in self.sources:
            raise ValueError(f"source {source!r} is not registered")
        entry = self.sources[source]
        return DeliveryConfig(
            landing=entry["landing"].format(root=root),
            folder=f"{entry['zone']}/{source}/{entity}/",
            schema=f"{entry['schemas'].format(root=root)}/{source}_{entity}_bronze",
            adds_columns=entry["new_fields"] == "add",
            files_per_batch=entry.get("files_per_batch"),
        )

    def database_table(self, name: str) -> DatabaseTable:
        """Return a registered table. Its ``secrets`` map JDBC options to environment variables."""
        if name not in self.database_tables:
            raise ValueError(f"database table {name!r} is not registered")
        entry = self.database_tables[name]
        secrets = {
            option: os.environ[var] for option, var in entry.get("secrets", {}).items()
        }
        return DatabaseTable(
            entry["url"],
            entry["table"],
            entry["cursor"],
            entry.get("connections", DatabaseTable.connections),
            entry.get("options", {}) | secrets,
            entry.get("lookback", DatabaseTable.lookback),
        )
