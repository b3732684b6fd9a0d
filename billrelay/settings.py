"""Hospital settings loaded from a TOML file. See the README for an example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from billrelay.codes import SettlementCodes
from billrelay.parameters import Institution
from billrelay.sources.database import Database
from billrelay.sources.hospital_systems import ChecksumSql


class SettingsError(ValueError):
    """Raised when the settings are incomplete or invalid."""


@dataclass(frozen=True)
class Settings:
    """Institution details, settlement codes, folders and databases by role, and billing system checksum SQL."""

    institution: Institution
    codes: SettlementCodes
    folders: Mapping[str, str]
    databases: Mapping[str, Mapping[str, Any]]
    checksum_sql: ChecksumSql | None = None

    @classmethod
    def load(cls, path: str) -> Settings:
        """Read a settings file."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            institution = Institution(**config.get("institution", {}))
            codes = SettlementCodes(**config.get("codes", {}))
            checksum_sql = (
                _build_checksum_sql(**config["checksums"])
                if "checksums" in config
                else None
            )
        except TypeError as error:
            raise SettingsError(f"{path}: {error}") from error
        return cls(
            institution,
            codes,
            config.get("folders", {}),
            config.get("databases", {}),
            checksum_sql,
        )

    def folder(self, role: str) -> str:
        """Return the folder for 'systems', 'extracts', 'staging', 'exchange', 'landing' or 'progress'."""
        if role not in self.folders:
            raise SettingsError(f"the settings have no folders.{role}")
        return self.folders[role]

    def database(self, role: str) -> Database:
        """Return the 'outpatient', 'inpatient' or 'exchange' database.

        To keep the password out of the file, it is read from the environment variable named by ``password_variable``.
        """
        if "url" not in self.databases.get(role, {}):
            raise SettingsError(f"the settings have no databases.{role}.url")
        options = dict(self.databases[role])
        if env_var := options.pop("password_variable", None):
            if env_var not in os.environ:
                raise SettingsError(f"the environment variable {env_var} is not set")
            options["password"] = os.environ[env_var]
        url = options.pop("url")
        connections = options.pop("connections", Database.connections)
        return Database(
            url, {name: str(value) for name, value in options.items()}, connections
        )


def _build_checksum_sql(row_hash: str, key_stem: str) -> ChecksumSql:
    """Build SQL from templates: ``row_hash`` takes ``{columns}``; ``key_stem`` takes ``{column}`` and ``{digits}``."""
    return ChecksumSql(
        lambda columns: row_hash.format(columns=", ".join(columns)),
        lambda column, digits: key_stem.format(column=column, digits=digits),
    )
