"""End-to-end CLI tests, from empty directories to delivered bills."""

import pytest

from billrelay.cli import main
from billrelay.settings import Settings, SettingsError

SETTINGS_TOML = """
[institution]
code = "H9"
name = "St Mary's"
region_code = "R9"
supervisor_code = "S9"

[codes]
outpatient_self_funded = "CASH"

[folders]
extracts = "{root}/extracts"
staging = "{root}/staging"
exchange = "{root}/exchange"

[databases.outpatient]
url = "jdbc:example://billing"
user = "relay"
password_variable = "BILLING_PASSWORD"
connections = 2

[checksums]
row_hash = "HASH({{columns}})"
key_stem = "STEM({{column}}, {{digits}})"
"""


@pytest.fixture
def settings(tmp_path):
    path = tmp_path / "billrelay.toml"
    path.write_text(SETTINGS_TOML.format(root=tmp_path))
    return str(path)


def test_missing_store_exits_with_clear_error(spark, settings, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--settings", settings, "publish", "2025-03-01", "2025-03-01"])
    assert exc_info.value.code == 1
    assert "holds no store" in capsys.readouterr().err


def test_password_is_read_from_environment_and_hidden_in_repr(settings, monkeypatch):
    with pytest.raises(SettingsError, match="BILLING_PASSWORD"):
        Settings.load(settings).database("outpatient")
    # Dummy password for testing.
    monkeypatch.setenv("BILLING_PASSWORD", "not-a-secret")
    database = Settings.load(settings).database("outpatient")
    assert (database.properties, database.connections) == (
        {"user": "relay", "password": "not-a-secret"},
        2,
    )
    assert "not-a-secret" not in repr(database)


def test_checksum_sql_is_rendered_from_templates(settings):
    sql = Settings.load(settings).checksum_sql
    assert (sql.row_hash(["a", "b"]), sql.key_stem("a", 3)) == (
        "HASH(a, b)",
        "STEM(a, 3)",
    )
