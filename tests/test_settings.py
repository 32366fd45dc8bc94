"""Test settings and session helpers. All URLs and credentials are dummy values."""

from functools import partial

import pytest

from tierline.jobs.domains import FEEDS
from tierline.session import materialize, run_concurrently, scratch_folder
from tierline.settings import Settings

SETTINGS_TOML = """
[environments]
dev = { landing = "{root}/in", schemas = "{root}/schemas" }
prod = { landing = "hdfs:///in", schemas = "{root}/schemas", files_per_batch = 9 }

[sources.shop]
description = "Orders."
zone = "drop"
environments.prod = { zone = "live", new_fields = "rescue" }

[database_tables.erp_suppliers]
url = "jdbc:postgresql://db.example/erp"
table = "suppliers"
cursor = "change_no"
options = { user = "reader" }
secrets = { password = "TRIAL_PASSWORD" }
"""


@pytest.fixture
def load(tmp_path):
    def load_settings(environment, toml_text=SETTINGS_TOML):
        (tmp_path / "settings.toml").write_text(toml_text)
        return Settings.load(environment, str(tmp_path / "settings.toml"))

    return load_settings


@pytest.mark.parametrize("environment", ["dev", "prod"])
def test_packaged_settings_match_declared_feeds(environment):
    settings = Settings.load(environment)
    assert settings.sources.keys() == {feed.source for feed in FEEDS}
    deliveries = [
        settings.delivery("/lake", feed.source, feed.entity) for feed in FEEDS
    ]
    assert (
        len({d.folder for d in deliveries})
        == len({d.schema for d in deliveries})
        == len(FEEDS)
    )


def test_source_supports_environment_overrides(load):
    schema_path = "/lake/schemas/shop_orders_bronze"
    dev, prod = (
        load(name).delivery("/lake", "shop", "orders") for name in ("dev", "prod")
    )
    assert dev == ("/lake/in", "drop/shop/orders/", schema_path, True, None)
    assert prod == ("hdfs:///in", "live/shop/orders/", schema_path, False, 9)


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("prod = { landing", "test = { landing", "unknown environment 'prod'"),
        ("environments.prod", "environments.prd", "unknown environments"),
        ('"Orders."', '""', "lacks"),
        ('"rescue"', '"ignore"', "must be one of"),
        ("cursor =", "column =", "lacks"),
    ],
)
def test_load_rejects_invalid_settings(load, right, wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        load("prod", SETTINGS_TOML.replace(right, wrong))


def test_secrets_are_read_from_env_vars_and_hidden_from_repr(load, monkeypatch):
    monkeypatch.setenv("TRIAL_PASSWORD", "open sesame")
    table = load("dev").database_table("erp_suppliers")
    assert table.options == {"user": "reader", "password": "open sesame"}
    assert "sesame" not in repr(table)


@pytest.mark.alone
def test_scratch_data_is_written_to_shared_folder(spark, shared_folder):
    existing_files = set(shared_folder.rglob("part-*"))
    materialize(spark.range(3))
    assert set(shared_folder.rglob("part-*")) > existing_files
    assert scratch_folder(spark).startswith(f"{shared_folder}/")


def test_failed_concurrent_step_does_not_cancel_other_steps(spark):
    completed = []
    with pytest.raises(ValueError):
        run_concurrently(spark, [partial(int, "one"), partial(completed.append, "two")])
    assert completed == ["two"]
