"""Test that the README stays in sync with the library."""

import json
import re
from pathlib import Path

from tests.support import tuples
from tierline import cli
from tierline.queries.listing import all_queries

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_add_feed_example_works(lakehouse):
    records = [
        {
            "supplier_id": "S1",
            "name": "Oru",
            "lead_days": 5,
            "updated_at": "2025-01-01",
        },
        {
            "supplier_id": "S1",
            "name": "Oru Ltd",
            "lead_days": 5,
            "updated_at": "2025-02-01",
        },
        {
            "supplier_id": "S1",
            "name": "Oru Ltd",
            "lead_days": 99,
            "updated_at": "2025-03-01",
        },
    ]
    folder = Path(lakehouse.root, "landing/staging/mdm/suppliers")
    folder.mkdir(parents=True)
    (folder / "first.json").write_text("\n".join(map(json.dumps, records)))

    namespace = {"lakehouse": lakehouse}
    exec(
        re.search(r"## Add a feed.*?```python(.*?)```", README, re.DOTALL)[1], namespace
    )
    versions_df = lakehouse.keyed(namespace["dimension"].table).read()
    assert tuples(versions_df, "year(start_at)", "name", "lead_days") == [
        (1900, "Oru Ltd", 5),
        (2025, "Oru Ltd", 99),
    ]
    findings_df = lakehouse.appended(namespace["feed"].findings_table).read()
    assert tuples(findings_df, "_severity", "_finding_reason") == [
        ("warning", "slow_supplier")
    ]


def test_readme_lists_all_commands_and_correct_query_count():
    for command in cli.LOAD_JOBS | cli.DOMAIN_JOBS | cli.NO_ARGUMENT_JOBS:
        assert f"`{command}" in README
    assert f"all {len(all_queries())}," in README
