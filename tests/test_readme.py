"""Tests that the README documents every command and query."""

import inspect
from pathlib import Path

from arenalake.commands import COMMANDS
from arenalake.plans.catalog import all_queries

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_command_is_listed():
    assert [name for name in COMMANDS if f"`{name}`" not in README] == []


def test_every_query_is_listed_with_its_description():
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in all_queries().items()
    }
    expected_lines = [
        f"| `{name}` | {summary} |" for name, summary in summaries.items()
    ]
    assert [line for line in expected_lines if line not in README] == []
