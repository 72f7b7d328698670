"""Tests that every CLI command and named query is documented."""

from pathlib import Path

from voltlake.cli import COMMANDS
from voltlake.plans.catalog import get_named_queries, get_query_parameters

REPO_ROOT = Path(__file__).parent.parent


def find_undocumented_names(names, doc_path):
    text = (REPO_ROOT / doc_path).read_text(encoding="utf-8")
    return [
        name for name in names if f"`{name}`" not in text and f"`{name} " not in text
    ]


def test_readme_lists_all_commands():
    assert (
        find_undocumented_names([command.name for command in COMMANDS], "README.md")
        == []
    )


def test_docs_list_all_named_queries_and_parameters():
    names = [
        entry
        for name, query in get_named_queries().items()
        for entry in (name, *get_query_parameters(query))
    ]
    assert find_undocumented_names(names, "docs/queries.md") == []
