"""Fixtures for the corpus operators."""

import pytest

from voltlake.llm import frames


@pytest.fixture
def nothing_is_small(monkeypatch, as_if_large):
    """Force the code paths for tables that are too large to broadcast."""
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", -1)
