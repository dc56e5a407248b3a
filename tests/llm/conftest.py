import pytest

from rarecast.llm import joins


@pytest.fixture
def nothing_fits_broadcast(monkeypatch):
    """Force every lookup join to use the plan for tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 40)
    monkeypatch.setattr(joins, "MAX_COLD_ROWS", 2)
