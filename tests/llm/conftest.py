import pytest

from encore.operators import partitioning


@pytest.fixture
def hot_keys(monkeypatch, configure):
    """Trigger skew handling for keys with a few dozen rows and disable auto-broadcast joins."""
    monkeypatch.setattr(partitioning, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(partitioning, "HEAVY_KEY_ROWS", 25)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
