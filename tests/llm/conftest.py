"""Fixtures for the corpus tests."""

import pickle

import pytest
from pyspark import SparkContext

from shelfwise.llm import exchange


@pytest.fixture
def several_hops(monkeypatch):
    """Lower the shard size and fan-out to force multi-hop key routing, as on a very large corpus."""
    monkeypatch.setattr(exchange, "SHARD_KEYS", 500)
    monkeypatch.setattr(exchange, "FAN_OUT", 4)


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch):
    """Fail if a broadcast value references a class from this package.

    Unlike task code, broadcasts pickle classes by reference, and executors may not have the package installed.
    """
    original_broadcast = SparkContext.broadcast

    def validate_and_broadcast(sc, value):
        assert b"shelfwise." not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", validate_and_broadcast)
