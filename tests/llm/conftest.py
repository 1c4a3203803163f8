"""Fixtures that lower size thresholds so small inputs exercise the large-input code paths."""

import pytest

from redress.llm import tiling
from redress.operators import partitioning


@pytest.fixture
def tiny_limits(monkeypatch, many_partitions):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 600)
    monkeypatch.setattr(partitioning, "MAX_HOT_KEYS", 4)
    monkeypatch.setattr(tiling, "CELL_ITEMS", 8)


@pytest.fixture(params=["ordinary limits", "tiny limits"])
def any_limits(request):
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
