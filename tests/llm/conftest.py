"""Fixtures that force operators to use their large-corpus join strategy."""

import pytest

from tabgrove.llm import frames


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits_a_broadcast")
