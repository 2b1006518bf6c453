from __future__ import annotations

import pytest

from hotcells.operators import lookup


@pytest.fixture
def given(data_dirs: dict[str, str]) -> str:
    return data_dirs["sf0.01"]


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with size-based broadcast joins enabled, then disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(lookup, "is_small", lambda *_: False)
