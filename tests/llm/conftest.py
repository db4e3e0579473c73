"""Autouse fixtures for the corpus operator tests."""

from collections.abc import Iterator
from types import FunctionType

import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(autouse=True)
def tasks_carry_all_their_code(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Assert that no library code is pickled by reference, so executors do not need the package installed."""
    original_reducer = Pickler.reducer_override
    pickled_by_reference = set()

    def record_references(pickler: Pickler, obj: object) -> object:
        reduced = original_reducer(pickler, obj)
        is_library_code = isinstance(obj, type | FunctionType) and str(
            obj.__module__
        ).startswith("hfc_analytics")
        if is_library_code and reduced is NotImplemented:
            pickled_by_reference.add(obj.__qualname__)
        return reduced

    monkeypatch.setattr(Pickler, "reducer_override", record_references)
    yield
    assert not pickled_by_reference
