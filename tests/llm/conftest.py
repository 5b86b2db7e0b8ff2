from collections.abc import Iterator
from types import FunctionType

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True, scope="module")
def tasks_need_no_copy_of_the_library() -> Iterator[None]:
    """Fail if a task pickles library code by reference. Local executors can import it, which hides the dependency."""
    pickled_by_reference = set()
    original_reducer = cloudpickle.Pickler.reducer_override

    def recording_reducer(pickler: cloudpickle.Pickler, value: object) -> object:
        reduced = original_reducer(pickler, value)
        if reduced is NotImplemented and isinstance(value, type | FunctionType):
            pickled_by_reference.add(f"{value.__module__}.{value.__qualname__}")
        return reduced

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cloudpickle.Pickler, "reducer_override", recording_reducer)
        yield
    assert not [name for name in pickled_by_reference if name.startswith("orderlens")]
