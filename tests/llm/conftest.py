import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class _RestrictedUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "pricewright"
        ), f"a task would have to import {module}"
        # Broadcast variables can only be resolved on a worker, so unpickle them as their IDs.
        return (
            int if module.endswith(".broadcast") else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def tasks_load_without_the_library(monkeypatch):
    """Fail if deserializing a task function would require pricewright on the executors."""
    original_dumps = CloudPickleSerializer.dumps

    def dumps_and_validate(serializer, command) -> bytes:
        pickled = original_dumps(serializer, command)
        _RestrictedUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_and_validate)
