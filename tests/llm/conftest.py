import io
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer


class _PickleInspector(cloudpickle.CloudPickler):
    def persistent_id(self, value):
        if isinstance(value, FunctionType | type) and str(value.__module__).startswith(
            "barflow."
        ):
            assert value.__module__.startswith(
                "barflow.llm."
            ), f"executors would import {value}"


@pytest.fixture(autouse=True)
def executors_without_barflow(monkeypatch):
    """Fail if a task depends on barflow code that isn't pickled by value with it."""
    original_dumps = CloudPickleSerializer.dumps

    def validate_and_dump(serializer, task):
        _PickleInspector(io.BytesIO()).dump(task)
        return original_dumps(serializer, task)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", validate_and_dump)
