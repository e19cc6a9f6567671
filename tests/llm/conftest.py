import pytest
from pyspark import cloudpickle


@pytest.fixture
def patched(monkeypatch):
    """Change names of a module also in Spark's Python workers, which otherwise
    import it afresh."""
    modules = []

    def patch(module, **values):
        for name, value in values.items():
            monkeypatch.setattr(module, name, value)
        cloudpickle.register_pickle_by_value(module)
        modules.append(module)

    yield patch
    for module in modules:
        cloudpickle.unregister_pickle_by_value(module)
