"""Autouse fixture that validates everything the tests serialize for executors."""

import re

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def tasks_need_no_copy_of_the_library(monkeypatch):
    """Fail a test whose tasks reference a non-LLM library module that is not pickled by value."""
    original_dumps = cloudpickle.dumps

    def checked_dumps(*args, **kwargs):
        pickled = original_dumps(*args, **kwargs)
        referenced_modules = {
            name.decode() for name in re.findall(rb"cinetally\.(?!llm)[\w.]+", pickled)
        }
        # A function pickled by value still includes the names of its own module and package.
        by_value_modules = cloudpickle.list_registry_pickle_by_value()
        assert referenced_modules <= by_value_modules | {
            name.rpartition(".")[0] for name in referenced_modules & by_value_modules
        }
        return pickled

    monkeypatch.setattr(cloudpickle, "dumps", checked_dumps)
