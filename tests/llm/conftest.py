import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame

from riskflow import workspace


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with both broadcast joins and the shuffle joins used for large tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(workspace, "MAX_BROADCAST_VALUES", -1)


@pytest.fixture(scope="package", autouse=True)
def tasks_load_without_the_package():
    """Check once that each ``mapInArrow`` function unpickles without riskflow, as on executors."""
    unpickle_script = "import pickle, sys; sys.modules['riskflow'] = None; pickle.load(sys.stdin.buffer)"
    original_map_in_arrow = DataFrame.mapInArrow
    checked_names = set()

    def checked_map_in_arrow(df, func, schema):
        if func.__qualname__ not in checked_names:
            pickled = cloudpickle.dumps(func)
            subprocess.run(
                [sys.executable, "-c", unpickle_script], input=pickled, check=True
            )
            checked_names.add(func.__qualname__)
        return original_map_in_arrow(df, func, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "mapInArrow", checked_map_in_arrow)
        yield
