"""Tests for limiting concurrent model fits by the memory their training data requires."""

from datetime import date
from threading import Condition

import pytest
from riskflow.model import Model, TreeNode
from riskflow.schemas import FEATURES
from riskflow.workspace import get_storage_memory_bytes

SINGLE_LEAF_MODEL = Model(("age_days",), None, (TreeNode(0, 0, leaf_value=0.0),))


class ConcurrentFitStub:
    """Stub for ``fit_model``. Each call blocks until all fits have started or it times out."""

    def __init__(self, n_fits, timeout_seconds):
        self.waiting_for = n_fits
        self.patience = timeout_seconds
        self.running = self.most_at_once = 0
        self.changed = Condition()

    def __call__(self, *_):
        with self.changed:
            self.waiting_for -= 1
            self.running += 1
            self.most_at_once = max(self.most_at_once, self.running)
            self.changed.notify_all()
            self.changed.wait_for(lambda: not self.waiting_for, self.patience)
            self.running -= 1
        return SINGLE_LEAF_MODEL


@pytest.fixture
def rows(spark):
    """Return training data with ten rows per day: 100 rows in 2024 and 200 in 2025."""
    return spark.range(300).selectExpr(
        "id AS row_id",
        *[f"int(id * 37 % 101) AS {feature}" for feature in FEATURES],
        "int(id % 4 = 0) AS label",
        "date_add(DATE '2024-12-22', int(id DIV 10)) AS loan_date",
    )


def test_storage_memory_is_50_to_60_percent_of_heap(spark):
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert 0.5 * max_heap_bytes < get_storage_memory_bytes(spark) < 0.6 * max_heap_bytes
