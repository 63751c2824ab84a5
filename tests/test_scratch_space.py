"""Tests that a scratch space cleans up only its own intermediate tables on exit."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from riskflow.workspace import scratch_space, stage, stage_result
from tests.support import list_work_folders


def test_scratch_space_removes_only_its_own_tables_even_on_failure(spark):
    existing_df = stage(spark.range(3))
    folders_before = list_work_folders(spark)
    with pytest.raises(RuntimeError, match="stopped"), scratch_space(spark):
        outer_df = stage(existing_df)
        with scratch_space(spark):
            stage(outer_df)
        assert stage(outer_df).count() == 3
        raise RuntimeError("stopped by the test")
    assert list_work_folders(spark) == folders_before and existing_df.count() == 3


def test_cleanup_preserves_tables_staged_by_other_threads(spark):
    with ThreadPoolExecutor(1) as pool, scratch_space(spark):
        other_thread_df = pool.submit(stage, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_stage_result_keeps_result_and_removes_intermediate_tables(spark):
    folders_before = list_work_folders(spark)
    result_df = stage_result(
        spark, lambda: stage(stage(spark.range(5)).filter("id > 1"))
    )
    assert (
        len(list_work_folders(spark) - folders_before) == 1 and result_df.count() == 3
    )
