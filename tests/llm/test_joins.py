import pytest
from pyspark.sql.functions import col, count

from riskflow import workspace
from riskflow.llm.joins import materialize_lookup, deduplicate_by_digest
from tests.llm.corpora import count_rows_by
from tests.support import get_physical_plan


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_VALUES", 100)
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS id", "uuid()"
    )
    joined_df = skewed_df.join(materialize_lookup(session.range(90_000), 1), "id")
    assert len(joined_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(joined_df)


@pytest.mark.parametrize("n_wanted", [0, 4, 19])
def test_deduplicates_to_one_row_per_selected_digest(spark, n_wanted, either_join):
    df = spark.range(20).union(spark.range(3)).union(spark.range(19, 20)).toDF("digest")
    counts_df = df.groupBy("digest").agg(count("*").alias("copies"))
    result_df = deduplicate_by_digest(
        df, counts_df.withColumn("wanted", col("digest") < n_wanted)
    )
    assert count_rows_by(result_df, "digest") == {
        (digest,): 1 for digest in range(n_wanted)
    }
