import csv
import json
import logging
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from riskflow import schemas
from riskflow.errors import InvalidInput
from riskflow.jobs import preparation
from riskflow.operators import cleaning
from riskflow.plans import applications, applications_sql
from riskflow.sources.application_files import (
    CsvLayout,
    read_csv,
    read_raw_tables,
    write_raw_files,
)
from riskflow.sources.tables import read_table
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_same_rows,
    get_column_values,
    fail_once,
    get_physical_plan,
    collect_records,
    read_table_records,
)


def export_without_line_numbers(data_dir, output_dir):
    for name in ("applications_train", "applications_test", "application_labels"):
        rows = sorted(
            read_table_records(data_dir, name), key=lambda row: row.pop("line_no")
        )
        header = [column.replace("defaulted", "default").title() for column in rows[0]]
        export_dir = output_dir / f"{name}.csv"
        export_dir.mkdir(parents=True)
        for file_name, part in {"a.csv": rows[:40], "b.csv": rows[40:]}.items():
            with open(
                export_dir / file_name, "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file).writerows([header, *[row.values() for row in part]])


def test_unnumbered_csv_rows_are_numbered_in_file_order(
    spark, awkward_dir, tmp_path, caplog
):
    export_without_line_numbers(awkward_dir, tmp_path / "raw")
    with caplog.at_level(logging.INFO, "riskflow"):
        prepared_df = preparation.prepare_raw_files(
            spark,
            str(tmp_path / "raw"),
            str(tmp_path / "table"),
            CsvLayout(numbered=False),
        )
    assert_matches_sql(prepared_df, awkward_dir, applications_sql.PREPARED_APPLICATIONS)
    assert all(
        reason in caplog.text
        for reason in ("unknown_level", "out_of_range", "bad_label")
    )


def test_splittable_csv_preserves_row_order_across_partitions(spark, tmp_path):
    session = spark.newSession()
    path = tmp_path / "labels.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    path.write_text("ID,Default\n" + "".join(f"{-i},1\n" for i in range(3000)))
    layout = CsvLayout(numbered=False, line_breaks=False)
    labels_df = read_csv(session, str(path), schemas.APPLICATION_LABELS, layout)
    assert sorted(labels_df.collect()) == [(i, -i, "1") for i in range(3000)]


@pytest.mark.parametrize(
    "text",
    [
        "line_no,defaulted,id\n1,0,1\n",
        "line_no,id\n1,1\n",
        "line_no,id,defaulted,extra\n1,1,0,0\n",
        "line_no,id,defaulted\n1,x,0\n",
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "labels.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "labels.csv"), schemas.APPLICATION_LABELS
        ).collect()


def test_error_message_names_missing_column(spark, awkward_dir):
    raw = read_raw_tables(spark, awkward_dir)
    with pytest.raises(InvalidInput, match="the test file lacks the columns house_own"):
        preparation.clean_applications(raw._replace(test=raw.test.drop("house_own")))


def test_skewed_join_key_is_split_across_tasks(spark):
    session = spark.newSession()
    # Disable broadcast joins and lower the AQE thresholds so a small dataset triggers a skew join.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    column_exprs = [f"string(id) AS {name}" for name in cleaning.VALIDATED_COLUMNS]
    df = session.range(30_000, numPartitions=8).selectExpr(
        "id AS line_no", "id", *column_exprs
    )
    skewed_df = df.withColumn("id", expr("IF(id % 3 = 0, 0, id)"))
    combined_df = cleaning.label_and_union(df, skewed_df, df)
    assert len(combined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(combined_df)


def test_end_to_end_preparation_reports_exact_totals(spark, sample_dir):
    labels = query_duckdb(sample_dir, applications_sql.PREPARED_APPLICATIONS)[
        "label"
    ].to_pylist()
    report = applications.raw_files_to_training_table(spark, sample_dir).collect()
    totals = Counter()
    for row in report:
        totals[row.origin] += row.row_count
    size = len(labels)
    sample_sizes = {
        "resampled": size * 87000 // 106990,
        "young": size * 20000 // 106990,
    }
    assert totals == {"base": size, **sample_sizes}
    assert ("base", 2023, size, round(sum(labels) / size, 6)) in report
    assert {row.loan_year for row in report if row.origin != "base"} == {2025, 2026}


def test_preparation_rerun_after_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    source = str(tmp_path / "raw")
    output = tmp_path / "data"
    write_raw_files(read_raw_tables(spark, awkward_dir), source)
    fail_once(monkeypatch, preparation, "write_first_batch")
    with pytest.raises(RuntimeError):
        preparation.build_training_table(spark, source, str(output))
    initial_rows = collect_records(
        read_table(spark, str(output), "training_rows").orderBy("row_id")
    )

    report = collect_records(
        preparation.build_training_table(spark, source, str(output))
    )
    assert_same_rows(
        collect_records(read_table(spark, str(output), "training_rows")), initial_rows
    )
    assert sum(get_column_values(report, "row_count")) == len(initial_rows)
    drift_rows = [
        row for row in initial_rows if row["loan_date"] > preparation.DRIFT_BATCH_AFTER
    ]
    batch = json.loads((output / preparation.DRIFT_BATCH_FILE).read_text())
    assert batch == {
        "instances": [{c: row[c] for c in schemas.FEATURES} for row in drift_rows]
    }


def test_write_and_verify_overwrites_entire_table(training_rows, tmp_path):
    preparation.write_and_verify(training_rows, str(tmp_path))
    recent_df = training_rows.filter("year(loan_date) = 2026")
    assert_same_rows(
        collect_records(preparation.write_and_verify(recent_df, str(tmp_path))),
        collect_records(recent_df),
    )
