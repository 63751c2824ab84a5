"""Serving tables: the scorer's output and the archive of ingested prediction logs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull

from riskflow import schemas
from riskflow.errors import InvalidInput
from riskflow.functions.dates import to_utc_date
from riskflow.sources.sinks import KeyedTable, unseen
from riskflow.sources.tables import between
from riskflow.workspace import materialize

REQUIRED_COLUMNS = (
    "log_id",
    "logged_at",
    "model_version",
    "probability",
    "features",
    "endpoint",
)

_PREDICTIONS_SCHEMA = (
    "request_no bigint, instance_no int, request_id string, received_at timestamp, "
    "logged_at timestamp, model_version string, probability double, features string, "
    "endpoint string, request_date date, log_date date"
)
_REJECTED_REQUESTS_SCHEMA = (
    f"{schemas.API_REQUESTS}, model_version string, status string, first_bad_instance int, "
    "bad_features string, bad_fields array<struct<feature string, reason string>>, "
    "request_date date"
)


def filter_by_date_range(
    log_df: DataFrame, since: date | None = None, until: date | None = None
) -> DataFrame:
    """Filter logs from midnight on ``since`` to midnight on ``until``, inclusive.

    Partitions outside the range are pruned.
    """
    if "log_date" in log_df.columns:
        log_df = between(log_df, "log_date", since, until)
    return between(log_df, "logged_at", since, until)


@dataclass(frozen=True)
class ServingStore:
    """Scorer output tables: one row per accepted instance and one row per rejected request.

    Both tables are partitioned by request date, so a redelivered request is looked up in the same
    partition as the original. Predictions are also partitioned by scoring date.
    """

    spark: SparkSession
    root: str

    @property
    def predictions(self) -> KeyedTable:
        path = f"{self.root}/predictions"
        partition_columns = ("request_date", "log_date")
        return KeyedTable(
            self.spark, path, _PREDICTIONS_SCHEMA, "request_no", partition_columns
        )

    @property
    def rejected(self) -> KeyedTable:
        path = f"{self.root}/rejected"
        return KeyedTable(
            self.spark, path, _REJECTED_REQUESTS_SCHEMA, "request_no", ("request_date",)
        )


class LogArchive:
    """Logs from scoring services, deduplicated by ``log_id`` and partitioned by UTC date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{schemas.PREDICTION_LOGS}, log_date date"
        self._table = KeyedTable(spark, path, schema, "log_id", ("log_date",))

    def append(self, batch_df: DataFrame) -> None:
        """Append one row per new ``log_id``. Reject the batch if any required value is null."""
        null_counts_df = batch_df.agg(
            *[count_if(isnull(name)).alias(name) for name in REQUIRED_COLUMNS]
        )
        null_counts = {
            name: count
            for name, count in null_counts_df.first().asDict().items()
            if count
        }
        if null_counts:
            raise InvalidInput(
                f"the delivery has rows without required values: {null_counts}"
            )
        if not batch_df.groupBy("log_id").count().filter("count > 1").isEmpty():
            batch_df = materialize(batch_df.dropDuplicates(["log_id"]))
        dated_df = batch_df.withColumn("log_date", to_utc_date("logged_at"))
        self._table.append(unseen(dated_df, self._table))

    def read(self, since: date | None = None, until: date | None = None) -> DataFrame:
        """Read logs within optional, inclusive date bounds, each interpreted as midnight UTC."""
        return filter_by_date_range(self._table.read(), since, until)
