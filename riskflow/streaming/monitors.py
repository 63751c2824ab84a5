"""Streaming monitors that update tables as requests arrive and predictions are logged.

The monitors use no watermarks, so late rows are always counted under their event date. State
still stays small: one count per feature and bin, optionally per day. Replaying a micro-batch
after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, element_at, lit
from pyspark.sql.streaming import StreamingQuery

from riskflow.functions.dates import to_utc_date
from riskflow.jobs.monitoring import reference_bins, served_inputs
from riskflow.operators import validation
from riskflow.operators.deciles import BINS_SCHEMA, FeatureBins, bins_to_dataframe
from riskflow.operators.stability import (
    DriftPolicy,
    pivot_bin_counts,
    bin_counts,
    compare_histograms,
)
from riskflow.sources import files
from riskflow.sources.registry import Registry
from riskflow.sources.sinks import (
    KeyedTable,
    append_one_file,
    read_or_empty,
    replace_partitions,
    replace_table,
    unseen,
)
from riskflow.streaming.runner import RollingStream, start_stream
from riskflow.workspace import collect_bounded, materialize

MAX_FEATURES = 10_000


@dataclass(frozen=True)
class DriftMonitor(ABC):
    """Base class for monitors that count rows logged since the production cutoff by reference bin.

    Counts are only valid for one reference dataset, so bins, checkpoints and output are stored per
    cutoff. A promotion recomputes counts from the log; a rollback resumes the earlier counts.
    """

    registry: Registry
    folder: str
    policy: DriftPolicy = DriftPolicy()

    _SCHEMA: ClassVar[str]

    def start(
        self,
        log_df: DataFrame,
        read_training_rows: Callable[[], DataFrame],
        every: str | None = None,
    ) -> RollingStream:
        """Start consuming a prediction log stream, resuming from the monitor's checkpoint."""

        def start_for_cutoff(cutoff: date) -> StreamingQuery:
            bins = self._pinned_bins(read_training_rows, cutoff)
            recent_df = served_inputs(
                log_df, cutoff, features=[entry.feature for entry in bins]
            )
            return self._follow(recent_df, bins, self._folder_of(cutoff), every)

        return RollingStream(self.registry.production_cutoff, start_for_cutoff)

    def read(self) -> DataFrame:
        """Read the output table for the current production version's ``training_cutoff``."""
        cutoff = self.registry.production_cutoff()
        df = read_or_empty(
            self.registry.spark, f"{self._folder_of(cutoff)}/table", self._SCHEMA
        )
        return df.withColumn("training_cutoff", lit(cutoff))

    @abstractmethod
    def _follow(
        self,
        recent_df: DataFrame,
        bins: list[FeatureBins],
        folder: str,
        every: str | None,
    ) -> StreamingQuery:
        """Start the streaming query that maintains ``{folder}/table``."""

    def _folder_of(self, cutoff: date) -> str:
        return f"{self.folder}/cutoff-{cutoff}"

    def _pinned_bins(
        self, read_training_rows: Callable[[], DataFrame], cutoff: date
    ) -> list[FeatureBins]:
        """Return a cutoff's reference bins, persisting them on first use so they stay fixed."""
        spark = self.registry.spark
        path = f"{self._folder_of(cutoff)}/bins"
        stored_bins = collect_bounded(
            read_or_empty(spark, path, BINS_SCHEMA), MAX_FEATURES, "features"
        )
        if stored_bins:
            return sorted(FeatureBins(*row) for row in stored_bins)
        bins = reference_bins(read_training_rows(), cutoff, self.policy.bin_count)
        append_one_file(bins_to_dataframe(spark, bins), path)
        return bins


class DailyBinCounts(DriftMonitor):
    """Counts of logged values per UTC day, feature and drift bin."""

    _SCHEMA = "log_date date, feature string, bin_no int, value_count bigint"

    def _follow(
        self,
        recent_df: DataFrame,
        bins: list[FeatureBins],
        folder: str,
        every: str | None,
    ) -> StreamingQuery:
        path = f"{folder}/table"
        feature_name = element_at(
            lit([entry.feature for entry in bins]), col("feature_no")
        )

        def upsert_counts(totals_df: DataFrame, _: int) -> None:
            """Overwrite the date partitions whose counts have changed."""
            stored_df = read_or_empty(totals_df.sparkSession, path, self._SCHEMA)
            feature_counts_df = totals_df.filter("bin_no >= 0").withColumn(
                "feature", feature_name
            )
            current_df = materialize(feature_counts_df.select(*stored_df.columns))
            changed_df = current_df.join(
                current_df.subtract(stored_df), "log_date", "left_semi"
            )
            replace_partitions(materialize(changed_df), path, "log_date")

        counts_df = bin_counts(recent_df, bins, ["log_date"])
        return start_stream(
            counts_df, upsert_counts, folder, every, output_mode="complete"
        )


class DriftStatus(DriftMonitor):
    """PSI and drift status per feature over all rows logged since the production cutoff."""

    _SCHEMA = "feature string, n_recent bigint, psi double, status string"

    def _follow(
        self,
        recent_df: DataFrame,
        bins: list[FeatureBins],
        folder: str,
        every: str | None,
    ) -> StreamingQuery:
        def refresh_status(totals_df: DataFrame, _: int) -> None:
            status_df = compare_histograms(
                pivot_bin_counts(materialize(totals_df), bins), bins
            ).select(
                "feature",
                "n_recent",
                "psi",
                self.policy.feature_status().alias("status"),
            )
            replace_table(status_df.coalesce(1), f"{folder}/table")

        counts_df = bin_counts(recent_df, bins)
        return start_stream(
            counts_df, refresh_status, folder, every, output_mode="complete"
        )


@dataclass(frozen=True)
class RequestOutcomeCounts:
    """Request and instance counts per UTC day, endpoint and validation status.

    Each micro-batch writes the counts for its new requests, then records their ``request_no`` so
    later batches can deduplicate redeliveries. Each request is counted exactly once.
    """

    spark: SparkSession
    folder: str

    _KEY: ClassVar = ("request_date", "endpoint", "status")

    def start(self, requests_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a request stream, resuming from the monitor's checkpoint."""
        dated_df = requests_df.withColumn("request_date", to_utc_date("received_at"))
        return start_stream(dated_df, self._count, self.folder, every)

    def read(self) -> DataFrame:
        schema = "request_date date, endpoint string, status string, requests bigint, instances bigint"
        batch_counts_df = read_or_empty(self.spark, f"{self.folder}/counts", schema)
        agg_exprs = [F.sum(name).alias(name) for name in ("requests", "instances")]
        return batch_counts_df.groupBy(*self._KEY).agg(*agg_exprs)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_table = KeyedTable(
            self.spark,
            f"{self.folder}/seen",
            "request_no bigint, request_date date",
            key="request_no",
            partition_by=("request_date",),
        )
        validated_df = validation.judge(unseen(batch_df, seen_table))
        outcomes_df = validated_df.select("request_no", *self._KEY, "n_instances")
        new_requests_df = materialize(validation.without_redeliveries(outcomes_df))
        # Keep existing counts on replay: the earlier attempt may have marked some requests as seen.
        path = f"{self.folder}/counts/batch_no={batch_id}"
        if not files.list_entry_names(self.spark, path, "part-*"):
            agg_exprs = (
                count("*").alias("requests"),
                F.sum("n_instances").alias("instances"),
            )
            append_one_file(new_requests_df.groupBy(*self._KEY).agg(*agg_exprs), path)
        seen_table.append(new_requests_df)
