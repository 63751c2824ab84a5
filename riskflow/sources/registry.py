"""Model registry backed by three append-only tables: versions, alias events and training runs.

Each write appends a single file, so it is atomic for readers. Writes are keyed by run or version
and are safe to retry after an interruption. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, unix_micros, when

from riskflow import schemas
from riskflow.errors import InvalidInput, NoProductionModel
from riskflow.functions.dates import start_of_day_micros
from riskflow.model import Model
from riskflow.sources import files
from riskflow.sources.sinks import append_one_file, read_or_empty, replace_table
from riskflow.sources.tables import get_table_path
from riskflow.workspace import collect_bounded, create_local_dataframe

PRODUCTION = "production"
DEPRECATED = "deprecated"

MAX_REGISTRY_ROWS = 100_000
MAX_LOADED_MODELS = 1_000

_TABLES = ("model_versions", "training_runs", "alias_events")


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model as a single-row table outside the registry."""
    replace_table(
        create_local_dataframe(spark, [model.to_record()], schemas.MODEL), path
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``."""
    return Model.from_row(spark.read.schema(schemas.MODEL).parquet(path).first())


@dataclass(frozen=True)
class AliasHistory:
    """An alias's version history: ``versions[i]`` takes effect at ``starts[i]`` (epoch micros)."""

    starts: tuple[int, ...]
    versions: tuple[str | None, ...]

    def at_midnight(self, day: date) -> str | None:
        """Return the version as of the start of a UTC day, or None if the alias was unset."""
        change_count = bisect_right(self.starts, start_of_day_micros(day))
        return self.versions[change_count - 1] if change_count else None

    def at(self, timestamp: Column | str) -> Column:
        """Return the version as of a timestamp (inclusive), or null if the alias was unset.

        The as-of lookup is built as a binary search expression, which avoids a join.
        """
        micros = unix_micros(timestamp)
        interval_versions = (None, *self.versions)

        def build_search_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(interval_versions[low]).cast("string")
            mid = (low + high) // 2
            is_before = micros < self.starts[mid]
            return when(is_before, build_search_expr(low, mid)).otherwise(
                build_search_expr(mid + 1, high)
            )

        return build_search_expr(0, len(self.starts))


@dataclass(frozen=True)
class Registry:
    """A model registry stored under ``root``. Missing tables are treated as empty."""

    spark: SparkSession
    root: str

    def versions(self) -> DataFrame:
        return self._read("model_versions")

    def runs(self) -> DataFrame:
        return self._read("training_runs")

    def events(self) -> DataFrame:
        return self._read("alias_events")

    def alias_table(self) -> DataFrame:
        """Return ``alias_name``, ``model_version`` and ``since_time`` for each active alias."""
        latest_event = max_by(struct("model_version", "changed_at"), "event_seq")
        return (
            self.events()
            .groupBy("alias_name")
            .agg(latest_event.alias("latest"))
            .selectExpr(
                "alias_name", "latest.model_version", "latest.changed_at AS since_time"
            )
            .filter(col("model_version").isNotNull())
        )

    def catalogue(self) -> DataFrame:
        """Return the registered versions joined with their run's ``training_cutoff``."""
        return self.versions().join(
            self.runs().select("run_id", "training_cutoff"), "run_id"
        )

    def aliases(self) -> dict[str, str]:
        """Map each active alias to its version, using the event with the highest ``event_seq``."""
        version_by_alias = {
            event.alias_name: event.model_version for event in self._events_in_order()
        }
        return {
            name: version
            for name, version in version_by_alias.items()
            if version is not None
        }

    def production_version(self) -> str:
        """Return the production version, or raise ``NoProductionModel`` if there is none."""
        version = self.aliases().get(PRODUCTION)
        if version is None:
            raise NoProductionModel(f"no version is in production in {self.root}")
        return version

    def newest_version(self) -> str | None:
        """Return the highest registered version, which is not necessarily in production."""
        return max(self._runs_by_version(), key=int, default=None)

    def history(self, alias: str = PRODUCTION) -> AliasHistory:
        """Build an alias's history, using the highest ``event_seq`` as of each point in time."""
        effective_events: list[Row] = []
        for event in self._events_in_order():
            if event.alias_name == alias:
                while effective_events and effective_events[-1].micros >= event.micros:
                    effective_events.pop()
                effective_events.append(event)
        return AliasHistory(
            tuple(event.micros for event in effective_events),
            tuple(event.model_version for event in effective_events),
        )

    def cutoffs(self) -> dict[str, date]:
        """Map each version to its training cutoff, ordered by version number."""
        cutoff_by_run = dict(
            self._collect(self.runs().select("run_id", "training_cutoff"))
        )
        version_runs = self._runs_by_version().items()
        return {
            version: cutoff_by_run[run_id]
            for version, run_id in version_runs
            if run_id in cutoff_by_run
        }

    def cutoff_of(self, version: str) -> date:
        """Return a version's training cutoff date (exclusive)."""
        cutoff = self.cutoffs().get(version)
        if cutoff is None:
            raise InvalidInput(f"version {version} in {self.root} has no recorded run")
        return cutoff

    def production_cutoff(self) -> date:
        return self.cutoff_of(self.production_version())

    def load_many(self, versions: Iterable[str]) -> dict[str, Model]:
        """Load the models for the given versions, all of which must be registered."""
        requested_versions = set(versions)
        versions_df = self.versions().filter(
            col("model_version").isin(sorted(requested_versions))
        )
        rows = collect_bounded(versions_df, MAX_LOADED_MODELS, "models at a time")
        models = {row.model_version: Model.from_row(row) for row in rows}
        if missing_versions := requested_versions - models.keys():
            raise InvalidInput(
                f"versions {sorted(missing_versions)} are not stored in {self.root}"
            )
        return models

    def load(self, version: str) -> Model:
        return self.load_many([version])[version]

    def find_runs(self, run_ids: Iterable[str]) -> dict[str, Row]:
        """Return run records keyed by run ID, omitting IDs that are not found."""
        runs_df = self.runs().filter(col("run_id").isin(list(run_ids)))
        return {record.run_id: record for record in self._collect(runs_df)}

    def record_run(self, record: Mapping[str, Any]) -> None:
        """Append a ``schemas.TRAINING_RUNS`` record unless its ``run_id`` already exists."""
        if not self.find_runs([record["run_id"]]):
            self._append("training_runs", [record])

    def store_version(self, run_id: str, model: Model) -> str:
        """Register a run's model as the next version, or return the run's existing version."""
        runs_by_version = self._runs_by_version()
        for version, stored_run_id in runs_by_version.items():
            if stored_run_id == run_id:
                return version
        version = str(max(map(int, runs_by_version), default=0) + 1)
        metadata = {
            "model_version": version,
            "run_id": run_id,
            "created_at": datetime.now(UTC),
        }
        self._append("model_versions", [metadata | model.to_record()])
        return version

    def promote(self, version: str) -> None:
        """Promote a registered version to production and mark the previous one as deprecated."""
        if version not in self._runs_by_version():
            raise InvalidInput(f"version {version!r} is not stored in {self.root}")
        events = self._events_in_order()
        previous_version = {
            event.alias_name: event.model_version for event in events
        }.get(PRODUCTION)
        if previous_version == version:
            return
        alias_updates = (
            [(DEPRECATED, previous_version)] if previous_version is not None else []
        )
        alias_updates.append((PRODUCTION, version))
        now = datetime.now(UTC)
        next_seq = events[-1].event_seq + 1 if events else 1
        self._append(
            "alias_events",
            [
                {
                    "event_seq": seq,
                    "changed_at": now,
                    "alias_name": name,
                    "model_version": target,
                }
                for seq, (name, target) in enumerate(alias_updates, start=next_seq)
            ],
        )

    def roll_back(self, version: str) -> int | None:
        """Roll production back from ``version`` to the deprecated version, if there is one.

        Passing the version explicitly makes the call idempotent. Returns the time it was last
        promoted to production, in epoch microseconds, or None if it is not rolled back.
        """
        if self.production_version() == version:
            self.promote(self.aliases().get(DEPRECATED, version))
        aliases = self.aliases()
        if aliases[PRODUCTION] == version or aliases.get(DEPRECATED) != version:
            return None
        last_assigned_at = {
            (event.alias_name, event.model_version): event.micros
            for event in self._events_in_order()
        }
        return last_assigned_at.get((PRODUCTION, version))

    def copy_to(self, root: str) -> Registry:
        """Copy the registry to a new directory and return the independent copy."""
        for name in _TABLES:
            if files.exists(self.spark, get_table_path(self.root, name)):
                self._read(name).write.parquet(get_table_path(root, name))
        return Registry(self.spark, root)

    def _events_in_order(self) -> list[Row]:
        micros = unix_micros("changed_at").alias("micros")
        events_df = self.events().select(
            "event_seq", "alias_name", "model_version", micros
        )
        return sorted(self._collect(events_df), key=lambda event: event.event_seq)

    def _runs_by_version(self) -> dict[str, str]:
        rows = self._collect(self.versions().select("model_version", "run_id"))
        return dict(sorted(rows, key=lambda row: int(row.model_version)))

    def _read(self, table_name: str) -> DataFrame:
        return read_or_empty(
            self.spark,
            get_table_path(self.root, table_name),
            schemas.TABLES[table_name],
        )

    def _append(self, table_name: str, records: Iterable[Mapping[str, Any]]) -> None:
        path = get_table_path(self.root, table_name)
        if files.is_file(self.spark, path):
            raise InvalidInput(
                f"{path} is a single file and cannot grow; copy the registry first"
            )
        append_one_file(
            create_local_dataframe(self.spark, records, schemas.TABLES[table_name]),
            path,
        )

    @staticmethod
    def _collect(df: DataFrame) -> list[Row]:
        return collect_bounded(df, MAX_REGISTRY_ROWS, "rows in a registry table")
