from datetime import date

import pytest

from riskflow.errors import InvalidInput, NoProductionModel
from riskflow.sources.registry import Registry, load_model, save_model
from riskflow.sources.tables import get_table_path
from tests.support import simulate_uncommitted_write, collect_records


def test_promotion_appends_both_alias_events_in_one_file(registry):
    events_before = collect_records(registry.events())
    files_before = registry.events().inputFiles()
    registry.promote("11")
    registry.promote("11")
    added = [
        event
        for event in collect_records(registry.events())
        if event not in events_before
    ]
    changes = [
        (event["event_seq"], event["alias_name"], event["model_version"])
        for event in added
    ]
    assert sorted(changes) == [(15, "deprecated", "9"), (16, "production", "11")]
    assert registry.events().count() == len(events_before) + 2
    assert len(registry.events().inputFiles()) == len(files_before) + 1


def test_promotion_does_not_publish_earlier_uncommitted_events(registry):
    events_df = registry.events()
    simulate_uncommitted_write(
        events_df.write, get_table_path(registry.root, "alias_events")
    )
    registry.promote("11")
    assert registry.events().count() == events_df.count() + 2


def test_promote_and_load_reject_unknown_version(registry):
    for action in (registry.promote, registry.load):
        with pytest.raises(InvalidInput, match="not stored"):
            action("09")
    assert registry.production_version() == "9"


def test_store_version_increments_max_version_and_is_idempotent_per_run(registry):
    model = registry.load("2")
    assert [registry.store_version(run, model) for run in ("a", "b", "a")] == [
        "12",
        "13",
        "12",
    ]
    assert registry.load("13") == model


def test_first_promotion_does_not_set_deprecated_alias(registry, empty_registry):
    with pytest.raises(NoProductionModel):
        empty_registry.production_version()
    empty_registry.promote(empty_registry.store_version("first", registry.load("9")))
    assert empty_registry.aliases() == {"production": "1"}


def test_backdated_event_overrides_previously_recorded_events(spark, awkward_dir):
    history = Registry(spark, awkward_dir).history()
    expected = {
        date(2025, 5, 3): None,
        date(2025, 5, 4): "1",
        date(2025, 9, 18): "9",
        date(2025, 12, 25): "10",
        date(2026, 1, 10): None,
    }
    assert {day: history.at_midnight(day) for day in expected} == expected


def test_registry_with_single_file_tables_is_read_only(spark, awkward_dir):
    with pytest.raises(InvalidInput, match="copy the registry"):
        Registry(spark, awkward_dir).promote("11")


@pytest.mark.parametrize("version", ["2", "9"])
def test_model_save_and_load_round_trip(spark, awkward_dir, tmp_path, version):
    model = Registry(spark, awkward_dir).load(version)
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)) == model
