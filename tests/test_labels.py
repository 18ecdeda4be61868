"""Test labels on the golden dataset and their properties on random aircraft-days."""

from datetime import timedelta

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tailwatch.errors import ConfigError
from tailwatch.operators.events import aggregate_event_days, get_warning_days
from tailwatch.plans import labeling
from tailwatch.settings import Target
from tests.support import assert_same_rows, parse_date


def test_horizon_covers_current_day_and_next_six(spark, golden):
    training_df = labeling.training_table(spark, golden.folder)
    assert_same_rows(
        training_df.select("timeid", "aircraftid", "sensor_avg", "label"),
        [
            (parse_date("2024-02-23"), "XY-AAA", 30.0, 0.0),
            (parse_date("2024-02-24"), "XY-AAA", 40.0, 1.0),
            (parse_date("2024-02-29"), "XY-AAA", 50.0, 1.0),
            (parse_date("2024-03-01"), "XY-AAA", 70.0, 1.0),
            (parse_date("2024-03-02"), "XY-AAA", 80.0, 0.0),
            (parse_date("2024-02-27"), "XY-BBB", 5.0, 1.0),
            (parse_date("2024-03-01"), "XY-CCC", 9.0, 0.0),
        ],
    )


def test_compat_duplicates_sample_per_event_and_drops_unmatched_events(spark, golden):
    training_df = labeling.training_table_compat(spark, golden.folder)
    assert_same_rows(
        training_df.select("timeid", "aircraftid", "label"),
        [
            (parse_date("2024-02-23"), "XY-AAA", 0.0),
            (parse_date("2024-02-24"), "XY-AAA", 1.0),
            (parse_date("2024-02-29"), "XY-AAA", 1.0),
            (parse_date("2024-03-01"), "XY-AAA", 1.0),
            (parse_date("2024-03-01"), "XY-AAA", 1.0),
            (parse_date("2024-03-02"), "XY-AAA", 0.0),
            (parse_date("2024-02-27"), "XY-BBB", 0.0),
            (parse_date("2024-03-01"), "XY-CCC", 0.0),
        ],
    )


_aircraft_days_strategy = st.sets(
    st.tuples(st.integers(0, 40), st.sampled_from("AB")), max_size=25
).map(
    lambda keys: [
        (parse_date("2024-02-10") + timedelta(offset), aircraft_id)
        for offset, aircraft_id in keys
    ]
)


def test_one_day_horizon_has_no_warning_days(golden):
    assert get_warning_days(
        aggregate_event_days(golden.interruptions), horizon_days=1
    ).isEmpty()


def test_supports_multiple_target_subsystems(golden):
    events_df = aggregate_event_days(golden.interruptions, ("3453", "2100"))
    assert_same_rows(
        events_df.select("aircraftid", "n_events"),
        [("XY-AAA", 2), ("XY-BBB", 1), ("XY-CCC", 1)],
    )


@pytest.mark.parametrize("arguments", [{"horizon_days": 0}, {"subsystems": "3453"}])
def test_invalid_target_raises_config_error(arguments):
    with pytest.raises(ConfigError):
        Target(**arguments)
