"""Example-based tests for data quality checks and Bayesian average ratings."""

from datetime import date

import pytest

from cinetally.operators import ratings, weather
from tests.helpers import create_df, create_ratings_df, collect_tuples
from tests.odd_tables import utc_datetime

READINGS_SCHEMA = (
    "line_no bigint, station_id string, obs_date date, reading int, entry_type string"
)


def test_spike_detection_checks_all_rows_without_flagging_valid_readings(spark):
    observations = [
        *[
            ("corrected", day, reading)
            for day, reading in [(1, 9999), (1, 200), (2, 210)]
        ],
        ("alone", 1, -9999),
        ("undated", None, 700),
        *[("two", day, reading) for day, reading in [(1, 100), (2, 9999)]],
        *[
            ("cold", day, reading)
            for day, reading in enumerate([-50, -40, -20, -10, 450], 1)
        ],
    ]
    rows = [
        (line_no, station, day and date(2023, 1, day), reading, "TMAX")
        for line_no, (station, day, reading) in enumerate(observations)
    ]
    spikes_df = weather.detect_temperature_spikes(
        create_df(spark, rows, READINGS_SCHEMA)
    )
    assert sorted(
        collect_tuples(
            spikes_df.select("station_id", "reading", "month_median", "reason")
        )
    ) == [
        ("alone", -9999, None, "impossible"),
        ("cold", 450, -30, "outlier"),
        ("corrected", 9999, None, "impossible"),
        ("two", 9999, None, "impossible"),
        ("undated", 700, None, "impossible"),
    ]


def test_distinguishes_retry_loop_from_double_submit(spark):
    retry_loop_rows = [(1, 10, 4.0)] * 12 + [(1, 20, 3.0)] * 12
    double_submit_rows = [(2, 10, 4.0)] * 2 + [(2, 20, 3.0), (2, 30, 5.0)]
    updated_rating_rows = [(3, 10, 4.0), (3, 10, 5.0)]
    senders_df = ratings.find_duplicate_senders(
        create_ratings_df(
            spark, retry_loop_rows + double_submit_rows + updated_rating_rows
        )
    )
    assert sorted(collect_tuples(senders_df)) == [
        (1, 24, 22, 12, 143, True),
        (2, 4, 1, 2, 2, False),
    ]


def test_many_high_ratings_outrank_single_perfect_rating(spark):
    rows = [(1, 10, 5.0)] * 3 + [(user, 20, 4.5) for user in range(6)]
    rows += [
        (1, 30, 5.0, utc_datetime(2022, 1, 1)),
        *((n, 30, 1.0, utc_datetime(2023, 1, 1)) for n in range(3)),
    ]
    catalog_df = create_df(spark, [(20, "Liked")], "item_id bigint, title string")
    # Keeping the latest rating per user and item leaves ten ratings with a global mean of 3.5.
    assert collect_tuples(
        ratings.get_best_rated_items(
            create_ratings_df(spark, rows), catalog_df, k=2, damping=4
        )
    ) == [
        (1, 20, "Liked", 6, 4.5, pytest.approx(4.1)),
        (2, 10, None, 1, 5.0, pytest.approx(3.8)),
    ]
