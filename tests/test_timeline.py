"""Test that the time-bucketed operators match a sequential scan of each key's history."""

import random
from datetime import timedelta
from itertools import groupby, zip_longest

import pytest

from tests.support import at, rows
from tillwater.operators.frames import literal_frame
from tillwater.operators.timeline import as_of_join, merge_sessions, validity_periods

KEYS = range(4)


@pytest.fixture(params=[1, 2, 3])
def rng(request) -> random.Random:
    return random.Random(request.param)


def history(rng: random.Random) -> list[tuple]:
    """Generate random (key, time, value) states.

    Frequency ranges from many per hour for the first key to one every few hours for the last.
    """
    return [
        (key, at(minutes=10 * step), rng.choice(["a", "a", "b", None]))
        for key in KEYS
        for step in range(200)
        if rng.random() < 0.9 / (1 + 4 * key)
    ]


def test_validity_periods(spark, rng):
    states = history(rng)
    expected = []
    for key, key_states in groupby(states, lambda state: state[0]):
        starts = [next(run) for _, run in groupby(key_states, lambda state: state[2])]
        for period_number, (start, next_start) in enumerate(
            zip_longest(starts, starts[1:]), 1
        ):
            _, valid_to, next_value = next_start or (None, None, None)
            expected.append(
                (key, period_number, start[2], start[1], valid_to, next_value)
            )

    states_df = literal_frame(spark, states, "key int, time timestamp, value string")
    periods_df = validity_periods(states_df, "key", "time", ["value"])
    assert (
        rows(periods_df.withColumn("next_state", periods_df["next_state.value"]))
        == expected
    )


def test_as_of_join(spark, rng):
    states = history(rng)
    events = [
        (event_id, rng.choice([*KEYS, 99]), at(minutes=5 * rng.randint(-9, 450)))
        for event_id in range(300)
    ]
    expected = []
    for event_id, key, time in events:
        prior_states = [
            state[1:] for state in states if state[0] == key and state[1] <= time
        ]
        expected.append(
            (event_id, key, time, *(prior_states[-1] if prior_states else (None, None)))
        )

    joined_df = as_of_join(
        literal_frame(spark, events, "number int, key int, happened timestamp"),
        literal_frame(spark, states, "key int, time timestamp, value string"),
        "key",
        "happened",
        "time",
    )
    assert rows(joined_df) == expected


def test_incremental_sessionization_matches_batch(spark, rng):
    gap = timedelta(minutes=30)
    events = sorted(
        (key, time + timedelta(microseconds=rng.choice([0, 0, 1])))
        for key, time, _ in history(rng)
    )
    expected = []
    for key, time in events:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))

    def make_intervals(batch):
        schema = "key int, first_at timestamp, last_at timestamp, events bigint"
        return literal_frame(
            spark, ((key, time, time, 1) for key, time in batch), schema
        )

    rng.shuffle(events)
    initial_df = merge_sessions(make_intervals(events[::2]), "key", gap)
    assert rows(merge_sessions(make_intervals(events), "key", gap)) == expected
    assert (
        rows(merge_sessions(initial_df.union(make_intervals(events[1::2])), "key", gap))
        == expected
    )
