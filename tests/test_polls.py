"""The recorded-feed source: every state once, across failures, restarts and late recordings.

The responses are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from tessera.sources.polls import PollReader
from tessera.sources.tables import SCHEMAS


def record(folder, minute, states):
    time = f"2024-06-01 00:{minute:02}:00.000001"
    with open(f"{folder}/202406010{minute:03}.json", "w", encoding="utf-8") as file:
        json.dump({"time": time, "states": states}, file)


STATE = {"icao24": "00ab12", "callsign": " KL1   ", "last_contact": "2024-06-01 00:00:01.25", "velocity": None,
         "latitude": 1.5, "longitude": -2.0, "on_ground": False, "squawk": "0021"}


def test_positions_follow_names(scratch):
    reader = PollReader(scratch, SCHEMAS["flight_states"])
    assert reader.latestOffset() == reader.initialOffset()
    for minute in (5, 1, 3):
        record(scratch, minute, [STATE])
    end = reader.latestOffset()
    parts = reader.partitions({"last": "202406010001.json"}, end)
    assert [n for p in parts for n in p.names] == ["202406010003.json", "202406010005.json"]
    assert reader.partitions(end, end) == []
