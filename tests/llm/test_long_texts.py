"""Very long runs of one kind of character change nothing but the places of what is found."""

from __future__ import annotations

import time

from mentionflow.llm import personal_data, secrets

# made up for the test
KEY = "q7Zr2LxV9bTn4KwY8mHc3PdS6f"
LONG = {
    "dashed words": "-".join(["word"] * 100_000),
    "letters": "k" * 450,
    "digits": "7" * 1_000_000,
    "dots": "1." * 200_000,
    "at signs": "a@" * 100_000,
}


def test_a_key_is_found_beside_long_runs(spark):
    rows = [(name, f"{KEY} {run} {KEY}") for name, run in LONG.items()]
    began = time.monotonic()
    found = {r.name: [(s.kind, s.start) for s in r.secrets if s.value == KEY]
             for r in secrets.scan(spark.createDataFrame(rows, "name string, text string"), ["name"]).collect()}
    assert found == {name: [("random", 0), ("random", len(KEY) + len(run) + 2)] for name, run in LONG.items()}
    assert time.monotonic() - began < 120


def test_a_key_is_found_inside_long_strings(spark):
    rows = [("letters", "k" * 450 + KEY), ("words", "word-" * 10_000 + KEY)]
    table = spark.createDataFrame(rows, "name string, text string")
    assert {r.name: [(s.start, s.end) for s in r.secrets] for r in secrets.scan(table, ["name"]).collect()} == {
        name: [(0, len(text))] for name, text in rows}


def test_personal_data_is_found_beside_long_runs():
    for run in LONG.values():
        began = time.monotonic()
        spans = personal_data.fixed_spans(f"10.0.0.1 {run} 192.168.000.001 x@y.example.com")
        n = len(run) + 10
        assert (0, 1, 8) in spans and (n, 1, n + 15) in spans and (n + 16, 0, n + 31) in spans
        assert time.monotonic() - began < 10


def test_parts_of_addresses():
    assert [s[:2] for s in personal_data.fixed_spans("1.2.3.256 0000001.2.3.4 1.2.3 1.2.3.4.5.6.7.8 999.1.2.3.4")] == [
        (10, 1), (30, 1), (38, 1)]
