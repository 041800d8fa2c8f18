"""Run durations: pairing, closing, arithmetic and the old float32 form."""

import pytest

from gensight.operators import readings, runs
from gensight.operators.latest import latest_telemetry
from tests.rows import T0, msg, telemetry


def durations(spark, rows, **kw):
    df = runs.run_durations(latest_telemetry(telemetry(spark, rows)), lookback_ms=None, **kw)
    return {r["id"]: r["duration"] for r in df.collect()}


def test_one_hour_run(spark):
    rows = [msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))])]
    assert durations(spark, rows) == {"a": 1.0}


def test_float32_durations_reproduce_old_arithmetic(spark):
    rows = [msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))]),
            msg("b", [("g01opetb", str(T0)), ("g01opete", str(T0 + 10_000))])]
    df = runs.run_durations_float32(latest_telemetry(telemetry(spark, rows)))
    got = {r["id"]: r["duration"] for r in df.collect()}
    assert got["a"] == pytest.approx(0.98304, abs=1e-9)
    assert got["b"] == 0.0


def test_start_message_is_paired_but_not_a_run(spark):
    rows = [msg("s", [("g01opetb", str(T0)), ("g01opete", "0")]),
            msg("s2", [("g01opetb", str(T0)), ("g01opete", "0.0")])]
    pairs = readings.run_pairs(telemetry(spark, rows)).collect()
    assert {r["id"]: r["g01opete"] for r in pairs} == {"s": 0, "s2": 0}
    assert durations(spark, rows) == {}


def test_missing_sensor_or_empty_data_gives_no_row(spark):
    rows = [msg("a", [("g01opete", str(T0 + 1000))]), msg("b", []), msg("c", None)]
    assert readings.run_pairs(telemetry(spark, rows)).count() == 0


def test_repeated_sensor_first_value_wins(spark):
    rows = [msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000)),
                      ("g01opete", str(T0 + 7_200_000))])]
    assert durations(spark, rows) == {"a": 1.0}


def test_bad_numbers(spark):
    # made-up unreadable and odd reading values
    rows = [msg("end_bad", [("g01opetb", str(T0)), ("g01opete", "err")]),
            msg("begin_bad", [("g01opetb", "nan"), ("g01opete", str(T0))]),
            msg("neg", [("g01opetb", str(T0)), ("g01opete", str(T0 - 3_600_000))]),
            msg("float_end", [("g01opetb", str(T0)), ("g01opete", f"{T0 + 3_600_000}.0")]),
            msg("padded", [("g01opetb", f" {T0} "), ("g01opete", str(T0 + 1_800_000))]),
            msg("comma", [("g01opetb", str(T0)), ("g01opete", "1,5")]),
            msg("inf", [("g01opetb", str(T0)), ("g01opete", "Infinity")]),
            msg("suffix", [("g01opetb", str(T0)), ("g01opete", "1.5d")])]
    got = durations(spark, rows)
    assert got == {"begin_bad": None, "neg": -1.0, "float_end": 1.0, "padded": 0.5}


def test_type_is_not_filtered(spark):
    rows = [msg("e", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))], type_="electrical"),
            msg("n", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))], type_=None)]
    assert durations(spark, rows) == {"e": 1.0, "n": 1.0}


def test_lookback_is_strict_and_has_no_upper_bound(spark):
    as_of = T0 + 10_000_000
    rows = [msg("at_cut", [("g01opetb", str(T0)), ("g01opete", str(T0 + 1))], time=as_of - 2_000_000),
            msg("inside", [("g01opetb", str(T0)), ("g01opete", str(T0 + 1))], time=as_of - 1_999_999),
            msg("future", [("g01opetb", str(T0)), ("g01opete", str(T0 + 1))], time=as_of + 5),
            msg("no_time", [("g01opetb", str(T0)), ("g01opete", str(T0 + 1))], time=None)]
    df = runs.run_durations(latest_telemetry(telemetry(spark, rows)), as_of_ms=as_of)
    got = {r["id"] for r in df.collect()}
    assert got == {"inside", "future"}


def test_latest_write_wins(spark):
    rows = [msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))], landed=T0 + 1),
            msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 7_200_000))], landed=T0 + 2),
            msg("a", [("g01opetb", str(T0)), ("g01opete", str(T0 + 3_600_000))], landed=T0 + 1)]
    assert durations(spark, rows) == {"a": 2.0}
