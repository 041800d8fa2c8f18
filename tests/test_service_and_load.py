"""What service visits changed, and how hard generator sets work, on rows made up for the tests."""

import json
import math
import random

import pytest

from gensight.operators import ledger, load
from gensight.operators.sequences import totals_before
from tests.rows import T0, msg, telemetry

HOUR = 3_600_000


def _visits(spark, *notes):
    return ledger.service_notes(spark.createDataFrame([(json.dumps(note),) for note in notes], "value_text string"))


def test_runs_and_faults_are_cut_at_the_visit_and_the_windows(spark):
    visits = _visits(spark, {"rpi": "a", "at": T0, "tags": ["oil", "filter", 5]}, {"rpi": "a", "at": T0, "tags": ["belt", "oil"]},
                     {"rpi": "a", "at": T0 + 5 * HOUR}, {"rpi": "idle", "at": T0, "tags": []}, {"rpi": None, "at": T0},
                     {"rpi": "a", "at": "soon"})
    runs = spark.createDataFrame([("a", T0 - 12 * HOUR, T0 - 9 * HOUR), ("a", T0 - HOUR, T0 + 2 * HOUR), ("a", T0, T0),
                                  ("a", T0 + HOUR, T0 + 2 * HOUR), ("b", T0, T0 + HOUR)], "rpi string, begin_ms long, end_ms long")
    faults = spark.createDataFrame([("a", T0 - 10 * HOUR, 2), ("a", T0 - 10 * HOUR - 1, 4), ("a", T0 - 1, 1), ("a", T0, 3), ("a", None, 9),
                                    ("a", T0 + 10 * HOUR, 7), (None, T0, 1), ("a", T0 + 1, 0)], "rpi string, time long, faults int")
    got = ledger.service_effect(visits, runs, faults, 10 * HOUR, T0 + 10 * HOUR)
    assert sorted(map(tuple, got.collect())) == [
        ("a", T0, "belt,filter,oil", 2.0, 3.0, 3, 3), ("a", T0 + 5 * HOUR, "", 4.0, None, 4, None),
        ("idle", T0, "", 0.0, 0.0, 0, 0)]
    assert ledger.service_effect(visits, runs.limit(0), faults.limit(0), HOUR, T0).count() == 3
    assert ledger.service_effect(visits.limit(0), runs, faults, HOUR, T0).count() == 0


def test_totals_before_equal_a_plain_sum(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.randrange(-50, 200), rng.choice([None, 1, 2, 3])) for _ in range(300)]
    frame = spark.createDataFrame([(*r, r[1]) for r in rows], "k string, t long, v long, at long")
    for r in totals_before(frame, ["k"], "t", ["v"], 20).collect():
        assert r["v"] == sum(v or 0 for k, t, v in rows if k == r["k"] and t < r["at"])


def test_load_counts_time_up_to_the_next_message_of_the_run(spark):
    def reading(name, time, amps="100", volts="400", device="a", run="r-1-r", **other):
        values = {"g01elevab": volts, "g01eleia": amps, "g01eleib": amps, "g01eleic": amps, **other}
        return msg(name, list(values.items()), time=time, rpi=device, sessionid=run)

    rows = telemetry(spark, [
        reading("1", T0), reading("2", T0 + 30_000), reading("3", T0 + 10 * HOUR, "900"), reading("4", T0 + 10 * HOUR, "900"),
        reading("5", T0 + 10 * HOUR + 6000), reading("bad", T0 + 1, "-1"), reading("text", T0 + 2, g01eleic="err"),
        reading("other run", T0 + 3, run="r-2-r"), reading("b1", T0, device="b"), reading("b2", T0 + 36_000, device="b"),
        msg("none", None), reading("nobody", T0, device=None)])
    gensets = spark.createDataFrame([("a", 100, 5), ("a", 90, 5), ("a", 7, None), ("b", None, 5)], "msgid string, size short, time long")
    power = rows.select("msgid", "rpi", "sessionid", "time", load.apparent_power("data").alias("power")).where(load.USABLE)
    kva = math.sqrt(3) * 400 * 100 / 1000
    got = {(r["rpi"], r["band"], r["rated_kva"]): (r["hours"], r["energy_kvah"]) for r in load.load_profile(power, gensets).collect()}
    want = {("a", 60, 100): 90_000 / HOUR, ("a", 200, 100): 6000 / HOUR, ("b", None, None): 36_000 / HOUR}
    assert {k: v[0] for k, v in got.items()} == pytest.approx(want)
    assert got["a", 60, 100][1] == pytest.approx(kva * 90_000 / HOUR)
    assert got["a", 200, 100][1] == pytest.approx(9 * kva * 6000 / HOUR)
