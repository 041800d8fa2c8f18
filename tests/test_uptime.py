"""Daily uptime against a brute-force split of each online period."""

import datetime as dt
import random

from gensight.operators.status import daily_uptime

DAY = 86_400_000


def brute(rows):
    out = {}
    for rpi, on, off in rows:
        if off is None or off <= on:
            continue
        d = on // DAY
        while d * DAY < off:
            lo, hi = max(on, d * DAY), min(off, (d + 1) * DAY)
            key = (rpi, dt.date(1970, 1, 1) + dt.timedelta(days=d))
            secs, n = out.get(key, (0.0, 0))
            out[key] = (secs + (hi - lo) / 1000.0, n + 1)
            d += 1
    return out


def test_daily_uptime_matches_brute_force(spark):
    rnd = random.Random(5)
    base = 1_740_787_200_000
    rows = []
    for i in range(200):
        on = base + rnd.randint(0, 20 * DAY)
        off = None if rnd.random() < 0.1 else on + rnd.choice([0, 1, 999, DAY - 1, DAY, rnd.randint(1, 3 * DAY)])
        rows.append((f"g{rnd.randint(1, 4)}", on, off))
    rows.append(("edge", 2 * DAY - 1, 2 * DAY + 1))
    df = spark.createDataFrame(rows, "rpi string, online_time bigint, offline_time bigint")
    got = {(r["rpi"], r["day"]): (round(r["online_seconds"], 6), r["periods"]) for r in daily_uptime(df).collect()}
    want = {k: (round(v[0], 6), v[1]) for k, v in brute(rows).items()}
    assert got == want
