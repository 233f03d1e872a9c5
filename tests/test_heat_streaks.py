"""Heat streaks against a brute-force scan of made-up daily readings."""

import datetime as dt
import random

import numpy as np

from obslayers.operators.climate import heat_streaks
from obslayers.schemas import SILVER_DDL


def _brute(highs, threshold):
    best = {}
    for city, days in highs.items():
        run, start, top = 0, None, None
        prev = None
        for day in sorted(days):
            if days[day] >= threshold:
                if prev is not None and run and (day - prev).days == 1:
                    run += 1
                else:
                    run, start = 1, day
                if top is None or run > top[2]:
                    top = (start, day, run)
            else:
                run = 0
            prev = day
        if top:
            best[city] = top
    return best


def test_longest_hot_run(spark):
    rnd = random.Random(9)
    rows, highs = [], {}
    start = dt.date(2024, 6, 1)
    for c in range(8):
        city = f"city{c}"
        for d in range(60):
            if rnd.random() < 0.15:
                continue  # a day without readings breaks a run
            day = start + dt.timedelta(days=d)
            temps = [rnd.uniform(20, 36) for _ in range(rnd.randint(1, 3))]
            highs.setdefault(city, {})[day] = max(temps)
            for h, t in enumerate(temps):
                when = dt.datetime.combine(day, dt.time(6 + h))
                rows.append((city, "X", "A", 0.0, 0.0, 0.0, when, t, 50, t, 0.0, 5.0, when,
                             dt.datetime(2024, 1, 1), "f"))
    silver = spark.createDataFrame(rows, SILVER_DDL)
    got = {r["city"]: (r["first_day"], r["last_day"], r["days"])
           for r in heat_streaks(silver, 30.0).collect()}
    # Silver keeps temperatures as 32-bit floats.
    float_highs = {c: {d: float(np.float32(v)) for d, v in days.items()}
                   for c, days in highs.items()}
    assert got == _brute(float_highs, 30.0)
