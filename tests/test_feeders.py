"""Feeder load, missing months and the worklist on small rows built here."""

import random
from datetime import date, datetime, timedelta
from gridlens.operators import series as S
from gridlens.operators.ranking import numbered


def _deliveries():
    r = random.Random(3)
    rows = []
    for meter in range(1, 6):
        for day in range(70):
            for again in range(r.choice([1, 1, 2, 3])):
                hours = [r.choice([0.0, 1.25, 2.5, 7.125, None, -3.0, float("nan"), float("inf")]) for _ in range(r.choice([24, 24, 25, 10, 0]))]
                row = (meter, meter % 2, date(2024, 1, 20) + timedelta(day), r.choice([hours, hours, None]), datetime(2024, 4, 1) + timedelta(day, again))
                rows += [row] * r.choice([1, 2])
    return rows


def _hours(rows):
    """Each feeder's readings by hour, of the delivery that came last."""
    last = {}
    for meter, feeder, day, hours, received in rows:
        if (meter, day) not in last or received > last[meter, day][0]:
            last[meter, day] = (received, feeder, hours)
    return [(feeder, meter, datetime(day.year, day.month, day.day, h), kwh) for (meter, day), (_, feeder, hours) in last.items()
            for h, kwh in enumerate((hours or [])[:24]) if kwh is not None and 0 <= kwh < float("inf")]


def test_missing_months_equal_a_plain_loop(spark):
    r = random.Random(9)
    first = 12 * 2020
    month = lambda n: date(n // 12, n % 12 + 1, 1)
    series = {(f"m{i}", first + n): r.choice([0.0, -4.0, 10.0, 33.5]) for i in range(30) for n in range(60) if r.random() < (i + 1) / 30}
    rows = [(m, month(n), kwh) for (m, n), kwh in series.items()]
    got = S.missing_month_estimates(S.monthly_calendar(spark.createDataFrame(rows, "meter string, month date, kwh double"))).collect()
    want = []
    for m in {m for m, _ in series}:
        own = sorted(n for k, n in series if k == m)
        for n in range(own[0], own[-1]):
            if (m, n) not in series:
                near = [series[m, max(x for x in own if x < n)], series[m, min(x for x in own if x > n)]]
                want.append((m, month(n), series.get((m, n - 12), sum(near) / 2), "previous_year" if (m, n - 12) in series else "neighbours"))
    assert sorted(map(tuple, got)) == sorted(want)


def test_numbering_has_no_gaps(spark):
    r = random.Random(5)
    rows = [(r.choice(["a", "a", "b", None]), i, r.choice([0.0, 0.0, 1.5])) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, i long, v double").repartition(7)
    order = sorted(rows, key=lambda x: (-x[2], x[1]))
    assert {x.i: x.place for x in numbered(df, [df.v.desc(), "i"]).collect()} == {x[1]: n for n, x in enumerate(order)}
    for x in numbered(df, [df.v.desc(), "i"], ["g"]).collect():
        own = [y[1] for y in order if y[0] == x.g]
        assert own[x.place] == x.i and x.places == len(own)
    assert numbered(df.limit(0), ["i"]).count() == 0
