"""Warning signs before stoppages, on readings made up for the test, against a count by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from statistics import mean, stdev

import pytest

from pumpline.operators.warning_signs import warning_signs

T0 = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
READINGS = "pozo string, timestamp timestamp, corriente_motor double, temp_motor double"
STOPPAGES = "pozo string, tipo_evento string, descripcion string, fecha_inicio timestamp"


def test_departures_match_a_count_by_hand(spark):
    rng = random.Random(7)
    values = [None, float("nan"), 0.0, 5.0, 5.5, 6.0, 7.25]
    readings = [
        (well, T0 + steps * dt.timedelta(minutes=20), rng.choice(values), 4.0 if well == "b" else rng.choice(values))
        for well in "abc"
        for steps in range(3 * 24 * 15)
        if rng.random() < 0.7
    ]
    stops = [
        ("a", "No programado", "Falla", T0 + 250 * HOUR),
        ("a", "NO PROGRAMADO ", "Falla", T0 + 250 * HOUR),
        ("a", "No programado", None, T0 + 300 * HOUR + dt.timedelta(microseconds=1)),
        ("a", "Programado", "Falla", T0 + 280 * HOUR),
        ("b", "no programado", "Falla", T0 + 330 * HOUR),
        ("c", "No programado", "Gas", T0 + 90 * HOUR),
        ("d", "No programado", "Gas", T0 + 300 * HOUR),
    ]
    got = warning_signs(
        spark.createDataFrame([*readings, *readings[:50]], READINGS), spark.createDataFrame(stops, STOPPAGES)
    ).collect()

    departures = defaultdict(list)
    for well, cause, start in {(w, d, t) for w, kind, d, t in stops if kind.strip().lower() == "no programado"}:
        for column, sensor in ((2, "corriente_motor"), (3, "temp_motor")):
            mine = [(r[1], r[column]) for r in readings if r[0] == well and r[2] != 0 and r[column] is not None and r[column] == r[column]]
            normal = [v for t, v in mine if start - 240 * HOUR <= t < start - 72 * HOUR]
            if len(set(normal)) < 2:
                continue
            for h in range(1, 73):
                if inside := [v for t, v in mine if start - h * HOUR <= t < start - (h - 1) * HOUR]:
                    departures[cause, sensor, h].append((mean(inside) - mean(normal)) / stdev(normal))
    assert len({key[0] for key in departures}) == 3
    expected = {key: (len(found), pytest.approx(mean(found), abs=1e-9)) for key, found in departures.items()}
    assert {(r.descripcion, r.sensor, r.hours_before): (r.stops, r.mean_departure) for r in got} == expected
    assert len(got) == len(expected)
