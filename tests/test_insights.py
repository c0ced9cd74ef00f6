"""Pump life, monthly KPIs, chunk search and stoppage risk, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from pumpline.operators.kpis import pump_run_life, well_monthly_kpis
from pumpline.operators.retrieval import chunk_embeddings, chunk_retrieval
from pumpline.operators.stoppage_risk import drift_features, stoppage_risk

UTC = dt.timezone.utc
T0 = dt.datetime(2022, 9, 20, tzinfo=UTC)
AS_OF = dt.datetime(2022, 12, 1, 12, tzinfo=UTC)
STATUS = (
    "pozo string, numero_equipo int, modelo_bomba string, marca_bomba string, modelo_motor string, "
    "fecha_entrada_operacion timestamp, fecha_salida_operacion timestamp, estado_equipo string"
)
STOPPAGES = "pozo string, tipo_evento string, fecha_inicio timestamp, fecha_fin timestamp"


def hour(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def status_row(pozo, run, model, start, end):
    active = end is None or hour(end) > AS_OF
    return (pozo, run, model, "b", "m", hour(start), hour(end), "activo" if active else "inactivo")


def made_up_runs(seed):
    rng = random.Random(seed)
    runs = []
    for i in range(60):
        start = rng.choice([None, *range(0, 1500, 50)])
        end = rng.choice([None, 5000, *range(0, 1700, 50)])
        runs.append((rng.choice("ab"), i // 2, rng.choice(["x", "y", None]), start, end))
    return runs + runs[:5]


def test_pump_life_matches_a_count_by_hand(spark):
    runs = made_up_runs(1)
    got = pump_run_life(spark.createDataFrame([status_row(*r) for r in runs], STATUS), AS_OF).collect()
    lives = []
    for _, _, model, start, end in set(runs):
        if start is not None:
            ended = end is not None and hour(end) <= AS_OF
            lives.append((model, ((hour(end) if ended else AS_OF) - hour(start)).total_seconds(), ended))
    expected = {}
    for model in {"x", "y", None}:
        survival = 1.0
        mine = [(life, ended) for m, life, ended in lives if m == model and life > 0]
        for life in sorted({life for life, ended in mine if ended}):
            at_risk, ended = sum(x >= life for x, _ in mine), sum(e and x == life for x, e in mine)
            survival *= 1 - ended / at_risk
            expected[model, int(life)] = (at_risk, ended, pytest.approx(survival))
    assert {(r.modelo_bomba, r.life_seconds): (r.at_risk, r.ended, r.survival) for r in got} == expected


def test_monthly_kpis_match_an_hour_by_hour_count(spark):
    """All times are whole hours, so counting hours one by one gives the exact answer, clock change included."""
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("America/Mexico_City")
    runs, rng = made_up_runs(2)[:8], random.Random(3)
    kinds = ["No programado", "NO PROGRAMADO ", "Programado", None]
    stops = [(rng.choice("ab"), rng.choice(kinds), rng.randrange(1800), rng.choice([None, *range(0, 1900, 20)])) for _ in range(40)]
    stops += stops[:5]
    got = well_monthly_kpis(
        spark.createDataFrame([status_row(*r) for r in runs], STATUS),
        spark.createDataFrame([(p, kind, hour(a), hour(b)) for p, kind, a, b in stops], STOPPAGES),
        AS_OF,
        str(zone),
    ).collect()

    def month(n):
        return hour(n).astimezone(zone).date().replace(day=1)

    now = int((AS_OF - T0).total_seconds() // 3600)
    expected = {}
    for pozo in "ab":
        for n in range(now):
            def inside(a, b):
                return a is not None and a <= n < (now if b is None else b)

            if any(p == pozo and inside(a, b) for p, _, _, a, b in runs):
                row = expected.setdefault((pozo, month(n)), [0, 0])
                row[0] += 1
                row[1] += any(p == pozo and inside(a, b) for p, _, a, b in stops)
    for (pozo, first), row in expected.items():
        starts = {a for p, kind, a, _ in stops if p == pozo and kind in kinds[:2] and a < now and month(a) == first}
        row += [pytest.approx(1 - row[1] / row[0]), len(starts)]
    assert {(r.pozo, r.month): [r.run_hours, r.stopped_hours, r.availability, r.unscheduled_stops] for r in got} == expected


def made_up_chunks(spark):
    def chunk(pozo, day, **values):
        lines = [f"{day} 00:{m}0 | {s}: {v}" for m in range(2) for s, v in values.items()]
        return (f"{pozo}-1-{day.replace('-', '')}", "\n".join(lines), pozo, 1, dt.date.fromisoformat(day))

    rows = [
        chunk("00417", "2023-01-01", temp_motor=80.5, vibracion_x=0.001),
        chunk("00417", "2023-01-02", temp_motor=80.1),
        chunk("00417", "2023-01-03", corriente_motor=40.0),
        chunk("00500", "2023-01-02", temp_motor=12.5, corriente_motor=9.0),
    ]
    return spark.createDataFrame(rows, "id string, content string, pozo string, numero_equipo int, fecha date")


def test_questions_find_their_well_day_and_sensor(spark):
    asked = {
        1: "¿Qué valores tuvo la VIBRACIÓN X en el pozo 00417?",
        2: "¿Temperatura (temp) del motor del 2023-01-02?",
        3: "¿Cómo va la corriente del motor?",
        4: "¿Quién estuvo de guardia ayer?",
        5: None,
        6: "pozo 00417 el 2023-02-30 o el 2023-01-03",
        7: "pozo 99999",
    }
    questions = spark.createDataFrame(list(asked.items()), "question_id long, question string")
    found: dict[int, list] = {}
    for r in chunk_retrieval(made_up_chunks(spark), questions, k=2).orderBy("question_id", "rank").collect():
        found.setdefault(r.question_id, []).append((r.id, r.sensors))
    assert found[1] == [("00417-1-20230101", ["vibracion_x"]), ("00417-1-20230103", [])]
    assert found[2] == [("00417-1-20230102", ["temp_motor"]), ("00500-1-20230102", ["temp_motor"])]
    assert found[3] == [("00417-1-20230103", ["corriente_motor"]), ("00500-1-20230102", ["corriente_motor"])]
    assert found[6][0] == ("00417-1-20230103", [])
    assert not {4, 5, 7} & found.keys()


def test_chunk_with_all_named_sensors_comes_before_later_ones(spark):
    questions = spark.createDataFrame([(1, "¿Temp del motor y corriente del motor?")], "question_id long, question string")
    found = chunk_retrieval(made_up_chunks(spark), questions, k=1).collect()
    assert [(r.id, r.sensors) for r in found] == [("00500-1-20230102", ["corriente_motor", "temp_motor"])]


def test_vectors_are_repeatable_and_close_for_like_days(spark):
    chunks = made_up_chunks(spark)
    first = {r.id: r.embedding for r in chunk_embeddings(chunks, 64).collect()}
    assert first == {r.id: r.embedding for r in chunk_embeddings(chunks.repartition(3), 64).collect()}
    assert {len(v) for v in first.values()} == {64}

    def likeness(a, b):
        return sum(x * y for x, y in zip(first[a], first[b]))

    assert likeness("00417-1-20230102", "00417-1-20230101") > likeness("00417-1-20230102", "00500-1-20230102")


def watched(spark):
    """Three wells over 200 days; the motor warms for a day before each unscheduled stop."""
    rng, readings, stops = random.Random(5), [], []
    for pozo in ("1", "2", "3"):
        starts = sorted(rng.sample(range(15, 200), 25))
        stops += [(pozo, "NO PROGRAMADO ", T0 + dt.timedelta(days=d), None) for d in starts]
        for h in range(0, 200 * 24, 3):
            warm = 8 if h // 24 + 1 in starts else 0
            readings.append((pozo, hour(h), 40.0, 100 * int(pozo) + warm + rng.gauss(0, 1)))
    schema = "pozo string, timestamp timestamp, corriente_motor double, temp_motor double"
    return spark.createDataFrame(readings, schema), spark.createDataFrame(stops, STOPPAGES)


def test_risk_of_held_out_days_beats_chance(spark):
    rows = stoppage_risk(*watched(spark)).where("held_out").select("risk", F.col("stopped").cast("double").alias("label"))
    assert rows.agg(F.avg("label")).first()[0] < 0.5
    assert BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(rows) > 0.75


def test_features_use_no_later_reading(spark):
    readings, _ = watched(spark)
    cut = T0 + dt.timedelta(days=50)
    whole = drift_features(readings).where(F.col("at") <= F.lit(cut))
    past = drift_features(readings.where(F.col("timestamp") < F.lit(cut)))
    assert sorted(map(str, whole.collect())) == sorted(map(str, past.collect()))


def test_a_search_reads_the_lines_of_each_chunk_once(spark):
    """Looking for sensors in the lines takes most of the time, and each kind of question needs them."""
    content = "2023-01-01 00:00 | frecuencia: 60.0\n2023-01-01 00:00 | temp_motor: 90.5"
    chunks = spark.createDataFrame([("417-1-20230101", "417", content)], "id string, pozo string, content string")
    questions = spark.createDataFrame([(1, "frecuencia del pozo 417"), (2, "temp motor")], "question_id long, question string")
    found = chunk_retrieval(chunks.selectExpr("*", "date'2023-01-01' AS fecha"), questions)
    assert sorted((r.question_id, r.sensors) for r in found.collect()) == [(1, ["frecuencia"]), (2, ["temp_motor"])]
    assert "regexp_extract_all(content" not in found._jdf.queryExecution().optimizedPlan().toString()
