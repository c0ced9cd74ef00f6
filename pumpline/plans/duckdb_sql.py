"""Independent DuckDB statements of what the lake's queries return.

Each constant is plain SQL over the export tables registered as views under
their own names (``well_readings``, ``pump_runs``, ``pump_stoppages``,
``ingest_ledger``). They restate the semantics in a different engine, row at a
time and without any of the Spark-side partitioning tricks, so the test suite
can compare the two result sets exactly. Queries whose output depends on a
random id or the wall clock at load time have no statement here.
"""

from __future__ import annotations

from pumpline.config import SENSORS

_S = list(SENSORS)


def _cols(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(s=s) for s in _S)


# Strict text-to-instant parsing: the exact shape first, then DuckDB's %z (both offset forms).
# Instants are carried as plain timestamps holding UTC wall-clock time.
_READING_TIME = (
    "CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:?\\d{{2}}') "
    "THEN timezone('UTC', try_strptime({t}, '%Y-%m-%d %H:%M:%S%z')) END"
)
_RUN_DATE = (
    "CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:?\\d{{2}}') "
    "THEN timezone('UTC', try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S%z')) END"
)


def reading_time(t: str) -> str:
    return _READING_TIME.format(t=t)


def run_date(t: str) -> str:
    return _RUN_DATE.format(t=t)


_WELL = "regexp_extract({f}, '^{p}KAAN-(\\d+)_all\\.csv$', 1)"

_BRONZE = f"""
bronze_readings AS (
    SELECT {reading_time('"timestamp"')} AS ts, {_cols('{s}')},
           {_WELL.format(f='source_file', p='')} AS pozo, source_file
    FROM well_readings
),
bronze_runs AS (
    SELECT numero_equipo, modelo_bomba, marca_bomba, modelo_motor,
           {run_date('fecha_entrada_operacion')} AS fecha_entrada_operacion,
           {run_date('fecha_salida_operacion')} AS fecha_salida_operacion,
           {_WELL.format(f='source_file', p='BEC_')} AS pozo
    FROM pump_runs
),
bronze_stoppages AS (
    SELECT categoria_principal, categoria_secundaria,
           {run_date('fecha_paro')} AS fecha_inicio,
           {run_date('fecha_reinicio')} AS fecha_fin,
           comentario,
           {_WELL.format(f='source_file', p='Eventos_')} AS pozo
    FROM pump_stoppages
)"""

_IN_RUNS = f"""
in_runs AS (
    SELECT r.ts, {_cols('r.{s}')}, r.pozo, u.numero_equipo
    FROM bronze_readings r
    JOIN bronze_runs u
      ON r.pozo = u.pozo
     AND u.fecha_entrada_operacion IS NOT NULL
     AND r.ts >= u.fecha_entrada_operacion
     AND (u.fecha_salida_operacion IS NULL OR r.ts <= u.fecha_salida_operacion)
    WHERE r.ts IS NOT NULL
)"""

_BOUNDS = """
bounds AS (
    SELECT pozo, numero_equipo, count(*) AS n_readings, min(ts) AS first_time, max(ts) AS last_time,
           CAST(floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 600000000) + 1 AS BIGINT) AS grid_slots
    FROM in_runs GROUP BY pozo, numero_equipo
)"""

_GRID = f"""
slots AS (
    SELECT b.pozo, b.numero_equipo, b.first_time, s.k
    FROM bounds b, LATERAL (SELECT unnest(generate_series(0, b.grid_slots - 1)) AS k) s
    WHERE b.n_readings >= 2
),
on_grid AS (
    SELECT r.*, CAST((epoch_us(r.ts) - epoch_us(b.first_time)) / 600000000 AS BIGINT) AS k
    FROM in_runs r JOIN bounds b
      ON r.pozo = b.pozo AND r.numero_equipo IS NOT DISTINCT FROM b.numero_equipo
    WHERE b.n_readings >= 2 AND (epoch_us(r.ts) - epoch_us(b.first_time)) % 600000000 = 0
),
grid AS (
    SELECT s.first_time + to_microseconds(s.k * 600000000) AS ts, {_cols('g.{s}')},
           s.pozo, s.numero_equipo, s.k
    FROM slots s LEFT JOIN on_grid g
      ON s.pozo = g.pozo AND s.numero_equipo IS NOT DISTINCT FROM g.numero_equipo AND s.k = g.k
)"""

_ORDER = "k, " + _cols("{s} ASC NULLS LAST")

_INTERP = f"""
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY pozo, numero_equipo ORDER BY {_ORDER}) - 1 AS i FROM grid
),
neighbours AS (
    SELECT *,
        {_cols('''last_value(CASE WHEN {s} IS NOT NULL THEN i END IGNORE NULLS) OVER w_prev AS {s}__ilo,
        last_value({s} IGNORE NULLS) OVER w_prev AS {s}__lo,
        first_value(CASE WHEN {s} IS NOT NULL THEN i END IGNORE NULLS) OVER w_next AS {s}__ihi,
        first_value({s} IGNORE NULLS) OVER w_next AS {s}__hi''', ''',
        ''')}
    FROM positioned
    WINDOW w_prev AS (PARTITION BY pozo, numero_equipo ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           w_next AS (PARTITION BY pozo, numero_equipo ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
lecturas AS (
    SELECT ts AS "timestamp",
        {_cols('CASE WHEN {s} IS NOT NULL THEN {s} ELSE {s}__lo + (i - {s}__ilo) * (({s}__hi - {s}__lo) / ({s}__ihi - {s}__ilo)) END AS {s}')},
        pozo, numero_equipo
    FROM neighbours
)"""

_COVERAGE = f"""
coverage AS (
    SELECT pozo, numero_equipo, sensor, total_registros, registros_validos,
           round(registros_validos / total_registros * 1000.0) / 1000.0 AS porcentaje_valido
    FROM (
        {' UNION ALL '.join(f"SELECT pozo, numero_equipo, '{s}' AS sensor, count(*) AS total_registros, count({s}) AS registros_validos FROM lecturas GROUP BY pozo, numero_equipo" for s in _S)}
    )
),
coverage_valid AS (SELECT * FROM coverage WHERE porcentaje_valido >= 0.9)"""

_LONG = f"""
long AS (
    {' UNION ALL '.join(f"SELECT pozo, numero_equipo, \"timestamp\", '{s}' AS sensor, {s} AS valor FROM lecturas" for s in _S)}
),
valid_long AS (
    SELECT l.* FROM long l
    JOIN coverage_valid c ON l.pozo = c.pozo AND l.numero_equipo = c.numero_equipo AND l.sensor = c.sensor
),
lines AS (
    SELECT pozo, numero_equipo, "timestamp", sensor, valor,
           strftime(timezone('America/Mexico_City', timezone('UTC', "timestamp")), '%Y-%m-%d %H:%M') || ' | ' || sensor || ': ' ||
           CASE WHEN valor IS NULL THEN 'null' WHEN isnan(valor) THEN 'nan' ELSE CAST(valor AS VARCHAR) END AS line,
           CAST(timezone('America/Mexico_City', timezone('UTC', "timestamp")) AS DATE) AS fecha
    FROM valid_long
)"""

_SILVER_CHAIN = ",".join([_BRONZE, _IN_RUNS, _BOUNDS, _GRID, _INTERP])
_GOLD_CHAIN = ",".join([_SILVER_CHAIN, _COVERAGE, _LONG])

PARSE_READING_TIMES = f"""
SELECT source_file, "timestamp" AS timestamp_text, {reading_time('"timestamp"')} AS "timestamp"
FROM well_readings
"""

PARSE_RUN_DATES = f"""
SELECT * FROM (
    SELECT 'pump_runs' AS table_name, 'fecha_entrada_operacion' AS column_name, fecha_entrada_operacion AS text,
           {run_date('fecha_entrada_operacion')} AS parsed FROM pump_runs
    UNION ALL
    SELECT 'pump_runs', 'fecha_salida_operacion', fecha_salida_operacion, {run_date('fecha_salida_operacion')} FROM pump_runs
    UNION ALL
    SELECT 'pump_stoppages', 'fecha_paro', fecha_paro, {run_date('fecha_paro')} FROM pump_stoppages
    UNION ALL
    SELECT 'pump_stoppages', 'fecha_reinicio', fecha_reinicio, {run_date('fecha_reinicio')} FROM pump_stoppages
) WHERE text IS NOT NULL
"""

PARSE_FAILURE_REPORT = f"""
SELECT 'well_readings' AS table_name, 'timestamp' AS column_name, count("timestamp") AS non_null,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND ({reading_time('"timestamp"')}) IS NULL) AS failures
FROM well_readings
UNION ALL
SELECT 'pump_runs', 'fecha_entrada_operacion', count(fecha_entrada_operacion),
       count(*) FILTER (WHERE fecha_entrada_operacion IS NOT NULL AND ({run_date('fecha_entrada_operacion')}) IS NULL)
FROM pump_runs
UNION ALL
SELECT 'pump_runs', 'fecha_salida_operacion', count(fecha_salida_operacion),
       count(*) FILTER (WHERE fecha_salida_operacion IS NOT NULL AND ({run_date('fecha_salida_operacion')}) IS NULL)
FROM pump_runs
UNION ALL
SELECT 'pump_stoppages', 'fecha_paro', count(fecha_paro),
       count(*) FILTER (WHERE fecha_paro IS NOT NULL AND ({run_date('fecha_paro')}) IS NULL)
FROM pump_stoppages
UNION ALL
SELECT 'pump_stoppages', 'fecha_reinicio', count(fecha_reinicio),
       count(*) FILTER (WHERE fecha_reinicio IS NOT NULL AND ({run_date('fecha_reinicio')}) IS NULL)
FROM pump_stoppages
"""

WELL_FROM_FILENAME = f"""
SELECT DISTINCT source_file AS file_name, 'sensor_data' AS table_name, {_WELL.format(f='source_file', p='')} AS pozo FROM well_readings
UNION ALL
SELECT DISTINCT source_file, 'equipos', {_WELL.format(f='source_file', p='BEC_')} FROM pump_runs
UNION ALL
SELECT DISTINCT source_file, 'eventos', {_WELL.format(f='source_file', p='Eventos_')} FROM pump_stoppages
"""

INGEST_FILE_REPORT = f"""
SELECT source_file AS file_name, 'sensor_data' AS table_name, {_WELL.format(f='source_file', p='')} AS pozo,
       count(*) AS rows, count(*) FILTER (WHERE t IS NULL) AS null_times, min(t) AS first_time, max(t) AS last_time
FROM (SELECT source_file, {reading_time('"timestamp"')} AS t FROM well_readings) GROUP BY source_file
UNION ALL
SELECT source_file, 'equipos', {_WELL.format(f='source_file', p='BEC_')},
       count(*), count(*) FILTER (WHERE t IS NULL), min(t), max(t)
FROM (SELECT source_file, {run_date('fecha_entrada_operacion')} AS t FROM pump_runs) GROUP BY source_file
UNION ALL
SELECT source_file, 'eventos', {_WELL.format(f='source_file', p='Eventos_')},
       count(*), count(*) FILTER (WHERE t IS NULL), min(t), max(t)
FROM (SELECT source_file, {run_date('fecha_paro')} AS t FROM pump_stoppages) GROUP BY source_file
"""

NEW_FILES_TO_INGEST = """
SELECT file_name, timezone('UTC', min(landed_at)) AS first_landed_at FROM (
    SELECT source_file AS file_name, landed_at FROM well_readings
    UNION ALL SELECT source_file, landed_at FROM pump_runs
    UNION ALL SELECT source_file, landed_at FROM pump_stoppages
) f
WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)
GROUP BY file_name
"""

FILE_HEADER_GROUPS = f"""
SELECT header, count(*) AS n_files, list_sort(list(source_file)) AS files FROM (
    SELECT source_file,
           concat_ws(',', 'timestamp', {_cols("CASE WHEN count({s}) > 0 THEN '{s}' END")}) AS header
    FROM well_readings GROUP BY source_file
) GROUP BY header
"""

DUPLICATE_READING_TIMES = f"""
WITH {_BRONZE}
SELECT pozo, ts AS "timestamp", count(*) AS n_rows,
       count(DISTINCT ({_cols('{s}')})) AS n_distinct
FROM bronze_readings WHERE ts IS NOT NULL
GROUP BY pozo, ts HAVING count(*) > 1
"""

READINGS_IN_RUNS = f"""
WITH {_BRONZE}, {_IN_RUNS}
SELECT ts AS "timestamp", {_cols('{s}')}, pozo, numero_equipo FROM in_runs
"""

READINGS_OUTSIDE_RUNS = f"""
WITH {_BRONZE}
SELECT r.pozo,
       count(r.ts) AS readings,
       count(*) FILTER (WHERE r.ts IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM bronze_runs u WHERE u.pozo = r.pozo AND u.fecha_entrada_operacion IS NOT NULL
             AND r.ts >= u.fecha_entrada_operacion
             AND (u.fecha_salida_operacion IS NULL OR r.ts <= u.fecha_salida_operacion))) AS outside,
       count(*) FILTER (WHERE r.ts IS NULL) AS null_time,
       r.pozo IN (SELECT pozo FROM bronze_runs) AS has_runs
FROM bronze_readings r GROUP BY r.pozo
"""

SERIES_BOUNDS = f"""
WITH {_BRONZE}, {_IN_RUNS}, {_BOUNDS}
SELECT pozo, numero_equipo, n_readings, first_time, last_time, grid_slots, n_readings >= 2 AS kept FROM bounds
"""

OFF_GRID_READINGS = f"""
WITH {_BRONZE}, {_IN_RUNS}, {_BOUNDS}
SELECT r.pozo, r.numero_equipo, count(*) AS n_readings,
       count(*) FILTER (WHERE (epoch_us(r.ts) - epoch_us(b.first_time)) % 600000000 = 0) AS on_grid,
       count(*) - count(*) FILTER (WHERE (epoch_us(r.ts) - epoch_us(b.first_time)) % 600000000 = 0) AS off_grid
FROM in_runs r JOIN bounds b ON r.pozo = b.pozo AND r.numero_equipo IS NOT DISTINCT FROM b.numero_equipo
WHERE b.n_readings >= 2
GROUP BY r.pozo, r.numero_equipo
"""

READINGS_GRID = f"""
WITH {_BRONZE}, {_IN_RUNS}, {_BOUNDS}, {_GRID}
SELECT ts AS "timestamp", {_cols('{s}')}, pozo, numero_equipo FROM grid
"""

INTERPOLATED_READINGS = f"""
WITH {_SILVER_CHAIN}
SELECT * FROM lecturas
"""

SENSOR_CATALOG = f"""
WITH {_SILVER_CHAIN}
SELECT s.pozo, s.numero_equipo, n.sensor
FROM (SELECT DISTINCT pozo, numero_equipo FROM lecturas) s,
     (SELECT unnest([{_cols("'{s}'")}]) AS sensor) n
"""

SENSOR_COVERAGE = f"""
WITH {_SILVER_CHAIN}, {_COVERAGE}
SELECT * FROM coverage
"""

SENSOR_COVERAGE_VALID = f"""
WITH {_SILVER_CHAIN}, {_COVERAGE}
SELECT * FROM coverage_valid
"""

CATALOG_WITHOUT_DATA = f"""
WITH {_SILVER_CHAIN}, {_COVERAGE}
SELECT pozo, numero_equipo, sensor FROM coverage WHERE registros_validos = 0
"""

READINGS_LONG = f"""
WITH {_SILVER_CHAIN}, {_COVERAGE}, {_LONG}
SELECT pozo, numero_equipo, "timestamp", sensor, valor FROM long
"""

VALID_SENSOR_READINGS = f"""
WITH {_GOLD_CHAIN}
SELECT pozo, numero_equipo, "timestamp", sensor, valor FROM valid_long
"""

READING_LINES = f"""
WITH {_GOLD_CHAIN}
SELECT pozo, numero_equipo, "timestamp", sensor, line FROM lines
"""

DAILY_CHUNKS = f"""
WITH {_GOLD_CHAIN}
SELECT pozo || '-' || CAST(numero_equipo AS VARCHAR) || '-' || strftime(fecha, '%Y%m%d') AS id,
       string_agg(line, chr(10) ORDER BY "timestamp", sensor, valor NULLS LAST) AS content,
       pozo, numero_equipo, fecha
FROM lines GROUP BY pozo, numero_equipo, fecha
"""

NOT_NULL_CHECKS = f"""
WITH {_GOLD_CHAIN},
chunks AS (
    SELECT pozo || '-' || CAST(numero_equipo AS VARCHAR) || '-' || strftime(fecha, '%Y%m%d') AS id,
           pozo, numero_equipo, fecha FROM lines GROUP BY pozo, numero_equipo, fecha
),
counts AS (
    SELECT 'lecturas_silver' AS table_name, 'timestamp' AS column_name, count(*) FILTER (WHERE "timestamp" IS NULL) AS null_rows FROM lecturas
    UNION ALL SELECT 'lecturas_silver', 'pozo', count(*) FILTER (WHERE pozo IS NULL) FROM lecturas
    UNION ALL SELECT 'lecturas_silver', 'numero_equipo', count(*) FILTER (WHERE numero_equipo IS NULL) FROM lecturas
    UNION ALL SELECT 'sensor_cobertura_real', 'pozo', count(*) FILTER (WHERE pozo IS NULL) FROM coverage_valid
    UNION ALL SELECT 'sensor_cobertura_real', 'numero_equipo', count(*) FILTER (WHERE numero_equipo IS NULL) FROM coverage_valid
    UNION ALL SELECT 'sensor_cobertura_real', 'sensor', count(*) FILTER (WHERE sensor IS NULL) FROM coverage_valid
    UNION ALL SELECT 'document_chunks', 'id', count(*) FILTER (WHERE id IS NULL) FROM chunks
    UNION ALL SELECT 'document_chunks', 'pozo', count(*) FILTER (WHERE pozo IS NULL) FROM chunks
    UNION ALL SELECT 'document_chunks', 'numero_equipo', count(*) FILTER (WHERE numero_equipo IS NULL) FROM chunks
    UNION ALL SELECT 'document_chunks', 'fecha', count(*) FILTER (WHERE fecha IS NULL) FROM chunks
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM counts
"""

CHUNK_ID_UNIQUENESS = f"""
WITH {_GOLD_CHAIN},
chunks AS (
    SELECT pozo || '-' || CAST(numero_equipo AS VARCHAR) || '-' || strftime(fecha, '%Y%m%d') AS id
    FROM lines GROUP BY pozo, numero_equipo, fecha
)
SELECT id, count(*) AS n_rows FROM chunks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

RUN_COUNT_PER_WELL = f"""
WITH {_BRONZE}
SELECT pozo, count(DISTINCT numero_equipo) + max(CASE WHEN numero_equipo IS NULL THEN 1 ELSE 0 END) AS cantidad_equipos
FROM bronze_runs GROUP BY pozo
"""

OVERLAPPING_RUNS = f"""
WITH {_BRONZE},
base AS (
    SELECT DISTINCT pozo, numero_equipo, fecha_entrada_operacion AS s, fecha_salida_operacion AS e
    FROM bronze_runs WHERE fecha_entrada_operacion IS NOT NULL AND numero_equipo IS NOT NULL
)
SELECT a.pozo, a.numero_equipo AS run_a, b.numero_equipo AS run_b,
       greatest(a.s, b.s) AS overlap_start,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end
FROM base a JOIN base b ON a.pozo = b.pozo AND a.numero_equipo < b.numero_equipo
WHERE (a.e IS NULL OR b.s <= a.e) AND (b.e IS NULL OR a.s <= b.e)
"""

STOPPAGES_STANDARDIZED = f"""
WITH {_BRONZE}
SELECT pozo, categoria_principal AS tipo_evento, categoria_secundaria AS descripcion, fecha_inicio, fecha_fin, comentario
FROM bronze_stoppages
"""

STOPPAGES_IN_RUNS = f"""
WITH {_BRONZE}
SELECT s.pozo, u.numero_equipo, s.categoria_principal AS tipo_evento, s.categoria_secundaria AS descripcion,
       s.fecha_inicio, s.fecha_fin, s.comentario
FROM bronze_stoppages s JOIN bronze_runs u
  ON s.pozo = u.pozo AND u.fecha_entrada_operacion IS NOT NULL AND s.fecha_inicio IS NOT NULL
 AND s.fecha_inicio >= u.fecha_entrada_operacion
 AND (u.fecha_salida_operacion IS NULL OR (s.fecha_fin IS NOT NULL AND s.fecha_fin <= u.fecha_salida_operacion))
"""

STOPPAGES_OUTSIDE_RUNS = f"""
WITH {_BRONZE}
SELECT s.pozo, s.categoria_principal AS tipo_evento, s.fecha_inicio, s.fecha_fin,
       CASE WHEN s.fecha_inicio IS NULL THEN 'null_start'
            WHEN s.pozo NOT IN (SELECT pozo FROM bronze_runs) THEN 'no_runs'
            WHEN s.fecha_fin IS NULL THEN 'open_stop'
            ELSE 'not_contained' END AS reason
FROM bronze_stoppages s
WHERE NOT EXISTS (
    SELECT 1 FROM bronze_runs u WHERE s.pozo = u.pozo AND u.fecha_entrada_operacion IS NOT NULL
      AND s.fecha_inicio >= u.fecha_entrada_operacion
      AND (u.fecha_salida_operacion IS NULL OR (s.fecha_fin IS NOT NULL AND s.fecha_fin <= u.fecha_salida_operacion)))
"""

EQUIPMENT_STATUS = f"""
WITH {_BRONZE}
SELECT pozo, numero_equipo, modelo_bomba, marca_bomba, modelo_motor, fecha_entrada_operacion, fecha_salida_operacion,
       CASE WHEN fecha_salida_operacion IS NULL OR fecha_salida_operacion > timezone('UTC', now()) THEN 'activo' ELSE 'inactivo' END AS estado_equipo
FROM bronze_runs
"""

_LATEST = f"""
{_BRONZE},
status AS (
    SELECT *, CASE WHEN fecha_salida_operacion IS NULL OR fecha_salida_operacion > timezone('UTC', now()) THEN 'activo' ELSE 'inactivo' END AS estado_equipo
    FROM bronze_runs
),
latest AS (
    SELECT pozo, numero_equipo, fecha_entrada_operacion AS fecha_entrada, fecha_salida_operacion AS ultima_salida,
           estado_equipo AS estado_actual
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pozo ORDER BY fecha_entrada_operacion DESC NULLS FIRST,
                                     numero_equipo DESC NULLS LAST) AS rn
        FROM status
    ) WHERE rn = 1
)"""

LATEST_RUN_PER_WELL = f"""
WITH {_LATEST}
SELECT * FROM latest
"""

WELL_SUMMARY = f"""
WITH {_LATEST},
counts AS (
    SELECT pozo, count(DISTINCT numero_equipo) + max(CASE WHEN numero_equipo IS NULL THEN 1 ELSE 0 END) AS cantidad_equipos
    FROM bronze_runs GROUP BY pozo
)
SELECT l.pozo, l.fecha_entrada, l.ultima_salida, l.estado_actual, c.cantidad_equipos
FROM latest l LEFT JOIN counts c ON l.pozo = c.pozo
"""

LEDGER_REPLAY = """
WITH rows_ AS (
    SELECT source_file AS file_name, landed_at FROM well_readings
    UNION ALL SELECT source_file, landed_at FROM pump_runs
    UNION ALL SELECT source_file, landed_at FROM pump_stoppages
),
files AS (
    SELECT file_name, min(landed_at) AS first_landed_at FROM rows_
    WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)
    GROUP BY file_name
),
sched AS (
    SELECT file_name, first_landed_at,
           timezone('America/Mexico_City',
                    CAST(CAST(timezone('America/Mexico_City', first_landed_at) AS DATE) AS TIMESTAMP) + INTERVAL 6 HOUR)
               AS same_day
    FROM files
),
runs_ AS (
    SELECT file_name,
           CASE WHEN same_day >= first_landed_at THEN same_day
                ELSE timezone('America/Mexico_City',
                              CAST(CAST(timezone('America/Mexico_City', first_landed_at) AS DATE) + 1 AS TIMESTAMP)
                              + INTERVAL 6 HOUR) END AS run_time
    FROM sched
)
SELECT r.file_name, timezone('UTC', r.run_time) AS run_time, count(*) AS rows_ingested
FROM runs_ r JOIN rows_ x ON x.file_name = r.file_name AND x.landed_at <= r.run_time
GROUP BY r.file_name, r.run_time
"""

# Query name -> statement, for the queries whose result this file states.

STOPPAGE_LOG_AUDIT = f"""
WITH {_BRONZE},
power AS (
    SELECT pozo, ts, list_filter([corriente_entrada, corriente_motor, frecuencia], lambda x: x IS NOT NULL AND NOT isnan(x)) AS vals
    FROM bronze_readings WHERE ts IS NOT NULL
),
instants AS (
    SELECT pozo, ts, bool_or(len(list_filter(vals, lambda x: x <> 0)) = 0) AS idle
    FROM power WHERE len(vals) > 0 GROUP BY pozo, ts
),
around AS (
    SELECT pozo, ts, idle,
           max(CASE WHEN NOT idle THEN ts END) OVER (PARTITION BY pozo ORDER BY ts) AS ran_until,
           min(CASE WHEN NOT idle THEN ts END) OVER (PARTITION BY pozo ORDER BY ts DESC) AS running_again
    FROM instants
),
stops AS (
    SELECT pozo, ran_until, running_again, min(ts) AS idle_from, max(ts) AS idle_to
    FROM around WHERE idle GROUP BY pozo, ran_until, running_again
),
entries AS (SELECT DISTINCT pozo, fecha_inicio FROM bronze_stoppages WHERE fecha_inicio IS NOT NULL),
confirmed AS (
    SELECT e.pozo, e.fecha_inicio, s.idle_from, s.idle_to, s.running_again
    FROM entries e JOIN stops s ON e.pozo = s.pozo
     AND (s.ran_until IS NULL OR e.fecha_inicio > s.ran_until)
     AND (s.running_again IS NULL OR e.fecha_inicio < s.running_again)
),
spans AS (SELECT pozo, min(ts) AS lo, max(ts) AS hi FROM instants GROUP BY pozo)
SELECT *, 'confirmed' AS finding FROM confirmed
UNION ALL
SELECT pozo, NULL, idle_from, idle_to, running_again, 'not logged' FROM stops s
WHERE NOT EXISTS (SELECT 1 FROM confirmed c WHERE c.pozo = s.pozo AND c.idle_from = s.idle_from)
UNION ALL
SELECT e.pozo, e.fecha_inicio, NULL, NULL, NULL,
       CASE WHEN e.fecha_inicio BETWEEN p.lo AND p.hi THEN 'not seen' ELSE 'no readings' END
FROM entries e LEFT JOIN spans p ON e.pozo = p.pozo
WHERE NOT EXISTS (SELECT 1 FROM confirmed c WHERE c.pozo = e.pozo AND c.fecha_inicio = e.fecha_inicio)
"""


STATEMENTS: dict[str, str] = {
    "parse_reading_times": PARSE_READING_TIMES,
    "parse_run_dates": PARSE_RUN_DATES,
    "parse_failure_report": PARSE_FAILURE_REPORT,
    "well_from_filename": WELL_FROM_FILENAME,
    "ingest_file_report": INGEST_FILE_REPORT,
    "new_files_to_ingest": NEW_FILES_TO_INGEST,
    "file_header_groups": FILE_HEADER_GROUPS,
    "duplicate_reading_times": DUPLICATE_READING_TIMES,
    "readings_in_runs": READINGS_IN_RUNS,
    "readings_outside_runs": READINGS_OUTSIDE_RUNS,
    "series_bounds": SERIES_BOUNDS,
    "off_grid_readings": OFF_GRID_READINGS,
    "readings_grid": READINGS_GRID,
    "interpolated_readings": INTERPOLATED_READINGS,
    "sensor_catalog": SENSOR_CATALOG,
    "sensor_coverage": SENSOR_COVERAGE,
    "sensor_coverage_valid": SENSOR_COVERAGE_VALID,
    "catalog_without_data": CATALOG_WITHOUT_DATA,
    "readings_long": READINGS_LONG,
    "valid_sensor_readings": VALID_SENSOR_READINGS,
    "reading_lines": READING_LINES,
    "daily_chunks": DAILY_CHUNKS,
    "not_null_checks": NOT_NULL_CHECKS,
    "chunk_id_uniqueness": CHUNK_ID_UNIQUENESS,
    "run_count_per_well": RUN_COUNT_PER_WELL,
    "overlapping_runs": OVERLAPPING_RUNS,
    "stoppages_standardized": STOPPAGES_STANDARDIZED,
    "stoppages_in_runs": STOPPAGES_IN_RUNS,
    "stoppages_outside_runs": STOPPAGES_OUTSIDE_RUNS,
    "equipment_status": EQUIPMENT_STATUS,
    "latest_run_per_well": LATEST_RUN_PER_WELL,
    "well_summary": WELL_SUMMARY,
    "ledger_replay": LEDGER_REPLAY,
    "stoppage_log_audit": STOPPAGE_LOG_AUDIT,
}
