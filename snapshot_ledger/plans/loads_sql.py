"""DuckDB SQL stating what the load jobs write (tests of the Spark jobs).

Ids are assigned by the engine; these statements give everything else.
"""

from snapshot_ledger.plans.snapshot_sql import COLS, MAPPED, PREFIX

_TARGETS = [c.strip() for c in COLS.split(",")]


def _overflow(c: str) -> str:
    return f"(length({c}) > 255 AND NOT regexp_full_match(substr({c}, 256), ' +'))"


TOO_LONG = " OR ".join(f"coalesce({_overflow(c)}, false)" for c in _TARGETS)
CUT = ", ".join(f"CASE WHEN length({c}) > 255 THEN substr({c}, 1, 255) ELSE {c} END AS {c}" for c in _TARGETS)

LOADABLE = PREFIX + f"""
, loadable AS (
  SELECT file_id, snapshot_date, landed_at, year, month, day, {CUT},
    CAST(strftime(snapshot_date, '%Y%m%d') AS BIGINT) AS batch_id
  FROM mapped WHERE NOT ({TOO_LONG}) AND snapshot_date IS NOT NULL),
ats AS (
  SELECT CAST(strftime(snapshot_date, '%Y%m%d') AS BIGINT) AS batch_id, timezone('UTC', max(landed_at)) AS at
  FROM cur WHERE snapshot_date IS NOT NULL GROUP BY 1)
"""

QUARANTINED = LOADABLE + f"""
, quarantined AS (
  SELECT {COLS}, CAST(strftime(snapshot_date, '%Y%m%d') AS BIGINT) AS batch_id
  FROM mapped WHERE ({TOO_LONG}) AND snapshot_date IS NOT NULL)
"""

CHECK_LENGTHS_SQL = PREFIX + "\nUNION ALL\n".join(
    f"SELECT file_id, registration, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length "
    f"FROM mapped WHERE {_overflow(c)}"
    for c in _TARGETS
).join(["", ""])

VALIDATE_REGISTRY_ROWS_SQL = PREFIX + f"""
SELECT file_id, raw_immatriculation AS immatriculation, 'too_long' AS reason FROM mapped WHERE {TOO_LONG}
UNION ALL SELECT file_id, raw_immatriculation, 'no_registration' FROM mapped WHERE trim(registration) = ''
UNION ALL SELECT file_id, raw_immatriculation, 'serial_lost' FROM mapped
  WHERE trim(coalesce(raw_serial, '')) <> '' AND serial_number IS NULL
"""

APPEND_HISTORY_SQL = LOADABLE + f"SELECT batch_id, {COLS} FROM loadable"

LATEST_HISTORY_SQL = LOADABLE + f"""
SELECT a.at AS timestamp, {COLS} FROM loadable l JOIN latest p USING (year, month, day)
JOIN ats a ON a.batch_id = CAST(strftime(p.snapshot_date, '%Y%m%d') AS BIGINT)
"""

WRITE_JDBC_SQL = LOADABLE + f"SELECT {COLS} FROM loadable l JOIN latest p USING (year, month, day)"

REBUILD_VERSIONS_SQL = LOADABLE + f"""
, first AS (
  SELECT {COLS}, min(batch_id) AS batch_id FROM loadable WHERE serial_number IS NOT NULL GROUP BY ALL
  UNION ALL SELECT {COLS}, batch_id FROM loadable WHERE serial_number IS NULL)
SELECT a.at AS timestamp, {COLS} FROM first JOIN ats a USING (batch_id)
"""

INSERT_WITH_UNIQUE_SQL = LOADABLE + f"""
, lb AS (SELECT l.* FROM loadable l JOIN latest p USING (year, month, day)),
earlier AS (SELECT l.* FROM loadable l, latest p WHERE l.snapshot_date < p.snapshot_date),
fresh AS (
  SELECT DISTINCT {COLS} FROM lb WHERE serial_number IS NOT NULL
  EXCEPT SELECT {COLS} FROM earlier WHERE serial_number IS NOT NULL
  UNION ALL SELECT {COLS} FROM lb WHERE serial_number IS NULL)
SELECT (SELECT a.at FROM ats a, latest p WHERE a.batch_id = CAST(strftime(p.snapshot_date, '%Y%m%d') AS BIGINT)) AS timestamp,
  {COLS} FROM fresh
"""

LEDGER_AUDIT_SQL = LOADABLE + f"""
, per AS (SELECT batch_id, count(*) AS n FROM loadable GROUP BY batch_id),
first AS (
  SELECT min(batch_id) AS batch_id FROM loadable WHERE serial_number IS NOT NULL GROUP BY {COLS}
  UNION ALL SELECT batch_id FROM loadable WHERE serial_number IS NULL),
nv AS (SELECT batch_id, count(*) AS n FROM first GROUP BY batch_id)
SELECT per.batch_id, per.n AS loadable_rows, per.n AS history_rows, coalesce(nv.n, 0) AS new_versions,
  0 AS duplicate_versions
FROM per LEFT JOIN nv USING (batch_id)
"""

CONTINUE_LEDGER_SQL = f"""
WITH runs(run, upto) AS (VALUES (1, TIMESTAMPTZ '2024-01-01 00:00:00+00'), (2, TIMESTAMPTZ '2024-07-01 00:00:00+00'), (3, 'infinity'::TIMESTAMPTZ)),
seen AS (
  SELECT run, file_id, row_number() OVER (PARTITION BY run, path ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM registry_files JOIN runs ON landed_at < upto),
loaded AS (SELECT file_id, min(run) AS run FROM seen WHERE rn = 1 GROUP BY file_id),
mapped AS (SELECT run, {MAPPED} FROM registry_rows JOIN loaded USING (file_id)),
loadable AS (SELECT run, {CUT} FROM mapped WHERE NOT ({TOO_LONG}))
SELECT run, {COLS}, serial_number IS NULL OR row_number() OVER (PARTITION BY {COLS} ORDER BY run) = 1 AS new_version
FROM loadable
"""

RECORD_LOAD_HISTORY_SQL = LOADABLE + f"""
SELECT {COLS}, arg_min(ats.at, batch_id) AS first_loaded, max(ats.at) AS last_loaded, count(DISTINCT ats.at) AS loads
FROM loadable JOIN ats USING (batch_id) WHERE serial_number IS NOT NULL GROUP BY {COLS}
"""
