"""DuckDB SQL stating what corrections of a ledger of all landed snapshots return."""

from snapshot_ledger.plans.loads_sql import CUT, LOADABLE, QUARANTINED, TOO_LONG
from snapshot_ledger.plans.snapshot_sql import COLS

_TARGETS = [c.strip() for c in COLS.split(",")]
_PARTIES = {"owner_lessor": "owner_address", "beneficiary": "beneficiary_address", "creditor": "creditor_address", "seizing_entity": "seizing_entity_address"}

_VERSIONS = LOADABLE + f"""
, versions AS (
  SELECT {COLS}, min(batch_id) AS batch_id FROM loadable WHERE serial_number IS NOT NULL GROUP BY ALL
  UNION ALL SELECT {COLS}, batch_id FROM loadable WHERE serial_number IS NULL)
"""

RETRACT_SNAPSHOT_SQL = _VERSIONS + f"""
, later AS (SELECT {COLS}, min(batch_id) AS batch_id FROM loadable WHERE batch_id > 20240930 AND serial_number IS NOT NULL GROUP BY ALL)
SELECT {COLS}, b.at AS stamped_before, a.at AS stamped_after
FROM versions v JOIN ats b USING (batch_id) LEFT JOIN later USING ({COLS}) LEFT JOIN ats a ON a.batch_id = later.batch_id
WHERE v.batch_id = 20240930
"""

_IS = "upper(trim(regexp_replace(nfc_normalize({}), '\\s+', ' ', 'g'))) = 'AERO FORMATION NATIONALE'"
_ROLE = {c: name for name, address in _PARTIES.items() for c in (name, address)}
_BLANKED = ", ".join(f"CASE WHEN {_IS.format(_ROLE[c])} THEN '' ELSE {c} END AS {c}" if c in _ROLE else c for c in _TARGETS)

ERASE_PARTY_SQL = _VERSIONS + f"""
, blanked AS (SELECT batch_id, {_BLANKED} FROM versions),
left_over AS (
  SELECT {COLS}, min(batch_id) AS batch_id FROM blanked WHERE serial_number IS NOT NULL GROUP BY ALL
  UNION ALL SELECT {COLS}, batch_id FROM blanked WHERE serial_number IS NULL)
SELECT ats.at AS timestamp, {COLS} FROM left_over JOIN ats USING (batch_id)
"""

COMPACT_LEDGER_SQL = _VERSIONS + """
SELECT 'history' AS table_name, ats.at AS timestamp, count(*) AS rows FROM loadable JOIN ats USING (batch_id) GROUP BY ALL
UNION ALL SELECT 'versions', ats.at, count(*) FROM versions JOIN ats USING (batch_id) GROUP BY ALL
"""

_LONG = " OR ".join(f"coalesce(length(rtrim({c}, ' ')) > 280, false)" for c in _TARGETS)
_SHOWN = ", ".join(f"CASE WHEN {_LONG} THEN {c} ELSE left({c}, 280) END AS {c}" for c in _TARGETS)

RELEASE_QUARANTINE_SQL = QUARANTINED + f"""
SELECT NOT ({_LONG}) AS released, ats.at AS timestamp, {_SHOWN} FROM quarantined JOIN ats USING (batch_id)
"""

RESTORE_SERIAL_NUMBERS_SQL = LOADABLE + f"""
, texts AS (
  SELECT * REPLACE (coalesce(raw_serial, '') AS serial_number), serial_number AS serial_before FROM mapped WHERE snapshot_date IS NOT NULL),
kept AS (
  SELECT {CUT}, serial_before, CAST(strftime(snapshot_date, '%Y%m%d') AS BIGINT) AS batch_id FROM texts WHERE NOT ({TOO_LONG})),
firsts AS (SELECT {COLS}, serial_before, min(batch_id) AS batch_id FROM kept GROUP BY ALL)
SELECT ats.at AS timestamp, {COLS}, serial_before FROM firsts JOIN ats USING (batch_id)
"""
