"""DuckDB SQL stating what the registry reports return (tests of the Spark jobs)."""

from snapshot_ledger.plans.snapshot_sql import COLS, PREFIX

_ORDER = ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in COLS.split(","))

KEYED = PREFIX + f"""
, keyed AS (SELECT *, replace(upper(trim(registration)), '-', '') AS reg_key FROM mapped),
reps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT k.*, row_number() OVER (PARTITION BY snapshot_date, reg_key ORDER BY landed_at DESC, {_ORDER}) AS rn
    FROM keyed k WHERE reg_key <> '' AND snapshot_date IS NOT NULL) WHERE rn = 1),
lreps AS (SELECT r.* FROM reps r JOIN latest l USING (snapshot_date))
"""


def _okey(c: str) -> str:
    return f"upper(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g')))"


CURRENT_REGISTRY_MERGE_SQL = KEYED + f"""
SELECT reg_key, {COLS}, first_seen, last_seen FROM (
  SELECT r.*, min(snapshot_date) OVER (PARTITION BY reg_key) AS first_seen,
         max(snapshot_date) OVER (PARTITION BY reg_key) AS last_seen
  FROM reps r) WHERE snapshot_date = last_seen
"""

VERSION_INTERVALS_SQL = KEYED + f"""
, s AS (
  SELECT r.*, lag(struct_pack({COLS})) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS prev
  FROM reps r)
SELECT reg_key, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS valid_to, {COLS}
FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({COLS})
"""

OWNERSHIP_CHANGES_SQL = KEYED + f"""
, o AS (
  SELECT reg_key, snapshot_date, {_okey('owner_lessor')} AS owner_key FROM reps),
l AS (
  SELECT *, lag(owner_key) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS from_owner,
            lag(snapshot_date) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS had
  FROM o)
SELECT reg_key, snapshot_date AS changed_on, from_owner, owner_key AS to_owner
FROM l WHERE had IS NOT NULL AND from_owner IS DISTINCT FROM owner_key
"""

REGISTRY_AS_OF_SQL = KEYED + f"""
SELECT reg_key, snapshot_date AS seen_on, {COLS} FROM (
  SELECT r.*, max(snapshot_date) OVER (PARTITION BY reg_key) AS m
  FROM reps r WHERE snapshot_date <= DATE '2024-06-30') WHERE snapshot_date = m
"""

SNAPSHOT_DIFF_SQL = KEYED + f"""
, files AS (
  SELECT section, snapshot_date, lag(snapshot_date) OVER (PARTITION BY section ORDER BY snapshot_date) AS prev_date
  FROM cur WHERE snapshot_date IS NOT NULL),
pairs AS (SELECT * FROM files WHERE prev_date IS NOT NULL),
sets AS (
  SELECT section, snapshot_date, reg_key, list_sort(list_distinct(list(struct_pack({COLS})))) AS s
  FROM keyed WHERE reg_key <> '' GROUP BY ALL),
now AS (SELECT p.section, p.snapshot_date, p.prev_date, s.reg_key, s.s FROM pairs p JOIN sets s USING (section, snapshot_date)),
bef AS (SELECT p.section, p.snapshot_date, p.prev_date, s.reg_key, s.s AS ps
        FROM pairs p JOIN sets s ON s.section = p.section AND s.snapshot_date = p.prev_date),
j AS (SELECT * FROM now FULL OUTER JOIN bef USING (section, snapshot_date, prev_date, reg_key))
SELECT section, snapshot_date, prev_date, reg_key,
  CASE WHEN ps IS NULL THEN 'added' WHEN s IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM j WHERE ps IS NULL OR s IS NULL OR s IS DISTINCT FROM ps
"""

REGISTRATION_TIMELINE_SQL = KEYED + f"""
SELECT reg_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  count(DISTINCT snapshot_date) AS snapshots, count(DISTINCT struct_pack({COLS})) AS versions,
  count(DISTINCT {_okey('owner_lessor')}) AS owners
FROM keyed WHERE reg_key <> '' AND snapshot_date IS NOT NULL GROUP BY reg_key
"""

FLEET_BY_MANUFACTURER_SQL = KEYED + """
SELECT snapshot_date, upper(trim(nfc_normalize(manufacturer))) AS manufacturer,
  count(DISTINCT CASE WHEN reg_key <> '' THEN reg_key END) AS aircraft
FROM keyed WHERE snapshot_date IS NOT NULL GROUP BY ALL
"""

OWNER_PORTFOLIO_SQL = KEYED + f"""
, c AS (SELECT {_okey('owner_lessor')} AS owner_key, count(*) AS aircraft FROM lreps GROUP BY 1)
SELECT owner_key, aircraft, aircraft / (SELECT count(*) FROM lreps) AS share,
  CAST(rank() OVER (ORDER BY aircraft DESC) AS INTEGER) AS rank
FROM c
"""

ENCUMBERED_AIRCRAFT_SQL = KEYED + """
SELECT reg_key, manufacturer, owner_lessor, creditor, seizing_entity, trim(seizing_entity) <> '' AS seized
FROM lreps WHERE trim(creditor) <> '' OR trim(seizing_entity) <> ''
"""

AIRFIELD_FLEET_SQL = KEYED + f"""
SELECT upper(trim(home_airfield)) AS home_airfield, count(*) AS aircraft,
  count(DISTINCT {_okey('owner_lessor')}) AS owners
FROM lreps GROUP BY 1
"""

CREDITOR_EXPOSURE_SQL = KEYED + f"""
, k AS (SELECT {_okey('creditor')} AS creditor, {_okey('owner_lessor')} AS owner_key,
          trim(seizing_entity) <> '' AS seized FROM lreps)
SELECT creditor, count(*) AS aircraft, count(DISTINCT CASE WHEN owner_key <> '' THEN owner_key END) AS owners,
  count(*) FILTER (WHERE seized) AS seized
FROM k WHERE creditor <> '' GROUP BY creditor
"""

OWNER_FLEET_TREND_SQL = KEYED + f"""
SELECT {_okey('owner_lessor')} AS owner_key, snapshot_date, count(*) AS aircraft
FROM reps WHERE {_okey('owner_lessor')} <> '' GROUP BY ALL
"""

REREGISTERED_AIRFRAMES_SQL = PREFIX + """
, k AS (SELECT DISTINCT upper(trim(nfc_normalize(constructeur))) AS manufacturer, trim(numero_serie) AS serial,
          replace(upper(trim(coalesce(immatriculation, ''))), '-', '') AS rk FROM crows)
SELECT manufacturer, serial, list_sort(list(rk)) AS registrations, count(*) AS n
FROM k WHERE manufacturer <> '' AND serial <> '' AND rk <> '' GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_ROWS_IN_SNAPSHOT_SQL = PREFIX + """
SELECT file_id, immatriculation, count(*) AS copies FROM crows
GROUP BY file_id, immatriculation, constructeur, modele, numero_serie, aerodrome_attache, proprietaire,
  adresse_proprietaire, locataire, adresse_locataire, creancier_hypotheque, adresse_creancier,
  personne_saisissante, adresse_personne_saisissante
HAVING count(*) >= 2
"""

OWNER_NAME_VARIANTS_SQL = PREFIX + f"""
, r AS (SELECT DISTINCT proprietaire AS raw FROM crows WHERE proprietaire IS NOT NULL AND trim(proprietaire) <> '')
SELECT {_okey('raw')} AS owner_key, list_sort(list(raw)) AS variants, count(*) AS n_variants
FROM r GROUP BY 1 HAVING count(*) >= 2
"""

SECTION_SNAPSHOT_COUNTS_SQL = KEYED + """
, pf AS (SELECT file_id, count(*) AS rows, count(DISTINCT CASE WHEN reg_key <> '' THEN reg_key END) AS registrations
         FROM keyed GROUP BY file_id),
f AS (SELECT c.section, c.snapshot_date, coalesce(pf.rows, 0) AS rows, coalesce(pf.registrations, 0) AS registrations
      FROM cur c LEFT JOIN pf USING (file_id)),
l AS (SELECT *, lag(registrations) OVER (PARTITION BY section ORDER BY snapshot_date) AS prev_registrations FROM f)
SELECT section, snapshot_date, rows, registrations, prev_registrations,
  CASE WHEN prev_registrations <> 0 THEN 100.0 * (registrations - prev_registrations) / prev_registrations END AS change_pct
FROM l
"""

NEW_REGISTRATIONS_BY_MONTH_SQL = KEYED + """
, f AS (SELECT reg_key, min(snapshot_date) AS first_seen FROM keyed
        WHERE reg_key <> '' AND snapshot_date IS NOT NULL GROUP BY reg_key)
SELECT date_trunc('month', first_seen)::DATE AS month, count(*) AS new_aircraft
FROM f WHERE first_seen <> (SELECT min(snapshot_date) FROM cur) GROUP BY 1
"""

DEPARTURES_BY_MONTH_SQL = KEYED + """
, pd AS (SELECT reg_key, snapshot_date, min(section) AS section FROM keyed
         WHERE reg_key <> '' AND snapshot_date IS NOT NULL GROUP BY ALL),
ls AS (SELECT * FROM (SELECT pd.*, max(snapshot_date) OVER (PARTITION BY reg_key) AS m FROM pd) WHERE snapshot_date = m),
ends AS (SELECT section, max(snapshot_date) AS e FROM cur GROUP BY section)
SELECT date_trunc('month', ls.snapshot_date)::DATE AS month, count(*) AS departed
FROM ls JOIN ends USING (section) WHERE ls.snapshot_date < ends.e GROUP BY 1
"""

BACKFILLED_FILES_SQL = PREFIX + """
SELECT f.file_id, f.path, f.snapshot_date, f.landed_at,
  CAST(CAST(timezone('UTC', f.landed_at) AS DATE) - f.snapshot_date AS INTEGER) AS lag_days
FROM cur f WHERE f.snapshot_date IS NOT NULL AND EXISTS (
  SELECT 1 FROM cur g WHERE g.snapshot_date > f.snapshot_date AND g.landed_at < f.landed_at)
"""

LANDING_LAG_BY_DAY_SQL = PREFIX + """
SELECT snapshot_date, count(*) AS files,
  count(*) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) > snapshot_date) AS late_files,
  max(epoch_us(timezone('UTC', landed_at)) - epoch_us(CAST(snapshot_date AS TIMESTAMP))) / 3.6e9 AS max_lag_hours
FROM cur WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date
"""

MISSING_SNAPSHOTS_SQL = PREFIX + """
SELECT DISTINCT p.section, CAST(timezone('UTC', p.fetched_at) AS DATE) AS run_date
FROM registry_pages p
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.section = p.section
                  AND c.snapshot_date = CAST(timezone('UTC', p.fetched_at) AS DATE))
"""

LESSEE_PORTFOLIO_SQL = KEYED + f"""
, l AS (SELECT {_okey('beneficiary')} AS lessee_key FROM lreps),
c AS (SELECT lessee_key, count(*) AS aircraft FROM l WHERE lessee_key <> '' GROUP BY 1)
SELECT lessee_key, aircraft, aircraft / (SELECT count(*) FROM l WHERE lessee_key <> '') AS share,
  CAST(rank() OVER (ORDER BY aircraft DESC) AS INTEGER) AS rank
FROM c
"""

AIRFIELD_MOVES_SQL = KEYED + """
, a AS (SELECT reg_key, snapshot_date, upper(trim(home_airfield)) AS to_airfield,
          lag(upper(trim(home_airfield))) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS from_airfield,
          lag(snapshot_date) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS had
        FROM reps)
SELECT reg_key, snapshot_date AS moved_on, from_airfield, to_airfield FROM a
WHERE had IS NOT NULL AND from_airfield <> to_airfield
"""

SEIZURE_EVENTS_SQL = KEYED + """
, s AS (SELECT reg_key, snapshot_date, trim(seizing_entity) <> '' AS seized, seizing_entity AS now_entity,
          lag(trim(seizing_entity) <> '') OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS was,
          lag(seizing_entity) OVER (PARTITION BY reg_key ORDER BY snapshot_date) AS before_entity
        FROM reps)
SELECT reg_key, snapshot_date AS changed_on,
  CASE WHEN seized THEN 'seized' ELSE 'lifted' END AS event,
  CASE WHEN seized THEN now_entity ELSE before_entity END AS seizing_entity
FROM s WHERE was IS NOT NULL AND seized <> was
"""

COMPLETE_REGISTRY_SQL = KEYED + f"""
, newest AS (
  SELECT file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY section ORDER BY snapshot_date DESC, landed_at DESC, file_id DESC) AS n
    FROM cur WHERE snapshot_date IS NOT NULL AND file_id IN (SELECT file_id FROM registry_rows)) WHERE n = 1)
SELECT reg_key, section, snapshot_date, {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY reg_key ORDER BY snapshot_date DESC, landed_at DESC, file_id DESC, {_ORDER}) AS n
  FROM keyed WHERE reg_key <> '' AND file_id IN (SELECT file_id FROM newest)) WHERE n = 1
"""

_ROLES = {"owner_lessor": "owner_address", "beneficiary": "beneficiary_address", "creditor": "creditor_address", "seizing_entity": "seizing_entity_address"}
_NAMED = " UNION ALL ".join(
    f"SELECT reg_key, snapshot_date, '{c}' AS role, {_okey(c)} AS party_key, {a} AS address FROM reps" for c, a in _ROLES.items())

# Party ids are left out: which number a party gets is open.
PARTY_REGISTER_SQL = KEYED + f"""
, named AS ({_NAMED})
SELECT party_key, role, reg_key, arg_max(address, snapshot_date) AS address, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
  max(snapshot_date) = (SELECT max(snapshot_date) FROM reps r WHERE r.reg_key = named.reg_key) AS current
FROM named WHERE party_key <> '' GROUP BY party_key, role, reg_key
"""
