"""DuckDB SQL stating what the snapshot jobs return, over the input tables registered as views.

These are independent statements of the results, used to test the Spark jobs.
"""

# Common steps: current file per path, its snapshot date and section, its rows, the mapping.
_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"

MAPPED = """immatriculation AS raw_immatriculation, numero_serie AS raw_serial,
    coalesce(immatriculation, '') AS registration,
    coalesce(constructeur, '') AS manufacturer,
    coalesce(modele, '') AS type_aircraft,
    CASE WHEN regexp_full_match(trim(coalesce(numero_serie, '')), '[+-]?[0-9]+')
         THEN CAST(try_cast(trim(numero_serie) AS INTEGER) AS VARCHAR) END AS serial_number,
    coalesce(aerodrome_attache, '') AS home_airfield,
    coalesce(proprietaire, '') AS owner_lessor,
    coalesce(adresse_proprietaire, '') AS owner_address,
    coalesce(locataire, '') AS beneficiary,
    coalesce(adresse_locataire, '') AS beneficiary_address,
    coalesce(creancier_hypotheque, '') AS creditor,
    coalesce(adresse_creancier, '') AS creditor_address,
    coalesce(personne_saisissante, '') AS seizing_entity,
    coalesce(adresse_personne_saisissante, '') AS seizing_entity_address"""

PREFIX = f"""
WITH ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) AS rn
  FROM registry_files f),
cur0 AS (SELECT *, list_position({_MONTHS}, upper(trim(month))) AS mnum FROM ranked WHERE rn = 1),
cur AS (
  SELECT *,
    CASE WHEN mnum IS NOT NULL AND day >= 1 AND day <= day(last_day(make_date(year, mnum, 1)))
         THEN make_date(year, mnum, day) END AS snapshot_date,
    regexp_extract(path, '_([^_/]*)\\.csv$', 1) AS section
  FROM cur0),
crows AS (
  SELECT r.*, c.snapshot_date, c.landed_at, c.section, c.path
  FROM registry_rows r JOIN cur c ON r.file_id = c.file_id),
mapped AS (
  SELECT file_id, snapshot_date, landed_at, section, year, month, day,
    {MAPPED}
  FROM crows),
parts AS (
  SELECT year, month, day, snapshot_date, count(*) AS rows FROM crows GROUP BY ALL),
latest AS (
  SELECT * FROM parts WHERE snapshot_date IS NOT NULL ORDER BY snapshot_date DESC LIMIT 1),
lexical AS (
  SELECT p.* FROM parts p
  WHERE p.month = (SELECT max(month) FROM parts)
    AND p.day = (SELECT max(day) FROM parts WHERE month = (SELECT max(month) FROM parts)))
"""

COLS = ("registration, manufacturer, type_aircraft, serial_number, home_airfield, owner_lessor, owner_address, "
        "beneficiary, beneficiary_address, creditor, creditor_address, seizing_entity, seizing_entity_address")

CURRENT_FILES_SQL = """
SELECT path, arg_max(file_id, (landed_at, file_id)) AS file_id, max(landed_at) AS landed_at, count(*) - 1 AS replaced
FROM registry_files GROUP BY path
"""

SNAPSHOT_DATE_SQL = f"""
WITH f AS (SELECT file_id, year, day, list_position({_MONTHS}, upper(trim(month))) AS mnum FROM registry_files)
SELECT file_id,
  CASE WHEN mnum IS NOT NULL AND day >= 1 AND day <= day(last_day(make_date(year, mnum, 1)))
       THEN make_date(year, mnum, day) END AS snapshot_date
FROM f
"""

LIST_PARTITIONS_SQL = PREFIX + "SELECT DISTINCT month, day FROM crows"

LATEST_PARTITION_SQL = PREFIX + "SELECT snapshot_date, year, month, day, rows FROM latest"

LATEST_PARTITION_LEXICAL_SQL = PREFIX + "SELECT year, month, day, snapshot_date, rows FROM lexical"

FILTER_PARTITION_SQL = PREFIX + """
SELECT file_id, immatriculation, constructeur, modele, numero_serie, aerodrome_attache, proprietaire,
  adresse_proprietaire, locataire, adresse_locataire, creancier_hypotheque, adresse_creancier,
  personne_saisissante, adresse_personne_saisissante, year, month, day
FROM crows WHERE month = 'Sep' AND day = 30
"""

APPLY_MAPPING_SQL = PREFIX + f"SELECT file_id, snapshot_date, {COLS} FROM mapped"

CAST_SERIAL_NUMBERS_SQL = PREFIX + """
, c AS (
  SELECT numero_serie AS raw,
    CASE WHEN regexp_full_match(trim(coalesce(numero_serie, '')), '[+-]?[0-9]+')
         THEN CAST(try_cast(trim(numero_serie) AS INTEGER) AS VARCHAR) END AS serial_number,
    count(*) AS rows
  FROM crows GROUP BY numero_serie)
SELECT raw, serial_number,
  coalesce(raw IS NOT NULL AND (serial_number IS NULL OR serial_number <> raw), false) AS lossy, rows
FROM c
"""

LATEST_DISTINCT_RECORDS_SQL = PREFIX + f"""
, lm AS (SELECT m.* FROM mapped m JOIN latest l USING (year, month, day))
SELECT DISTINCT {COLS} FROM lm WHERE serial_number IS NOT NULL
UNION ALL
SELECT {COLS} FROM lm WHERE serial_number IS NULL
"""

FIRST_SEEN_SQL = PREFIX + f"""
SELECT {COLS}, min(snapshot_date) AS first_date FROM mapped WHERE serial_number IS NOT NULL GROUP BY ALL
UNION ALL
SELECT {COLS}, snapshot_date AS first_date FROM mapped WHERE serial_number IS NULL
"""

FIRST_SEEN_NULLS_EQUAL_SQL = PREFIX + f"SELECT {COLS}, min(snapshot_date) AS first_date FROM mapped GROUP BY ALL"

NEW_VERSIONS_SQL = PREFIX + f"""
, lm AS (SELECT m.* FROM mapped m JOIN latest l USING (year, month, day)),
ex AS (SELECT m.* FROM mapped m, latest l WHERE m.snapshot_date < l.snapshot_date)
SELECT {COLS} FROM lm
WHERE NOT EXISTS (
  SELECT 1 FROM ex WHERE ex.registration = lm.registration AND ex.manufacturer = lm.manufacturer
   AND ex.type_aircraft = lm.type_aircraft AND ex.serial_number = lm.serial_number
   AND ex.home_airfield = lm.home_airfield AND ex.owner_lessor = lm.owner_lessor
   AND ex.owner_address = lm.owner_address AND ex.beneficiary = lm.beneficiary
   AND ex.beneficiary_address = lm.beneficiary_address AND ex.creditor = lm.creditor
   AND ex.creditor_address = lm.creditor_address AND ex.seizing_entity = lm.seizing_entity
   AND ex.seizing_entity_address = lm.seizing_entity_address)
"""
