"""DuckDB SQL stating what the landing jobs return (tests of the Spark jobs)."""

from snapshot_ledger.plans.snapshot_sql import PREFIX

_SRC = ("immatriculation, constructeur, modele, numero_serie, aerodrome_attache, proprietaire, adresse_proprietaire, "
        "locataire, adresse_locataire, creancier_hypotheque, adresse_creancier, personne_saisissante, "
        "adresse_personne_saisissante")

LAND_SNAPSHOT_SQL = PREFIX + ", ".join(
    f"nullif({c.strip()}, '') AS {c.strip()}" for c in _SRC.split(",")
).join(["SELECT ", ", year, month, day FROM crows"])

REGISTER_PARTITIONS_SQL = PREFIX + """
SELECT year, month, day, min(regexp_replace(path, '/[^/]*$', '')) AS location, count(*) AS files
FROM cur GROUP BY year, month, day
"""

_NAMES = PREFIX + """
, names AS (
  SELECT c.file_id, c.landed_at, u.pos::INTEGER AS pos, lower(trim(u.name)) AS column_name
  FROM cur c, LATERAL (SELECT unnest(string_split(c.header, c.delimiter)) AS name,
                              generate_subscripts(string_split(c.header, c.delimiter), 1) AS pos) u)
"""

SCHEMA_DRIFT_SQL = _NAMES + """
, pin AS (SELECT lower(trim(source_column)) AS column_name, position FROM column_map)
SELECT n.file_id, n.column_name,
  CASE WHEN p.position IS NULL THEN 'added' ELSE 'moved' END AS change, n.pos AS position
FROM names n LEFT JOIN pin p USING (column_name)
WHERE p.position IS NULL OR p.position <> n.pos
UNION ALL
SELECT c.file_id, p.column_name, 'missing', NULL
FROM cur c, pin p
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.file_id = c.file_id AND n.column_name = p.column_name)
"""

INFER_SCHEMA_SQL = _NAMES + """
, firsts AS (
  SELECT column_name, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY landed_at, file_id) AS rn FROM names) WHERE rn = 1),
vals AS (
  SELECT lower(k) AS column_name, v FROM (UNPIVOT (SELECT """ + _SRC + """ FROM crows)
    ON COLUMNS(*) INTO NAME k VALUE v)),
types AS (
  SELECT column_name,
    CASE WHEN count(*) FILTER (WHERE trim(v) <> '') > 0
          AND count(*) FILTER (WHERE trim(v) <> '' AND NOT (regexp_full_match(trim(v), '[+-]?[0-9]+')
                                                          AND try_cast(trim(v) AS BIGINT) IS NOT NULL)) = 0
         THEN 'bigint' ELSE 'string' END AS data_type
  FROM vals GROUP BY column_name)
SELECT f.column_name, f.pos, coalesce(t.data_type, 'string') AS data_type FROM firsts f LEFT JOIN types t USING (column_name)
"""
