"""DuckDB SQL stating what the inspection jobs return."""

from snapshot_ledger.plans.registry_sql import KEYED

_BLANK = r"regexp_replace(coalesce({0}, ''), '^\s+|\s+$', '', 'g')"
_FORMS = {
    "places": ("seats", "INTEGER", "[+-]?[0-9]+"),
    "compteur_secondes": ("engine_seconds", "BIGINT", "[+-]?[0-9]+"),
    "masse_max": ("max_mass_kg", "DOUBLE", r"[+-]?[0-9]+(\.[0-9]+)?"),
    "date_certificat": ("certified_on", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "controle_le": ("inspected_at", "TIMESTAMP", "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"),
}
_TYPED = ", ".join(f"CASE WHEN regexp_full_match({_BLANK.format(s)}, '{form}') THEN TRY_CAST({_BLANK.format(s)} AS {kind}) END AS {t}" for s, (t, kind, form) in _FORMS.items())
_LOST = " + ".join(f"CAST({t} IS NULL AND {_BLANK.format(s)} <> '' AS INTEGER)" for s, (t, _, _) in _FORMS.items())
_TEXTS = {"immatriculation": "registration", "type_controle": "inspection_type", "remarque": "remarks"}
_CUT = ", ".join(f"left(coalesce({s}, ''), 255) AS {t}" for s, t in _TEXTS.items())
_FITS = " AND ".join(f"length(rtrim(coalesce({s}, ''), ' ')) <= 255" for s in _TEXTS)

LOAD_INSPECTIONS_SQL = f"""
SELECT inspection_id, registration, inspection_type, seats, engine_seconds, max_mass_kg, certified_on, inspected_at, remarks, {_LOST} AS lost
FROM (SELECT *, {_CUT}, {_TYPED} FROM inspection_rows WHERE {_FITS})
"""

INSPECTION_OWNERS_SQL = KEYED + f"""
, visits AS (
  SELECT inspection_id, inspected_at, replace(upper({_BLANK.format('registration')}), '-', '') AS reg_key
  FROM ({LOAD_INSPECTIONS_SQL}))
SELECT inspection_id, v.reg_key, inspected_at, snapshot_date AS recorded_on, owner_lessor, beneficiary, home_airfield
FROM visits v ASOF LEFT JOIN reps r ON v.reg_key = r.reg_key AND CAST(v.inspected_at AS DATE) >= r.snapshot_date
"""
