"""The aircraft-registry preset: the one place that names registry columns and constants."""

from __future__ import annotations

from snapshot_ledger.spec import ColumnRule, LoadSpec

# Published French source column -> stored English column, in file order;
# the serial number is cast to an integer on its way into a text column.
REGISTRY_MAPPING = (
    ("immatriculation", "registration", "varchar"),
    ("constructeur", "manufacturer", "varchar"),
    ("modele", "type_aircraft", "varchar"),
    ("numero_serie", "serial_number", "int"),
    ("aerodrome_attache", "home_airfield", "varchar"),
    ("proprietaire", "owner_lessor", "varchar"),
    ("adresse_proprietaire", "owner_address", "varchar"),
    ("locataire", "beneficiary", "varchar"),
    ("adresse_locataire", "beneficiary_address", "varchar"),
    ("creancier_hypotheque", "creditor", "varchar"),
    ("adresse_creancier", "creditor_address", "varchar"),
    ("personne_saisissante", "seizing_entity", "varchar"),
    ("adresse_personne_saisissante", "seizing_entity_address", "varchar"),
)

SOURCE_COLUMNS = [s for s, _, _ in REGISTRY_MAPPING]
TARGET_COLUMNS = [t for _, t, _ in REGISTRY_MAPPING]

# Stored columns that name a party, and the column of its address.
PARTY_ADDRESSES = {
    "owner_lessor": "owner_address",
    "beneficiary": "beneficiary_address",
    "creditor": "creditor_address",
    "seizing_entity": "seizing_entity_address",
}

# Stored text columns hold at most this many characters.
MAX_TEXT_LENGTH = 255

# Fixed directory the acquisition job resolves relative links against.
DOWNLOAD_BASE = "https://registre.aero-exemple.test/publication/donnees/"

# Object keys: {prefix}/year=YYYY/month=Mon/day=DD/{stem}YYYY-MM-DD.csv
KEY_PREFIX = "registry"
KEY_STEM = "FRA_registry_"

# Columns of the landed files besides the data: the partition values.
PARTITION_COLUMNS = ["year", "month", "day"]

# Job states: a failed run alerts; FAILED and TIMEOUT count towards the job alarm.
ALERT_STATES = ("FAILED",)
ALARM_STATES = ("FAILED", "TIMEOUT")


def registry_spec(**options) -> LoadSpec:
    rules = tuple(
        ColumnRule(i + 1, s, t, tt, MAX_TEXT_LENGTH) for i, (s, t, tt) in enumerate(REGISTRY_MAPPING)
    )
    return LoadSpec(rules=rules, **options)
