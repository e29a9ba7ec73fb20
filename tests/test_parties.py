"""The party register against SQL, and snapshot by snapshot against all at once."""

from __future__ import annotations

from snapshot_ledger.plans import parties
from snapshot_ledger.plans.registry_sql import PARTY_REGISTER_SQL
from snapshot_ledger.session import scratch_dir
from tests.conftest import assert_same, duck, rows_of_spark

SHOWN = ["party_key", "role", "reg_key", "address", "first_seen", "last_seen", "current"]


def test_register_matches_sql(spark, sf001):
    got = parties.party_register(spark, sf001).checkpoint()
    assert_same(got, duck(sf001), PARTY_REGISTER_SQL, SHOWN)
    ids = got.select("party_id", "party_key").distinct()
    assert ids.count() == ids.select("party_id").distinct().count() == ids.select("party_key").distinct().count()


def test_snapshots_in_any_order_give_the_same_register(spark):
    """Made-up aircraft: A changes its owner's spelling, then its owner; B's owner leaves the record; C comes with the last snapshot."""
    columns = "snapshot_date date, reg_key string, " + ", ".join(f"{c} string, {a} string" for c, a in parties.PARTY_ADDRESSES.items())
    none = [""] * 6
    rows = [("2024-01-01", "A", "Aéro  Club", "old street", *none), ("2024-02-01", "A", "AÉRO CLUB ", "new street", *none),
            ("2024-03-01", "A", "Bank", "", "aéro club", "", *none[2:]), ("2024-01-01", "B", "Bank", "b", *none), ("2024-02-01", "B", "", "", *none),
            ("2024-03-01", "C", " ", "", *none[2:], "Bank", "c")]
    reps = spark.createDataFrame(rows, columns.replace(" date", " string", 1)).withColumn("snapshot_date", parties.F.to_date("snapshot_date"))

    def register(*orders):
        made, ids = parties.PartyRegister(spark, scratch_dir(spark, "t-register")), {}
        for dates in orders:
            made.add(reps.where(parties.F.month("snapshot_date").isin(*dates)))
            now = {r.party_key: r.party_id for r in made.parties().collect()}
            assert ids.items() <= now.items() and len(set(now.values())) == len(now)
            ids = now
        return rows_of_spark(made.roles().join(made.parties(), "party_id"), SHOWN)

    whole = register([1, 2, 3])
    assert [(r[0], r[1], r[2], r[3], r[6]) for r in whole] == [
        ("AÉRO CLUB", "beneficiary", "A", "", True), ("AÉRO CLUB", "owner_lessor", "A", "new street", False),
        ("BANK", "owner_lessor", "A", "", True), ("BANK", "owner_lessor", "B", "b", False), ("BANK", "seizing_entity", "C", "c", True)]
    assert register([1], [2], [3]) == register([3], [2], [1], [2]) == register([2], [1], [3]) == whole


def test_an_empty_register(spark, sf0001):
    register = parties.PartyRegister(spark, scratch_dir(spark, "t-empty"))
    assert register.roles().count() == 0
    reps = parties.representatives(parties.RegistryData(spark, sf0001).keyed, parties.RegistryData(spark, sf0001).spec.targets)
    register.add(reps.limit(0))
    assert register.roles().count() == 0 and register.parties().count() == 0
