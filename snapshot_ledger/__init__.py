"""snapshot_ledger: turn regularly published data files into a queryable history on Spark.

The engine finds download links in web pages, lands files as date-partitioned
snapshots, picks the latest snapshot, renames and casts its columns from a
declarative mapping, appends the rows to a history table and keeps a second
table with the first sighting of every distinct record. Every step is a function
from DataFrame to DataFrame, so Catalyst plans the whole chain; the few steps
that need Python (HTML decoding and tokenising, URL resolution, Unicode
normalisation, fetching) run as Arrow-batched pandas UDFs.
"""

from snapshot_ledger.spec import ColumnRule, LoadSpec

__all__ = ["ColumnRule", "LoadSpec"]
