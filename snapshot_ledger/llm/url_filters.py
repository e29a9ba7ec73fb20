"""URL filters over time: each capture is judged by the list entries that were active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_ledger.llm.columns import spare

FOREVER = "9999-12-31 00:00:00"


def entry_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into validity intervals ``[valid_from, valid_to)``.

    ``entries`` holds ``pattern`` (a domain, or a domain and a path), ``verdict`` (``block`` or
    ``allow``), ``changed_at`` and ``listed`` (true: added, false: taken off). If one entry is added
    and taken off at the same moment, it is off. Repeated changes count once. Rows with a null are
    ignored, since they name no entry, moment or change.
    """
    key = ("pattern", "verdict")
    changes = entries.select(F.lower(F.trim("pattern")).alias("pattern"), "verdict", "changed_at", "listed").dropna()
    changes = changes.groupBy(*key, "changed_at").agg(F.min("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy(*key).orderBy("changed_at"))
    dated = changes.select(*key, "listed", F.col("changed_at").alias("valid_from"), F.coalesce(until, F.lit(FOREVER).cast("timestamp")).alias("valid_to"))
    return dated.where("listed").drop("listed")


def url_patterns(url: Column | str) -> Column:
    """Every pattern that can match a URL: its host's domains, and its host with each leading part of the path.

    Scheme, user, port, a leading ``www.``, query and fragment play no part. Null for what has no host.
    """
    url = F.col(url) if isinstance(url, str) else url
    rest = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*[^?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_replace(F.split_part(rest, F.lit("/"), F.lit(1)), r":\d*$", "")), r"^www\.|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.lower(F.regexp_extract(rest, r"^[^/]*/?(.*)$", 1)), "/"), lambda p: p != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(path)), lambda i: F.array_join(F.concat(F.array(host), F.slice(path, 1, i)), "/"))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add the verdict of the list entries active at fetch time to every capture.

    New columns: ``rule`` (the longest active pattern that matches), ``verdict`` (that entry's; of an
    equally long pair, ``block``), ``n_rules`` (active patterns that match) and ``blocked``. Captures
    that no entry matches, and those without a URL, host or time, have a null rule and are kept.
    Columns of these names are replaced. Repeated captures are judged once and get the same verdict.

    The as-of join meets on the pattern and the month. A capture is compared only with the
    intervals of its own month, however long an entry's history is, and a host with very many
    captures can be split over tasks.
    """
    own = ("rule", "verdict", "n_rules", "blocked")
    rows = captures.drop(*own)
    seen = rows.select(F.col(url).alias("_url"), F.col(fetched_at).cast("timestamp").alias("_at")).dropna().distinct()
    month = lambda at: F.trunc(at, "month")
    last = seen.agg(F.max("_at").alias("_last"))
    spans = entry_intervals(entries).join(F.broadcast(last), F.col("valid_from") <= F.col("_last"))
    months = F.sequence(month("valid_from"), month(F.least("valid_to", "_last")), F.expr("interval 1 month"))
    spans = spans.withColumn("_month", F.explode(months)).drop("_last").withColumnRenamed("verdict", "_verdict")
    asked = seen.withColumn("pattern", F.explode(url_patterns("_url"))).withColumn("_month", month("_at"))
    active = asked.join(spans, ["pattern", "_month"]).where((F.col("_at") >= F.col("valid_from")) & (F.col("_at") < F.col("valid_to")))
    strength = F.struct(F.length("pattern"), F.col("_verdict") == "block", "pattern")
    judged = active.groupBy("_url", "_at").agg(
        F.max_by("pattern", strength).alias("rule"), F.max_by("_verdict", strength).alias("verdict"), F.count_distinct("pattern").alias("n_rules")
    )
    page, at = spare(rows, "_url"), spare(rows, "_at")
    judged = judged.withColumnsRenamed({"_url": page, "_at": at})
    out = rows.join(judged, (F.col(url) == F.col(page)) & (F.col(fetched_at).cast("timestamp") == F.col(at)), "left").drop(page, at)
    return out.withColumns({"n_rules": F.coalesce("n_rules", F.lit(0)), "blocked": F.coalesce(F.col("verdict") == "block", F.lit(False))})
