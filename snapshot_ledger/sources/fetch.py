"""Fetching the bytes behind a column of URLs, failures kept as columns."""

from __future__ import annotations

import concurrent.futures as cf
import urllib.error
import urllib.request
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

FETCH_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("content", T.BinaryType()),
]


def fetch_one(url: str | None, timeout: float, schemes: tuple[str, ...]) -> tuple:
    """(status, error, body) of one GET; redirects are followed, 4xx/5xx and network errors become values."""
    if url is None:
        return None, "no url", None
    scheme = urlparse(url).scheme.lower()
    if scheme not in schemes:
        return None, f"scheme not allowed: {scheme}", None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", None) or 200, None, resp.read()
    except urllib.error.HTTPError as exc:
        return exc.code, f"{exc.code} {exc.reason}", None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}", None


def fetch_urls(df: DataFrame, url_col: str, timeout: float = 30.0,
               schemes: tuple[str, ...] = ("http", "https"), parallelism: int = 8, partitions: int | None = None) -> DataFrame:
    """Add (http_status, error, content) to every row by fetching ``url_col``.

    Fetches run in executors, ``parallelism`` at a time per task; spread the
    URLs with ``partitions`` to fetch more at once. Fetching is a side effect:
    materialise the result before using it twice, since a retried task fetches
    again. Only http and https are allowed unless ``schemes`` says otherwise.
    """
    src = df.repartition(partitions) if partitions else df
    schema = T.StructType(list(src.schema.fields) + FETCH_FIELDS)

    def run(batches):
        with cf.ThreadPoolExecutor(max_workers=parallelism) as pool:
            # A few rows at a time: no more bodies are held at once than are fetched at once.
            for pdf in (whole.iloc[i : i + parallelism] for whole in batches for i in range(0, len(whole), parallelism)):
                got = list(pool.map(lambda u: fetch_one(u, timeout, schemes), pdf[url_col]))
                out = pdf.copy()
                out["http_status"] = pd.array([g[0] for g in got], dtype="Int32")
                out["error"] = [g[1] for g in got]
                out["content"] = [g[2] for g in got]
                yield out

    return src.mapInPandas(run, schema)
