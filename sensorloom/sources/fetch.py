"""Fetching document bodies by address on the executors.

A frame of addresses is spread over tasks by hash and each task fetches its
share with a timeout, returning the HTTP status and body (or the error) per
address.  ``file://`` addresses make executors read their own files, so they
are refused unless the caller trusts the addresses and allows them.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCH_FIELDS = [
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType())]

WEB_SCHEMES, FILE_SCHEME = ("http://", "https://"), "file://"


class _WebOnly(urllib.request.HTTPRedirectHandler):
    """Follows redirects to web addresses only."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if not newurl.startswith(WEB_SCHEMES):
            raise urllib.error.URLError(f"redirect to {newurl.split(':')[0]} refused")
        return super().redirect_request(req, fp, code, msg, headers, newurl)


@cache
def _opener() -> urllib.request.OpenerDirector:
    """Made once per process, since each new one reads all certificates of the machine."""
    return urllib.request.build_opener(_WebOnly)


def fetch_one(url: str | None, timeout: float,
              allow_files: bool = False) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) for one address; never raises."""
    if url is None or not url.startswith(WEB_SCHEMES + (FILE_SCHEME,) * allow_files):
        return None, None, "unsupported address"
    try:
        with _opener().open(url, timeout=timeout) as resp:
            raw = resp.read()
            status = getattr(resp, "status", None) or 200
            charset = resp.headers.get_content_charset() if resp.headers else None
            return int(status), raw.decode(charset or "utf-8", errors="replace"), None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return int(e.code), body, None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def with_fetched_bodies(addresses: DataFrame, url_col: str = "url", timeout: float = 10.0,
                        partitions: int | None = None, allow_files: bool = False) -> DataFrame:
    """Every row of ``addresses`` with the ``http_status``, ``body`` and ``error`` of its address,
    fetched on the executors with ``timeout`` seconds per request."""
    n = partitions or int(addresses.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One address at a time, so that a task never holds more than one body.
        for batch in batches:
            for i, url in enumerate(batch[url_col].to_pylist()):
                status, body, error = fetch_one(url, timeout, allow_files)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, pa.array([status], pa.int32()), pa.array([body], pa.string()),
                     pa.array([error], pa.string())], [*batch.schema.names, *(f.name for f in FETCH_FIELDS)])

    # Dealt out one by one: addresses of one source may be slow together.
    return addresses.repartition(n).mapInArrow(fetch, T.StructType(addresses.schema.fields + FETCH_FIELDS))


def fetch_documents(urls: DataFrame, url_col: str = "url", timeout: float = 10.0,
                    partitions: int | None = None, allow_files: bool = False) -> DataFrame:
    """Fetch every address of ``urls``: ``(url, http_status, body, error)`` per row."""
    return with_fetched_bodies(urls.select(F.col(url_col).alias("url")), "url", timeout, partitions, allow_files)


LANDED_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType())])


def landed_documents(spark, path: str) -> DataFrame:
    """Documents already landed as files: one row per file, the whole file
    as ``body``, its path as ``url`` and its modification time as
    ``fetched_at`` (status 200), ready for the document jobs."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("url"),
                        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
                        F.lit(200).alias("http_status"), F.col("value").alias("body"))
