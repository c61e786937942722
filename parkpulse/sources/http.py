"""Fetching JSON documents for a table of requests, inside Spark tasks.

Requests are dealt to a few tasks, so that no more are in flight at once than the
service allows, whatever the size of the cluster; a lost task repeats only its
own requests.  Only transport errors (timeouts, connection errors) are retried,
up to ``attempts`` in all, with ``wait_seconds`` between them; a status error or a
body that is not JSON is final.  The transport is injectable: any callable
``(url, timeout) -> (http_status, body_text)`` that raises ``TransportError`` on
transport failures.  Recorded responses can take its place.  Fetching has side
effects, so write the result once before using it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame

FETCHED = (
    "request_id BIGINT, url STRING, status STRING, http_status INT, attempts INT, body STRING, fetched_at TIMESTAMP"
)


class TransportError(Exception):
    """A timeout or connection failure: the only errors that are retried."""


def urllib_transport(url: str, timeout: float):
    import http.client
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException) as err:
        raise TransportError(str(err)) from err


def fetch_one(url: str, transport, attempts: int = 3, wait_seconds: float = 2.0, timeout: float = 10.0):
    """(status, http_status, attempts, body) of one request under the retry policy."""
    for n in range(1, attempts + 1):
        try:
            code, body = transport(url, timeout)
        except TransportError:
            if n == attempts:
                return "transport_error", None, n, None
            time.sleep(wait_seconds)
            continue
        except Exception:  # such as an unusable URL: trying again would not help, and other requests go on
            return "transport_error", None, n, None
        if code == 404:
            return "not_found", code, n, body
        if not 200 <= code <= 299:
            return "http_error", code, n, body
        try:
            json.loads(body)
        except (TypeError, ValueError):
            return "bad_json", code, n, body
        return "ok", code, n, body
    return "transport_error", None, attempts, None


class Recording:
    """A transport that answers one request as its recorded attempts did, at the
    times when they were made."""

    def __init__(self, attempts):
        self.attempts = iter(attempts if attempts is not None else [])
        self.clock = None

    def __call__(self, url: str, timeout: float):
        attempt = next(self.attempts, None)
        if attempt is None:
            raise TransportError("no such attempt was recorded")
        self.clock = attempt["sent_at"]
        if attempt["outcome"] != "response":
            raise TransportError(attempt["outcome"])
        return attempt["http_status"], attempt["body"]


CHUNK = 100
"""Requests whose bodies a task holds at once."""


def _fetch(requests: DataFrame, transport_of, columns: list[str], in_flight: int, tasks: int, **policy) -> DataFrame:
    tasks = max(min(tasks, in_flight), 1)

    def one(row: dict) -> tuple:
        transport = transport_of(row)
        answer = fetch_one(row["url"], transport, **policy)
        return *answer, getattr(transport, "clock", None) or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches):
        with ThreadPoolExecutor(max_workers=max(in_flight // tasks, 1)) as pool:
            for batch in batches:
                for at in range(0, len(batch), CHUNK):
                    rows = batch.iloc[at : at + CHUNK]
                    status, http_status, made, body, when = zip(*pool.map(one, rows.to_dict("records")), strict=True)
                    yield pd.DataFrame({
                        "request_id": rows["request_id"].values, "url": rows["url"].values, "status": status,
                        "http_status": pd.array(http_status, dtype="Int32"), "attempts": made, "body": body, "fetched_at": when})

    return requests.select("request_id", "url", *columns).repartition(tasks, "request_id").mapInPandas(run, FETCHED)


def fetch_documents(
    requests: DataFrame,
    transport=urllib_transport,
    attempts: int = 3,
    wait_seconds: float = 2.0,
    timeout: float = 10.0,
    in_flight: int = 10,
    tasks: int = 5,
) -> DataFrame:
    """Fetch ``url`` of every (request_id, url) row; one result row per request.

    At most ``in_flight`` requests are made at once in all, by ``tasks`` tasks that
    share them evenly.  An error of any kind stays with its request.
    """
    return _fetch(
        requests, lambda row: transport, [], in_flight, tasks, attempts=attempts, wait_seconds=wait_seconds, timeout=timeout)


def replay_documents(requests: DataFrame, attempts: int = 3, in_flight: int = 10, tasks: int = 5) -> DataFrame:
    """Like ``fetch_documents``, answered from recordings instead of a network.

    ``requests`` also holds ``recorded``: the attempts once made for the request, in
    order, as an array of (outcome, http_status, body, sent_at).
    """
    return _fetch(
        requests, lambda row: Recording(row["recorded"]), ["recorded"], in_flight, tasks, attempts=attempts, wait_seconds=0, timeout=0)
