"""Enrich records from a dimension table or a reverse-geocoding service.

* :func:`current_rows` reduces a versioned dimension to one row per id, so a
  lookup never multiplies facts.
* :func:`lookup` is a left equi-join against it; Spark chooses how from
  measured sizes.
* :func:`rows_asked_for` leaves of a large dimension what a few facts can ask
  for, by a filter that reaches the scan.
* :func:`province` reads the province out of a geocoding reply.
* :func:`replay_replies` answers requests from a table of recorded replies
  (a join on the request text, with the service's timeout rule).
* :func:`http_enrich` calls a live service from the executors with a bounded
  number of requests in flight per task and a per-record deadline.
"""

from __future__ import annotations

import concurrent.futures as cf
import json
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROVINCE_PATH = "$.regeocode.addressComponent.province"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def current_rows(dim: DataFrame, key: str, version: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``key`` holding the highest ``version`` and its ``fields``.

    Exact duplicate rows do not matter; a null field on the highest version
    stays null.
    """
    picked = F.max_by(F.struct(*[F.col(f) for f in fields]), F.col(version))
    agg = dim.groupBy(key).agg(F.max(version).alias(version), picked.alias("_current"))
    return agg.select(key, version, *[F.col(f"_current.{f}").alias(f) for f in fields])


def lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Left join ``facts`` to a one-row-per-key ``dim``; misses give nulls.

    Spark broadcasts ``dim`` when its measured size allows, else it shuffles both.
    """
    renamed = dim.withColumnRenamed(dim_key, "_dim_key")
    joined = facts.join(renamed, facts[fact_key] == renamed["_dim_key"], "left")
    return joined.drop("_dim_key")


def rows_asked_for(dim: DataFrame, key: str, facts: DataFrame, fact_key: str, ranges: int = 64) -> DataFrame:
    """The rows of ``dim`` whose ``key`` lies in one of at most ``ranges`` ranges that hold all keys of ``facts``.

    Spark pushes the ranges into the scan, so of a table stored in key order it
    reads about what ``facts`` ask for: exactly their keys if there are no more
    than ``ranges``.  Only the ends of the ranges come to the driver.  Rows
    between two keys may stay, so a join has to follow.
    """
    asked = facts.select(F.col(fact_key).alias("key")).where("key is not null").distinct().repartitionByRange(ranges, "key")
    ends = asked.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"), F.max("key").alias("last")).collect()
    return dim.where(reduce(or_, (F.col(key).between(r["first"], r["last"]) for r in ends), F.lit(False)))


def province(status: str | Column, body: str | Column) -> Column:
    """Province of a reply: only for status 200 and a JSON body holding
    ``regeocode.addressComponent.province``.  A string comes back as is, any
    other JSON value as compact JSON (an empty array as ``[]``); a cut-off or
    non-JSON body, or one with text after the JSON value, gives null."""
    one_value = F.json_array_length(F.concat(F.lit("["), _c(body), F.lit("]"))) == 1
    return F.when((_c(status) == 200) & one_value, F.get_json_object(_c(body), PROVINCE_PATH))


def request_text(lng_text: str | Column, lat_text: str | Column) -> Column:
    """Request key: longitude first, then latitude, each as written."""
    return F.concat_ws(",", _c(lng_text), _c(lat_text))


def replay_replies(
    df: DataFrame,
    request: str,
    replies: DataFrame,
    *,
    timeout_ms: int | None = None,
    deadline_ms: int | None = None,
    on_timeout: str = "fail",
    location: str = "location",
) -> DataFrame:
    """Answer each row's ``request`` from recorded replies and add ``location``.

    ``replies`` has ``request, status, body, elapsed_ms``; a request without a
    reply, or with a null status, is a failed connection (null).  A reply
    taking ``timeout_ms`` or more counts as a client timeout (null).  A reply
    taking more than ``deadline_ms`` misses the per-record deadline: the query
    fails, or with ``on_timeout="null"`` the location is null.
    """
    if on_timeout not in ("fail", "null"):
        raise ValueError("on_timeout must be 'fail' or 'null'")
    side = replies.select(
        F.col("request").alias("_req"),
        F.col("status").alias("_status"),
        F.col("body").alias("_body"),
        F.col("elapsed_ms").alias("_elapsed"),
    )
    joined = df.join(side, df[request] == side["_req"], "left")
    loc = province("_status", "_body")
    elapsed = F.col("_elapsed")
    if timeout_ms is not None:
        loc = F.when(elapsed.isNull() | (elapsed < timeout_ms), loc)
    if deadline_ms is not None:
        missed = elapsed > deadline_ms
        if on_timeout == "fail":
            loc = F.when(missed, F.raise_error(F.lit(f"request missed the {deadline_ms} ms deadline"))).otherwise(loc)
        else:
            loc = F.when(~missed | elapsed.isNull(), loc)
    return joined.withColumn(location, loc.cast("string")).drop("_req", "_status", "_body", "_elapsed")


def with_reply(df: DataFrame, request: str, replies: DataFrame) -> DataFrame:
    """``df`` with each ``request`` carrying its recorded reply, for :func:`recorded_service` to answer from."""
    carried = F.to_json(F.struct(F.col(request).alias("request"), "status", "body", "elapsed_ms"))
    side = replies.select(F.col("request").alias("_req"), "status", "body", "elapsed_ms")
    return df.join(side, df[request] == side["_req"], "left").select(*(carried.alias(c) if c == request else c for c in df.columns))


def recorded_service(deadline_ms: int) -> Callable[[str], tuple[int | None, str | None]]:
    """A ``fetch`` that answers at once what was recorded; a reply that took over ``deadline_ms`` misses the deadline."""

    def fetch(carried: str) -> tuple[int | None, str | None]:
        reply = json.loads(carried)
        if reply.get("elapsed_ms", 0) > deadline_ms:
            raise DeadlineMissed(f"the recorded reply took {reply['elapsed_ms']} ms")
        if "status" not in reply:
            raise ConnectionError("no reply was recorded")
        return reply["status"], reply.get("body")

    return fetch


def _with_location(df: DataFrame, location: str) -> T.StructType:
    return T.StructType(df.schema.fields + [T.StructField(location, T.StringType(), True)])


class DeadlineMissed(RuntimeError):
    """A service call did not finish within the per-record deadline."""


def _province_call(fetch: Callable[[str], tuple[int | None, str | None]]) -> Callable[[str | None], str | None]:
    """A service call that gives the province, or null on any failure but a missed deadline."""
    province_of = _province_parser()

    def call(req: str | None) -> str | None:
        if req is None:
            return None
        try:
            status, body = fetch(req)
        except DeadlineMissed:
            raise
        except Exception:
            return None
        return province_of(body) if status == 200 and body is not None else None

    return call


def http_enrich(
    df: DataFrame,
    request: str,
    fetch: Callable[[str], tuple[int | None, str | None]],
    *,
    capacity: int = 10,
    deadline_ms: int = 1000,
    on_timeout: str = "fail",
    location: str = "location",
) -> DataFrame:
    """Call a service from the executors and add each row's ``location``.

    ``fetch(request) -> (status, body)`` runs in threads, and each task waits
    for at most ``capacity`` calls at once; it may raise for a failed
    connection, which gives null.  Equal requests of an Arrow batch are sent
    once and share the answer.  A call that is not done ``deadline_ms`` after
    its start, or raises :class:`DeadlineMissed`, fails the task, or gives null
    with ``on_timeout="null"``; nothing waits for it any longer, but it runs
    on, so give ``fetch`` a timeout of its own.  Requests must be idempotent: a
    retried task sends them again.
    """
    if on_timeout not in ("fail", "null"):
        raise ValueError("on_timeout must be 'fail' or 'null'")
    deadline = deadline_ms / 1000.0
    call = _province_call(fetch)

    def start(req: str | None) -> cf.Future:
        """Call in a thread of its own, which neither the next calls nor the end of the task wait for."""
        answer: cf.Future = cf.Future()

        def ask() -> None:
            try:
                answer.set_result(call(req))
            except DeadlineMissed as missed:
                answer.set_exception(missed)

        threading.Thread(target=ask, daemon=True).start()
        return answer

    def run(batches: Iterator) -> Iterator:
        for pdf in batches:
            reqs = pdf[request].dropna().unique().tolist()
            results: dict[str, str | None] = {}
            pending: dict[cf.Future, tuple[str, float]] = {}
            nxt = 0
            while nxt < len(reqs) or pending:
                while nxt < len(reqs) and len(pending) < capacity:
                    pending[start(reqs[nxt])] = reqs[nxt], time.monotonic() + deadline
                    nxt += 1
                first_due = min(due for _, due in pending.values())
                cf.wait(pending, timeout=max(0.0, first_due - time.monotonic()), return_when=cf.FIRST_COMPLETED)
                now = time.monotonic()
                for answer, (req, due) in list(pending.items()):
                    if answer.done() and answer.exception() is None:
                        results[req] = answer.result()
                    elif not answer.done() and now < due:
                        continue
                    elif on_timeout == "fail":
                        raise DeadlineMissed(f"request {req!r} missed the {deadline_ms} ms deadline")
                    del pending[answer]
            yield pdf.assign(**{location: [results.get(req) for req in pdf[request]]})

    return df.mapInPandas(run, _with_location(df, location))


def http_enrich_blocking(
    df: DataFrame,
    request: str,
    fetch: Callable[[str], tuple[int | None, str | None]],
    *,
    timeout_ms: int = 3000,
    location: str = "location",
) -> DataFrame:
    """One request at a time per task; any failure gives a null location.

    The next request waits until ``fetch`` comes back, so it needs a socket
    timeout; answers that took ``timeout_ms`` or more don't count either.
    """
    call = _province_call(fetch)

    def timed(req: str | None) -> str | None:
        start = time.monotonic()
        found = call(req)
        return found if time.monotonic() - start < timeout_ms / 1000 else None

    def run(batches: Iterator) -> Iterator:
        for pdf in batches:
            yield pdf.assign(**{location: [timed(req) for req in pdf[request]]})

    return df.mapInPandas(run, _with_location(df, location))


def _province_parser() -> Callable[[str], str | None]:
    def parse(body: str) -> str | None:
        try:
            doc = json.loads(body)
        except ValueError:
            return None
        geo = doc.get("regeocode") if isinstance(doc, dict) else None
        if not isinstance(geo, dict) or not geo:
            return None
        comp = geo.get("addressComponent")
        if not isinstance(comp, dict) or "province" not in comp:
            return None
        value = comp["province"]
        if value is None:
            return None
        if isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    return parse
