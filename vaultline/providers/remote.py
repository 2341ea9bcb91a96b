"""Resolve values through a caller-supplied token service, from the executors, in batches.

The service speaks the message shapes of the token API: a request is a JSON array of at
most ``batch_size`` objects ``{data|token, tokengroup, tokentemplate}``; the reply is a
JSON array matched to it by position, ``{token|data, status}``.  The caller passes a
factory for a client object with two methods:

* ``call(direction, body) -> (http_status, reply_body)`` posts one request;
* ``refresh()`` obtains a new credential after an expired one (HTTP 401).

Each task builds one client and reuses its credential for all its batches.  A 401 is
answered by one refresh and one retry; any other failure, a reply of the wrong length, or
an entry without a successful status fails the job (or, with ``on_failure='keep'``, is
returned with its status and a null result).  Error messages name batches and positions,
never values.  Only distinct values reach this code, and the result should be
checkpointed before reuse so that the service is not called twice for one value.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.tables import materialize

BATCH_SIZE = 1000
SUCCESS = "OK"


class TokenServiceClient(Protocol):
    def call(self, direction: str, body: str) -> tuple[int, str | None]: ...

    def refresh(self) -> None: ...


class ServiceError(RuntimeError):
    """A batch that could not be resolved; the message never contains clear values."""


def _post(client: TokenServiceClient, direction: str, body: str, batch_no: int) -> list:
    status, reply = client.call(direction, body)
    if status == 401:
        client.refresh()
        status, reply = client.call(direction, body)
        if status == 401:
            raise ServiceError(f"batch {batch_no}: credential rejected after refresh")
    if status != 200 or reply is None:
        raise ServiceError(f"batch {batch_no}: service answered {status}")
    try:
        parsed = json.loads(reply, strict=False)
    except ValueError as e:
        raise ServiceError(f"batch {batch_no}: reply is not JSON") from e
    if not isinstance(parsed, list):
        raise ServiceError(f"batch {batch_no}: reply is not an array")
    return parsed


def _resolver(direction: str, value_col: str, factory: Callable[[], TokenServiceClient], batch_size: int,
              success: str, on_failure: str):
    send_key, recv_key = ("data", "token") if direction == "tokenize" else ("token", "data")

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        client = None
        batch_no = 0
        for pdf in batches:
            if pdf.empty:
                continue
            if client is None:
                client = factory()
            out = []
            for (g, t), grp in pdf.groupby(["tokengroup", "tokentemplate"], sort=False):
                vals = grp[value_col].tolist()
                for start in range(0, len(vals), batch_size):
                    chunk = vals[start:start + batch_size]
                    batch_no += 1
                    body = json.dumps([{send_key: v, "tokengroup": g, "tokentemplate": t} for v in chunk])
                    reply = _post(client, direction, body, batch_no)
                    if len(reply) != len(chunk):
                        raise ServiceError(f"batch {batch_no}: {len(reply)} replies for {len(chunk)} values")
                    results, statuses = [], []
                    for i, entry in enumerate(reply):
                        st = entry.get("status") if isinstance(entry, dict) else None
                        val = entry.get(recv_key) if isinstance(entry, dict) else None
                        if (st != success or val is None) and on_failure == "raise":
                            raise ServiceError(f"batch {batch_no}: entry {i} failed with status {st!r}")
                        ok = st == success and val is not None
                        results.append(val if ok else None)
                        statuses.append(st if st is not None else "missing")
                    out.append(pd.DataFrame({
                        "tokengroup": g, "tokentemplate": t, value_col: chunk,
                        "result": results, "status": statuses,
                    }))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def resolve_remote(values: DataFrame, direction: str, factory: Callable[[], TokenServiceClient], *,
                   value_col: str = "value", batch_size: int = BATCH_SIZE, partitions: int | None = None,
                   success: str = SUCCESS, on_failure: str = "raise") -> DataFrame:
    """Send distinct (tokengroup, tokentemplate, value) rows to the service; add result and status.

    ``partitions`` caps how many tasks call the service at once.  ``direction`` is
    'tokenize' (value is clear text, result a token) or 'detokenize' (the reverse).
    """
    if direction not in ("tokenize", "detokenize"):
        raise ValueError("direction must be 'tokenize' or 'detokenize'")
    if not 1 <= batch_size <= BATCH_SIZE:
        raise ValueError(f"batch_size must be between 1 and {BATCH_SIZE}")
    v = values.select("tokengroup", "tokentemplate", value_col)
    if partitions:
        v = v.repartition(partitions, "tokengroup", "tokentemplate", value_col)
    schema = f"tokengroup string, tokentemplate string, {value_col} string, result string, status string"
    return v.mapInPandas(_resolver(direction, value_col, factory, batch_size, success, on_failure), schema)


def tokenize_columns_remote(df: DataFrame, policies, factory: Callable[[], TokenServiceClient], *,
                            row_key: str | None = None, batch_size: int = BATCH_SIZE,
                            partitions: int | None = None) -> DataFrame:
    """Replace each policy column by the token the service returns for its normalized value.

    The distinct values are resolved once and checkpointed, then joined back skew-safely.
    """
    from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
    from vaultline.operators.tokenize import distinct_values, normalized

    values = distinct_values(df, policies)
    tokens = resolve_remote(values, "tokenize", factory, batch_size=batch_size, partitions=partitions)
    lookup = materialize(values.join(tokens, ["tokengroup", "tokentemplate", "value"], "inner"))
    cols = [p.column for p in policies]
    work = normalized(df.select(row_key, *cols) if row_key else df, policies)
    for p in policies:
        lk = lookup.where((F.col("tokengroup") == p.tokengroup) & (F.col("tokentemplate") == p.tokentemplate)).select(
            F.col("value").alias(p.column), F.col("result").alias(f"__tok_{p.column}"), "records")
        work = lookup_join(work, lk, [p.column], weight="records", salt_by=[row_key] if row_key else None,
                           stored=True, max_broadcast_rows=MAX_BROADCAST_ROWS)
        work = work.withColumn(p.column, F.col(f"__tok_{p.column}")).drop(f"__tok_{p.column}")
    if row_key:
        return df.drop(*cols).join(work, row_key, "inner").select(*df.columns)
    return work.select(*df.columns)


def detokenize_columns_remote(df: DataFrame, policies, factory: Callable[[], TokenServiceClient], *,
                              suffix: str = "_detoken", batch_size: int = BATCH_SIZE,
                              partitions: int | None = None, on_failure: str = "raise") -> DataFrame:
    """Add ``<column><suffix>`` with the clear value the service returns for each distinct token."""
    from vaultline.operators.joins import MAX_BROADCAST_ROWS, lookup_join
    from vaultline.operators.tokenize import used_tokens

    out = df
    for p in policies:
        used = used_tokens(df, p).withColumnRenamed("token", "value")
        res = resolve_remote(used, "detokenize", factory, batch_size=batch_size, partitions=partitions,
                             on_failure=on_failure)
        lk = materialize(used.join(res, ["tokengroup", "tokentemplate", "value"], "inner")).select(
            F.col("value").alias(p.column), F.col("result").alias(p.column + suffix), "rows")
        out = lookup_join(out, lk, [p.column], weight="rows", stored=True, max_broadcast_rows=MAX_BROADCAST_ROWS)
    return out
