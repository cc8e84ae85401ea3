"""Deliver CRM item payloads through a caller's transport, and record every outcome once.

The CRM is reached only through a transport object made by a picklable
``transport_factory`` on each executor. It must offer

* ``verify_board() -> bool``: the target board exists and is reachable;
* ``create_group(title) -> str``: a new group's id (raises on failure);
* ``create_item(group_id, name, column_values, idempotency_key) -> (status, body)``:
  the HTTP status and raw JSON body of one create call (raises on failure).

A run checks the board once, creates one group per import batch, sends every
payload of a batch into its group and goes on past failed rows without
retrying them. The rate limit is shared: ``rate_per_sec`` is split evenly
over the sending partitions. Outcomes are written to ``outcomes_path`` once,
eagerly, and read back, so a later action never sends again; a task that
Spark retries resends with the same idempotency key, which the CRM uses to
recognize the repeat.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_SCHEMA = "batch_id string, group_title string, group_id string, group_error string"
OUTCOME_SCHEMA = (
    "row_key long, batch_id string, group_id string, http_status int, item_id string, "
    "success boolean, reason string, sent_at double"
)


class DeliveryAborted(RuntimeError):
    """The board check failed, so nothing was sent."""


def _item_id(status, body) -> tuple[bool, str | None, str | None]:
    if status != 200:
        return False, None, f"http_{status}"
    try:
        parsed = json.loads(body) if body else None
    except ValueError:
        return False, None, "bad_json"
    item = ((parsed or {}).get("data") or {}).get("create_item") if isinstance(parsed, dict) else None
    if not isinstance(item, dict) or not item:
        return False, None, "no_item"
    return True, None if item.get("id") is None else str(item.get("id")), None


def _group_maker(transport_factory: Callable[[], object]):
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for pdf in batches:
            ids, errors = [], []
            for title in pdf["group_title"]:
                try:
                    ids.append(str(transport.create_group(title)))
                    errors.append(None)
                except Exception as exc:  # a failed group fails its batch's rows, not the run
                    ids.append(None)
                    errors.append(f"group_failed: {exc}")
            yield pd.DataFrame({"batch_id": pdf["batch_id"], "group_title": pdf["group_title"],
                                "group_id": ids, "group_error": errors})
    return make


def _sender(transport_factory: Callable[[], object], per_partition_rate: float):
    pause = 1.0 / per_partition_rate if per_partition_rate > 0 else 0.0

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        next_at = time.monotonic()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                if r.group_id is None or pd.isna(r.group_id):
                    out.append((r.row_key, r.batch_id, None, None, None, False, r.group_error or "no_group", None))
                    continue
                wait = next_at - time.monotonic()
                if wait > 0:
                    time.sleep(wait)
                next_at = max(next_at, time.monotonic()) + pause
                sent = time.time()
                try:
                    status, body = transport.create_item(r.group_id, r.item_name, r.column_values, r.idempotency_key)
                    ok, item, reason = _item_id(status, body)
                except Exception as exc:  # the row fails and the run goes on
                    status, ok, item, reason = None, False, None, f"send_failed: {exc}"
                out.append((r.row_key, r.batch_id, r.group_id, status, item, ok, reason, sent))
            yield pd.DataFrame(out, columns=["row_key", "batch_id", "group_id", "http_status", "item_id",
                                             "success", "reason", "sent_at"]).astype({"http_status": "Int32"})
    return send


def deliver_crm_items(
    payloads: DataFrame,
    transport_factory: Callable[[], object],
    outcomes_path: str,
    rate_per_sec: float = 2.0,
    partitions: int = 4,
) -> DataFrame:
    """Send every payload once and return the stored outcome table.

    ``payloads`` has ``row_key, batch_id, group_title, item_name,
    column_values, idempotency_key`` (see the CRM payload job). Raises
    :class:`DeliveryAborted` if the board check fails; then nothing is sent.
    """
    spark = payloads.sparkSession
    if not transport_factory().verify_board():
        raise DeliveryAborted("the CRM board could not be verified; no rows were sent")
    # One group per batch, titled from the batch's first row.
    first = payloads.groupBy("batch_id").agg(F.min_by("group_title", "row_key").alias("group_title"))
    groups_path = f"{outcomes_path.rstrip('/')}_groups"
    first.mapInPandas(_group_maker(transport_factory), GROUP_SCHEMA).write.parquet(groups_path)
    groups = spark.read.parquet(groups_path)
    todo = payloads.join(groups.select("batch_id", "group_id", "group_error"), "batch_id")
    parts = max(1, int(partitions))
    sent = todo.repartition(parts, "batch_id").mapInPandas(_sender(transport_factory, rate_per_sec / parts), OUTCOME_SCHEMA)
    sent.write.parquet(outcomes_path)
    return spark.read.parquet(outcomes_path)


def delivery_summary(outcomes: DataFrame) -> DataFrame:
    """Per batch: rows sent, succeeded, failed and success percentage."""
    agg = outcomes.groupBy("batch_id").agg(F.count("*").alias("total"), F.count_if("success").alias("succeeded"))
    return agg.select("batch_id", "total", "succeeded", (F.col("total") - F.col("succeeded")).alias("failed"),
                      (F.try_divide(F.col("succeeded").cast("double"), F.col("total").cast("double")) * 100.0)
                      .alias("success_pct"))
