"""CRM delivery through a transport: every row gets one outcome, failures are skipped, the board check gates the run."""

import json
import sys
import tempfile

import pytest
from pyspark import cloudpickle

from terrascreen.plans.crm import build_payloads, read_column_map
from terrascreen.sources.crm_delivery import DeliveryAborted, deliver_crm_items, delivery_summary
from terrascreen.sources.tables import read_table

# Executors cannot import this test module by name, so its transports travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyCrm:
    """Made-up CRM answers: every third item raises, items named '' get 400, others succeed."""

    def verify_board(self):
        return True

    def create_group(self, title):
        return "grp-" + str(abs(hash(title)) % 10_000)

    def create_item(self, group_id, name, values, key):
        json.loads(values)
        n = int(key[:8], 16)
        if n % 3 == 0:
            raise ConnectionError("made-up network failure")
        if not name:
            return 400, '{"error_message": "name required"}'
        return 200, json.dumps({"data": {"create_item": {"id": key[:12]}}})


class NoBoard(FlakyCrm):
    def verify_board(self):
        return False


def _payloads(spark, base):
    import datetime as dt

    rows = read_table(spark, base, "crm_import_rows")
    return rows, build_payloads(rows, read_column_map(spark, base), dt.date(2024, 1, 15))


def test_every_row_gets_one_outcome(spark, sf001):
    rows, payloads = _payloads(spark, sf001)
    out = deliver_crm_items(payloads, FlakyCrm, tempfile.mkdtemp(prefix="terrascreen-crm-") + "/out",
                            rate_per_sec=0.0, partitions=3)
    assert out.count() == rows.count()
    assert out.select("row_key").distinct().count() == rows.count()
    got = {r.row_key: r for r in out.collect()}
    keys = {r.row_key: (r.idempotency_key, r.item_name) for r in payloads.collect()}
    for k, (key, name) in keys.items():
        o = got[k]
        if int(key[:8], 16) % 3 == 0:
            assert not o.success and o.reason.startswith("send_failed")
        elif not name:
            assert not o.success and o.reason == "http_400"
        else:
            assert o.success and o.item_id == key[:12]
    summary = {r.batch_id: r for r in delivery_summary(out).collect()}
    assert sum(r.total for r in summary.values()) == rows.count()


def test_failed_board_check_sends_nothing(spark, sf001):
    _, payloads = _payloads(spark, sf001)
    with pytest.raises(DeliveryAborted):
        deliver_crm_items(payloads, NoBoard, tempfile.mkdtemp(prefix="terrascreen-crm-") + "/out")


def test_one_rule_for_responses_while_sending_and_afterwards(spark):
    """Bodies made up for the test, some of them deliberately broken."""
    from terrascreen.plans.crm import classify_delivery
    from terrascreen.sources.crm_delivery import _item_id

    bodies = [
        '{"data":{"create_item":{"id":"1"}}}', '{"data":{"create_item":{"id":"1"}},"data":{"create_item":{"id":"2"}}}',
        '{"data":{"create_item":{"id":"1","id":"3"}}}', '{"data":{"create_item":{"name":"x"}}}', '{"data":{"create_item":{}}}',
        '{"data":{"create_item":[1]}}', '{"data":{"create_item":null}}', '{"data":null}', '{"data":{"create_item":{"id":7}}} x', '{"a":1} {"b":2}',
        '{"data":{"create_item":{"id":"1"}}', "nope", "5", "[1]", "null", None]
    df = spark.createDataFrame([(i, i, 1, 200, b) for i, b in enumerate(bodies)],
                               "response_id long, row_key long, attempt int, http_status int, body string")
    got = classify_delivery(df.selectExpr("*", "timestamp'2024-01-01' as sent_at")).orderBy("response_id").collect()
    for body, r in zip(bodies, got, strict=True):
        want = _item_id(200, body) if body is not None else (False, None, "bad_json")
        assert (r.success, r.item_id, r.reason) == want, body
