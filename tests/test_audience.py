"""Visits, retention, latency and payment history on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal
from logmill.plans.table_jobs import amount_history, current_payments

START = dt.datetime(2024, 3, 5, 23, 50)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def test_payment_versions_follow_the_order_of_writes(spark):
    amounts = [None, None, "1.00", "1.00", "2.00", "1.00", None]
    rows = [(i, _at(10 - i), "p", START, "k", amount and Decimal(amount)) for i, amount in enumerate(amounts)] + [(9, _at(0), "p", START, "K", None)]
    writes = spark.createDataFrame(rows[::-1], "write_id long, written_at timestamp, name string, dt timestamp, uuid string, amt decimal(18,2)")
    got = amount_history(writes).collect()
    versions = [(r.version, r.amt and str(r.amt), r.valid_from, r.valid_to) for r in sorted(got, key=lambda r: r.version) if r.uuid == "k"]
    assert versions == [(1, None, _at(10), _at(8)), (2, "1.00", _at(8), _at(6)), (3, "2.00", _at(6), _at(5)), (4, "1.00", _at(5), _at(4)), (5, None, _at(4), None)]
    open_ = {(r.name, r.dt, r.uuid, r.amt) for r in got if r.valid_to is None}
    assert open_ == {(r.name, r.dt, r.uuid, r.amt) for r in current_payments(writes).collect()}
