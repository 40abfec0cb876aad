"""The continuous front-month series against values worked out by hand."""

import datetime as dt
import random

import pytest

from panelcast.operators import front_month

START = dt.date(2024, 1, 1)
# Made-up contracts: id, product, expiry as a day number.  30 expires with 20 and never leads; 40 never trades.
CONTRACTS = [(10, "P", 5), (20, "P", 10), (30, "P", 10), (40, "P", 12), (50, "P", 20), (60, "Q", 9)]
# Contract, day, close, hour of arrival.
SETTLED = [(10, 3, 100.0, 1), (10, 4, 101.0, 1), (10, 4, 110.0, 2), (10, 6, 999.0, 1), (10, 5, float("nan"), 1),
           (20, 4, 220.0, 1), (20, 5, 230.0, 1), (20, 7, 200.0, 1), (20, 8, -1.0, 1), (20, 9, None, 1),
           (30, 7, 5.0, 1), (50, 8, 60.0, 1), (50, 15, 50.0, 1), (60, 3, 7.0, 1), (70, 3, 8.0, 1)]


def test_rolls(spark):
    day = lambda n: START + dt.timedelta(n)
    contracts = spark.createDataFrame([(i, p, day(e)) for i, p, e in CONTRACTS] * 2, "contract_id long, product string, expires_on date")
    rows = [(k, c, day(d), close, k, k, dt.datetime(2024, 3, 1, hour)) for k, (c, d, close, hour) in enumerate(SETTLED)] * 2
    random.Random(1).shuffle(rows)
    raw = spark.createDataFrame(rows, "settlement_id long, contract_id long, trade_date date, close double, volume long, "
                                      "open_interest long, received_at timestamp")
    got = front_month.continuous_front_month(front_month.current_settlements(raw, contracts), contracts)
    got = {(r.product, (r.trade_date - START).days): (r.contract_id, r.close, r.adj_close) for r in got.collect()}
    # 10 gives way to 20, compared on day 4: 220 / 110.  20 gives way to 50 without a common day.
    want = {("P", 3): (10, 100.0, 200.0), ("P", 4): (10, 110.0, 220.0), ("P", 7): (20, 200.0, 200.0),
            ("P", 15): (50, 50.0, 50.0), ("Q", 3): (60, 7.0, 7.0)}
    assert got == {key: (i, close, pytest.approx(adj)) for key, (i, close, adj) in want.items()}
