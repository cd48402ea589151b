"""Bills entered twice against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlake.operators.payables import duplicate_bills


def test_duplicates_equal_all_pairs(spark):
    pick = random.Random(1)
    rows = [(pick.choice("AB"), f"{pick.randrange(60)}", pick.choice([" Feed Co", "feed co", "Fuel", None]),
             dt.date(2026, 1, 1) + dt.timedelta(pick.randrange(60)), Decimal(pick.choice([0, 5, 7])), pick.choice(["CAD", "CAD", None]))
            for _ in range(150)]
    got = duplicate_bills(spark.createDataFrame(
        rows, "Corp string, TransactionID_partial string, Vendor string, TxnDate date, TotalAmt decimal(19,4), Currency string"))

    def same(a, b):
        return (a[1] != b[1] and a[2] and b[2] and a[2].strip().lower() == b[2].strip().lower() and a[4] == b[4] != 0
                and a[5] == b[5] == "CAD" and abs((a[3] - b[3]).days) <= 14)

    want = []
    for a in rows:
        dates = [b[3] for b in rows if same(a, b)]
        if dates:
            want.append((*a, len(dates), min(dates + [a[3]])))
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
