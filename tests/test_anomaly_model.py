"""The robust sales anomaly model against a brute-force answer on small rows."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from decimal import Decimal

from shelfscope.operators.monthly import sales_anomaly_model


def _months(n: int) -> list[str]:
    return [f"2025-{m:02d}" for m in range(1, n + 1)]


def _rows() -> list[tuple]:
    rows = []
    # A steady pair with one extreme month.
    for i, p in enumerate(_months(8)):
        rows.append(("A", "KR", p, Decimal("100.00") + i if p != "2025-05" else Decimal("900.00")))
    # Too few months for a model.
    for p in _months(5):
        rows.append(("B", "KR", p, Decimal("10.00")))
    # Constant except one month: zero deviation, so only the different month flags.
    for p in _months(7):
        rows.append(("C", "JP", p, Decimal("5.00") if p != "2025-07" else Decimal("6.00")))
    # Odd rows: repeated rows in one month add up, a month of NULL amounts
    # has no sales, a NULL next to a value is ignored, a negative return.
    for p in _months(9):
        rows.append(("D", "US", p, Decimal("20.00")))
    rows.append(("D", "US", "2025-02", Decimal("20.00")))
    rows.append(("D", "US", "2025-03", None))
    rows.append(("D", "US", "2025-10", None))
    rows.append(("D", "US", "2025-04", Decimal("-3.50")))
    # Same code in another country is its own pair.
    for p in _months(6):
        rows.append(("D", "JP", p, Decimal("1.00") * len(p)))
    return rows


def _brute(rows: list[tuple], min_months: int = 6, limit: float = 3.5) -> dict:
    sums: dict = defaultdict(list)
    for sku, country, period, amount in rows:
        sums[(sku, country, period)].append(amount)
    monthly = defaultdict(dict)
    for (sku, country, period), amounts in sums.items():
        vals = [a for a in amounts if a is not None]
        if vals:
            monthly[(sku, country)][period] = float(sum(vals))
    out = {}
    for pair, by_month in monthly.items():
        if len(by_month) < min_months:
            out |= {(*pair, period): (x, None, None, None, False) for period, x in by_month.items()}
            continue
        xs = list(by_month.values())
        expected = statistics.median(xs)
        scale = statistics.median([abs(x - expected) for x in xs]) * 1.4826
        for period, x in by_month.items():
            diff = x - expected
            score = diff / scale if scale > 0 else None
            flag = abs(score) > limit if scale > 0 else diff != 0
            out[(*pair, period)] = (x, expected, scale, score, flag)
    return out


def test_anomaly_model_matches_brute_force(spark):
    rows = _rows()
    fact = spark.createDataFrame(rows, "sku string, country string, period string, sales_amount decimal(18,2)")
    got = {
        (r.sku, r.country, r.period): (float(r.sales), r.expected, r.scale, r.score, r.is_anomaly)
        for r in sales_anomaly_model(fact).collect()
    }
    want = _brute(rows)
    assert got.keys() == want.keys()
    for key, (x, expected, scale, score, flag) in want.items():
        gx, ge, gs, gscore, gflag = got[key]
        assert math.isclose(gx, x), key
        assert (ge is None) == (gs is None) == (expected is None), key
        if expected is not None:
            assert math.isclose(ge, expected) and math.isclose(gs, scale, abs_tol=1e-9), key
        assert (gscore is None) == (score is None), key
        if score is not None:
            assert math.isclose(gscore, score, rel_tol=1e-9), key
        assert gflag == flag, key
    assert got[("A", "KR", "2025-05")][4] is True
    assert sum(k[0] == "B" for k in got) == 5
    assert [k for k, v in got.items() if k[0] == "C" and v[4]] == [("C", "JP", "2025-07")]
