"""The backtest of the proxy label: its counts over both labels do not depend on the clustering."""

import os

import duckdb
import pytest

from txrisk.plans import labels
from txrisk.plans.sql_fragments import CLEAN_CTE

TOTALS_SQL = "WITH " + CLEAN_CTE + """,
cut AS (SELECT max(ingested_at) - INTERVAL 30 DAY AS cutoff FROM transactions),
known AS (SELECT transaction_id, arg_max(struct_pack(c := customer_id), ingested_at).c AS customer_id
          FROM transactions, cut WHERE ingested_at <= cutoff GROUP BY transaction_id),
later AS (SELECT customer_id, max(CASE WHEN fraud_result = 1 THEN 1 ELSE 0 END) AS fraud
          FROM clean, cut WHERE event_time > cutoff GROUP BY customer_id)
SELECT count(*), count(fraud), coalesce(sum(fraud), 0)
FROM (SELECT DISTINCT customer_id FROM known WHERE customer_id IS NOT NULL) LEFT JOIN later USING (customer_id)
"""


def test_totals_equal_reference(spark, sf001):
    rows = labels.proxy_label_backtest(spark, sf001).collect()
    assert sorted(r["is_high_risk"] for r in rows) == [0, 1]
    for r in rows:
        assert r["fraudulent"] <= r["returned"] <= r["customers"]
        assert (r["return_rate"], r["fraud_rate"]) == pytest.approx(
            (r["returned"] / r["customers"], r["fraudulent"] / r["customers"]))
    with duckdb.connect() as db:
        db.execute("SET TimeZone = 'UTC'")
        db.execute(f"CREATE VIEW transactions AS SELECT * FROM '{os.path.join(sf001, 'transactions.parquet')}'")
        assert tuple(sum(r[c] for r in rows) for c in ("customers", "returned", "fraudulent")) == db.execute(TOTALS_SQL).fetchone()
