"""CSV export lines and JSON request bodies, including broken ones (all
lines and bodies here are made up for the tests)."""

import datetime as dt

from txrisk.sources import requests as req

GOOD = "1,2,3,4,5,XTC,260,prv_1,prd_01,airtime,ch_1,1300.0,1300,2024-05-27T06:02:29Z,2,0"


def test_request_bodies(spark):
    nine = ('"Recency": 1, "Frequency": 2, "Monetary": 3, "AvgTransactionAmount": 4, "StdTransactionAmount": 5, '
            '"MostCommonHour": 6, "MostCommonDay": 7, "MostCommonMonth": 8')
    bodies = [
        "{" + nine + ', "MostCommonYear": 2024}',
        "{" + nine + ', "MostCommonYear": 2024, "note": "x"}',
        "{" + nine + "}",
        "{" + nine + ', "MostCommonYear": "2024"}',
        "{" + nine + ', "MostCommonYear": null}',
        "{" + nine + ', "MostCommonYear": NaN}',
        "{" + nine.replace("Recency", "recency") + ', "MostCommonYear": 2024}',
        "{" + nine + ', "MostCommonYear": 20',
        None,
    ]
    t0 = dt.datetime(2024, 6, 1)
    rows = [(i, t0, i * 10, b) for i, b in enumerate(bodies)]
    rows.append((0, t0 + dt.timedelta(seconds=5), 0, "{}"))  # a later retry of request 0
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, customer_id bigint, body string")
    parsed = req.parse_bodies(req.first_received(df))
    valid = sorted(r["request_id"] for r in req.valid_requests(parsed).collect())
    assert valid == [0, 1]
    reasons = {r["request_id"]: r["reason"] for r in req.invalid_requests(parsed).collect()}
    assert reasons[8] == "null_body" and reasons[7] == "malformed_json"
    assert reasons[2] == "invalid_field:MostCommonYear" and reasons[6] == "invalid_field:Recency"


def test_nothing_may_follow_the_object_of_a_request(spark):
    fields = ", ".join(f'"{k}": {i}' for i, k in enumerate(req.REQUEST_KEYS))
    good = "{" + fields + "}"
    broken = ["] trailing text", "], [1", ', "end": 1}', ', "end": 1} x', "}", " x", f",{good}", good]
    bodies = [good, good + " \n", '{"note": "}]", ' + fields + "}", *[good + b for b in broken], "", "[]", f"[{good}]", "5", "null",
              good.replace('"', "'")]
    expected = [None] * 3 + ["malformed_json"] * (len(bodies) - 3)
    bodies += ["{}", '{"Recency": "1", "Frequency": 2}', good.replace('"Monetary": 2', '"Monetary": Infinity'),
               good.replace('"Monetary": 2', '"Monetary": "2"')]
    expected += ["invalid_field:Recency"] * 2 + ["invalid_field:Monetary"] * 2
    df = spark.createDataFrame([(i, dt.datetime(2024, 6, 1), None, b) for i, b in enumerate(bodies)],
                               "request_id bigint, received_at timestamp, customer_id bigint, body string")
    found = [r["reason"] for r in req.parse_bodies(df).orderBy("request_id").collect()]
    assert dict(zip(bodies, found)) == dict(zip(bodies, expected))
