"""Reference SQL (DuckDB dialect) shared by the jobs' reference queries.

Each job that has an exact answer keeps a reference query next to its code
(``*_SQL`` constants).  The tests run those with DuckDB over the same
Parquet files, registered as views under the table names, and compare.
"""

# Current state of each transaction with the parsed event time (UTC).
CLEAN_CTE = r"""
clean AS (
  SELECT * EXCLUDE (_rn, _t),
    CASE
      WHEN regexp_matches(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
        THEN try_strptime(_t, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_matches(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        THEN try_strptime(_t, '%Y-%m-%d %H:%M:%S')
    END AS event_time
  FROM (
    SELECT *, regexp_replace(transaction_start_time, '^\s+|\s+$', '', 'g') AS _t,
      row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS _rn
    FROM transactions
  ) WHERE _rn = 1
)
"""

# Stored rows (repeats included) with the parsed event time.
STORED_CTE = r"""
stored AS (
  SELECT *,
    CASE
      WHEN regexp_matches(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
        THEN try_strptime(_t, '%Y-%m-%dT%H:%M:%SZ')
      WHEN regexp_matches(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        THEN try_strptime(_t, '%Y-%m-%d %H:%M:%S')
    END AS event_time
  FROM (SELECT *, regexp_replace(transaction_start_time, '^\s+|\s+$', '', 'g') AS _t FROM transactions)
)
"""


def event_time_sql(text_col: str) -> str:
    """DuckDB expression parsing a transaction time text as in the jobs."""
    t = f"regexp_replace({text_col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z$') "
            f"THEN try_strptime({t}, '%Y-%m-%dT%H:%M:%SZ') "
            f"WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
            f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END")
