"""Reference SQL (DuckDB dialect) stating what the holdout split returns.

Tests run it over the same parquet tables and compare it with the job.
"""

from kestrel.plans.features_sql import CURRENT_APPLICATIONS_CTE

# Current applications in (applied_at, row_id) order: the first floor(0.8 n) train, the rest holdout.
HOLDOUT_SPLIT_SQL = "WITH " + CURRENT_APPLICATIONS_CTE + """,
r AS (SELECT row_id, applied_at, row_number() OVER (ORDER BY applied_at, row_id) AS rn, count(*) OVER () AS n
      FROM cur)
SELECT row_id, applied_at, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'holdout' END AS split FROM r"""
