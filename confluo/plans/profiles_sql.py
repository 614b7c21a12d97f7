"""DuckDB SQL stating the result of the bank scorecard."""

from confluo.plans.complaints_sql import CURRENT_CTE

BANK_SCORECARD = CURRENT_CTE + """,
dim_first AS (
  SELECT bank_id, bank_name, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY bank_name ORDER BY bank_id) AS rn
    FROM bank_dimension WHERE bank_name IS NOT NULL) WHERE rn = 1),
per AS (
  SELECT institution_clean, p, sum(total_complaints) AS t, sum(upheld) AS u
  FROM complaint_current JOIN periods ON year = py AND quarter_no = pq
  GROUP BY institution_clean, p),
latest AS (
  SELECT per.institution_clean, 'y' || py || 'q' || pq AS latest_period, t, u
  FROM per JOIN periods USING (p)
  WHERE p = (SELECT max(p) FROM per x WHERE x.institution_clean = per.institution_clean)),
emp AS (
  SELECT name, avg(rating_overall) AS r, count(*) AS n FROM employers_curr WHERE name IS NOT NULL GROUP BY name)
SELECT d.bank_id, d.bank_name, d.segment, latest.latest_period, latest.t AS latest_total_complaints,
       latest.u AS latest_upheld, emp.r AS rating_overall, coalesce(emp.n, 0) AS employer_rows
FROM dim_first d
LEFT JOIN latest ON latest.institution_clean = d.bank_name
LEFT JOIN emp ON emp.name = d.bank_name
"""
