"""DuckDB SQL stating the results of the employer snapshot jobs and the layered delivery."""

_COLS = ("employer_name, reviews_count, culture_count, salaries_count, benefits_count, website, headquarters, "
         "founded, industry, revenue, url, rating_overall, rating_culture, rating_diversity, rating_work_life, "
         "rating_leadership, rating_pay, rating_career, recommend_pct, outlook_pct, name, match_percent")
_COMPARED = ["reviews_count", "culture_count", "salaries_count", "benefits_count", "recommend_pct",
             "outlook_pct", "match_percent"]

_DIFF_CTE = f"""
WITH dup AS (SELECT employer_name, name FROM employers_prev GROUP BY ALL HAVING count(*) > 1
             UNION SELECT employer_name, name FROM employers_curr GROUP BY ALL HAVING count(*) > 1),
p AS (SELECT * FROM employers_prev e WHERE NOT EXISTS (SELECT 1 FROM dup WHERE
        dup.employer_name IS NOT DISTINCT FROM e.employer_name AND dup.name IS NOT DISTINCT FROM e.name)),
c AS (SELECT * FROM employers_curr e WHERE NOT EXISTS (SELECT 1 FROM dup WHERE
        dup.employer_name IS NOT DISTINCT FROM e.employer_name AND dup.name IS NOT DISTINCT FROM e.name)),
pk AS (SELECT *, 1 AS _in_p FROM p),
ck AS (SELECT *, 1 AS _in_c FROM c),
d AS (
  SELECT pk, ck,
         CASE WHEN pk._in_p IS NULL THEN 'new'
              WHEN ck._in_c IS NULL THEN 'deleted'
              WHEN {' AND '.join(f'pk.{x} IS NOT DISTINCT FROM ck.{x}' for x in _COMPARED)} THEN 'identical'
              ELSE 'changed' END AS flag
  FROM pk FULL OUTER JOIN ck
    ON pk.employer_name IS NOT DISTINCT FROM ck.employer_name AND pk.name IS NOT DISTINCT FROM ck.name)"""

EMPLOYER_DIFF = _DIFF_CTE + """
SELECT """ + ", ".join(
    f"CASE WHEN flag = 'deleted' THEN pk.{x} ELSE ck.{x} END AS {x}" for x in _COLS.split(", ")) + """, flag
FROM d
"""

EMPLOYER_CHANGES = f"SELECT * FROM ({EMPLOYER_DIFF}) WHERE flag <> 'identical'"

EMPLOYER_KEY_CHECK = """
SELECT 'prev' AS snapshot, employer_name, name, count(*) AS rows FROM employers_prev
GROUP BY employer_name, name HAVING count(*) > 1
UNION ALL
SELECT 'curr', employer_name, name, count(*) FROM employers_curr
GROUP BY employer_name, name HAVING count(*) > 1
"""

EMPLOYER_CHANGE_FIELDS = _DIFF_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT ck.employer_name, ck.name, '{x}' AS column_name, CAST(pk.{x} AS DOUBLE) AS old_value, "
    f"CAST(ck.{x} AS DOUBLE) AS new_value FROM d WHERE flag = 'changed' AND pk.{x} IS DISTINCT FROM ck.{x}"
    for x in _COMPARED)

_BANKS_CLEAN = """
banks_clean AS (
  SELECT segment, tax_id, regexp_replace(replace(name, ' - PRUDENCIAL', ''), '^\\s+|\\s+$', '', 'g') AS name
  FROM bank_registry)"""

EMPLOYER_RATING_BY_SEGMENT = "WITH" + _BANKS_CLEAN + """,
seg AS (SELECT name, min(segment) AS segment FROM banks_clean WHERE name IS NOT NULL GROUP BY name)
SELECT seg.segment, count(*) AS employers, avg(rating_overall) AS avg_rating_overall,
       avg(rating_pay) AS avg_rating_pay, avg(rating_career) AS avg_rating_career,
       avg(recommend_pct) AS avg_recommend_pct, avg(outlook_pct) AS avg_outlook_pct
FROM employers_curr e LEFT JOIN seg ON e.name = seg.name
GROUP BY seg.segment
"""

EMPLOYERS_UNKNOWN_BANK = "WITH" + _BANKS_CLEAN + """
SELECT employer_name, name, match_percent FROM employers_curr e
WHERE e.name IS NULL OR NOT EXISTS (SELECT 1 FROM banks_clean b WHERE b.name = e.name)
"""

BANKS_WITHOUT_RATINGS = "WITH" + _BANKS_CLEAN + """
SELECT DISTINCT segment, tax_id, name FROM banks_clean b
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employers_curr e WHERE e.name = b.name)
"""

BANK_EMPLOYER_JOIN = _DIFF_CTE + "," + _BANKS_CLEAN + """,
diff AS (SELECT """ + ", ".join(
    f"CASE WHEN flag = 'deleted' THEN pk.{x} ELSE ck.{x} END AS {x}" for x in _COLS.split(", ")) + """, flag FROM d)
SELECT b.segment, b.tax_id, b.name AS bank_name, """ + ", ".join(f"diff.{x}" for x in _COLS.split(", ")) + """, flag
FROM banks_clean b JOIN diff ON b.name = diff.name
"""

TRUSTED_EMPLOYERS = f"SELECT {_COLS} FROM employers_prev UNION ALL SELECT {_COLS} FROM employers_curr"

LAYERED_DELIVERY = f"""
WITH banks AS (
  SELECT segment, tax_id, replace(name, ' - PRUDENCIAL', '') AS name FROM bank_registry
  WHERE source_file LIKE '%.csv' OR source_file LIKE '%.tsv'),
emp AS (SELECT {_COLS} FROM employers_prev UNION ALL SELECT {_COLS} FROM employers_curr),
comp AS (SELECT institution_tax_id AS tax_id, year, quarter, category, kind, institution, complaint_index, upheld,
                regulated_other, unregulated, total_complaints, total_clients, ccs_clients, scr_clients
         FROM complaint_reports WHERE institution_tax_id IS NOT NULL),
j AS (SELECT DISTINCT c.tax_id, c.year, c.quarter, c.category, c.kind, c.institution, c.complaint_index, c.upheld,
             c.regulated_other, c.unregulated, c.total_complaints, c.total_clients, c.ccs_clients, c.scr_clients,
             b.name, b.segment, """ + ", ".join(f"e.{x}" for x in _COLS.split(", ") if x != "name") + """
      FROM comp c JOIN banks b ON c.tax_id = b.tax_id JOIN emp e ON b.name = e.name)
SELECT tax_id, year, quarter, category, kind, institution, complaint_index, upheld, regulated_other, unregulated,
       total_complaints, total_clients, trim(ccs_clients) AS ccs_clients, scr_clients, name, segment, """ + ", ".join(
    x for x in _COLS.split(", ") if x != "name") + """
FROM j
"""
