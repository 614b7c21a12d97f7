"""DuckDB SQL stating the results of the bank registry and dimension jobs."""

BANKS_CLEAN = """
SELECT segment, tax_id, regexp_replace(replace(name, ' - PRUDENCIAL', ''), '^\\s+|\\s+$', '', 'g') AS name
FROM bank_registry
"""

BANK_LEGAL_FORMS = f"""
SELECT *, regexp_replace(name, ' (S[./]A|LTDA)[.]?$', '') AS short_name,
       CASE WHEN regexp_matches(name, ' S[./]A[.]?$') THEN 'S.A.'
            WHEN regexp_matches(name, ' LTDA[.]?$') THEN 'LTDA.' END AS legal_form
FROM ({BANKS_CLEAN})
"""

TRUSTED_BANKS = """
SELECT segment, tax_id, replace(name, ' - PRUDENCIAL', '') AS name FROM bank_registry WHERE source_file LIKE '%.csv'
UNION ALL
SELECT segment, tax_id, replace(name, ' - PRUDENCIAL', '') AS name FROM bank_registry WHERE source_file LIKE '%.tsv'
"""

DIMENSION_FIRST_PER_NAME = """
SELECT bank_id, bank_name, segment, tax_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY bank_name ORDER BY bank_id) AS rn
  FROM bank_dimension WHERE bank_name IS NOT NULL) WHERE rn = 1
"""

DIMENSION_DUPLICATE_NAMES = """
SELECT bank_name, count(*) AS rows, list_sort(list(bank_id)) AS bank_ids,
       list_sort(list(DISTINCT segment) FILTER (WHERE segment IS NOT NULL)) AS segments
FROM bank_dimension WHERE bank_name IS NOT NULL
GROUP BY bank_name HAVING count(*) > 1
"""

_NORM_TAX = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]+') AND length(trim({c})) < 8 "
             "THEN lpad(trim({c}), 8, '0') ELSE trim({c}) END")

TAX_ID_CONFLICTS = f"""
WITH b AS (
  SELECT DISTINCT {_NORM_TAX.format(c='tax_id')} AS tax_id,
         regexp_replace(replace(name, ' - PRUDENCIAL', ''), '^\\s+|\\s+$', '', 'g') AS name
  FROM bank_registry WHERE tax_id IS NOT NULL AND name IS NOT NULL)
SELECT tax_id, count(*) AS n, list_sort(list(name)) AS names FROM b GROUP BY tax_id HAVING count(*) > 1
"""

REGISTRY_FILE_OVERLAP = """
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS batch, tax_id, name,
       count(*) FILTER (WHERE source_file LIKE '%.csv') AS csv_rows,
       count(*) FILTER (WHERE source_file LIKE '%.tsv') AS tsv_rows
FROM bank_registry WHERE tax_id IS NOT NULL AND name IS NOT NULL
GROUP BY ALL
HAVING csv_rows > 0 AND tsv_rows > 0
"""

REGISTRY_DIMENSION_RECONCILE = f"""
WITH r AS (SELECT {_NORM_TAX.format(c='tax_id')} AS tax_id,
                  regexp_replace(replace(name, ' - PRUDENCIAL', ''), '^\\s+|\\s+$', '', 'g') AS name
           FROM bank_registry WHERE tax_id IS NOT NULL),
d AS (SELECT {_NORM_TAX.format(c='tax_id')} AS tax_id, bank_name AS name FROM bank_dimension WHERE tax_id IS NOT NULL),
ids AS (SELECT tax_id FROM r UNION SELECT tax_id FROM d)
SELECT tax_id,
       tax_id IN (SELECT tax_id FROM r) AS in_registry,
       tax_id IN (SELECT tax_id FROM d) AS in_dimension,
       CASE WHEN tax_id IN (SELECT tax_id FROM r) AND tax_id IN (SELECT tax_id FROM d)
            THEN EXISTS (SELECT 1 FROM r JOIN d ON r.tax_id = d.tax_id AND r.name = d.name WHERE r.tax_id = ids.tax_id)
       END AS same_name
FROM ids
"""
