"""DuckDB SQL stating the results of the complaint jobs, over the raw tables.

Used by the tests as an independent statement of each result. The shared
CTEs spell out the typing rules once: trim white space (blank is null),
integers, decimal point, decimal comma (with dot grouping for the SCR
clients of 2021 Q2, 2021 Q3 and 2023 Q1), and the cleaned name.
"""

# Trimmed text, blank as null.
_T = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def _t(c: str) -> str:
    return _T.format(c=c)


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _double(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _comma(x: str, grouping: bool) -> str:
    plain = (f"WHEN regexp_full_match({x}, '[+-]?([0-9]+,?[0-9]*|,[0-9]+)') "
             f"THEN TRY_CAST(replace({x}, ',', '.') AS DOUBLE)")
    grouped = (f" WHEN regexp_full_match({x}, '[+-]?[0-9]{{1,3}}(\\.[0-9]{{3}})+(,[0-9]*)?') "
               f"THEN TRY_CAST(replace(replace({x}, '.', ''), ',', '.') AS DOUBLE)") if grouping else ""
    return f"CASE {plain}{grouped} END"


_TYPED_BODY = f"""
raw_t AS (
  SELECT source_file, loaded_at,
         {_t('year')} AS y, {_t('quarter')} AS q, {_t('category')} AS category, {_t('kind')} AS kind,
         {_t('institution_tax_id')} AS institution_tax_id, {_t('institution')} AS institution,
         {_t('complaint_index')} AS ci, {_t('upheld')} AS up, {_t('regulated_other')} AS ro,
         {_t('unregulated')} AS un, {_t('total_complaints')} AS tc, {_t('total_clients')} AS tcl,
         {_t('ccs_clients')} AS ccs, {_t('scr_clients')} AS scr
  FROM complaint_reports
),
typed0 AS (
  SELECT source_file, loaded_at, {_long('y')} AS year,
         CASE WHEN regexp_matches(q, '^[0-9]') THEN CAST(substr(q, 1, 1) AS INTEGER) END AS quarter_no,
         category, kind, institution_tax_id, institution,
         nullif(regexp_replace(replace(institution, ' (conglomerado)', ''), '^\\s+|\\s+$', '', 'g'), '')
           AS institution_clean,
         {_comma('ci', False)} AS complaint_index,
         {_long('up')} AS upheld, {_long('ro')} AS regulated_other, {_long('un')} AS unregulated,
         {_long('tc')} AS total_complaints,
         coalesce({_long('tcl')}, CAST(trunc({_double('tcl')}) AS BIGINT)) AS total_clients,
         {_double('ccs')} AS ccs_clients, scr
  FROM raw_t
),
complaints_typed AS (
  SELECT source_file, loaded_at, year, quarter_no, category, kind, institution_tax_id, institution,
         institution_clean, complaint_index, upheld, regulated_other, unregulated, total_complaints,
         total_clients, ccs_clients,
         CASE WHEN (year = 2021 AND quarter_no IN (2, 3)) OR (year = 2023 AND quarter_no = 1)
              THEN {_comma('scr', True)} ELSE {_double('scr')} END AS scr_clients
  FROM typed0
)"""

TYPED_CTE = "WITH " + _TYPED_BODY

_CURRENT_BODY = _TYPED_BODY + """,
complaint_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY year, quarter_no, kind, institution_clean, institution_tax_id
      ORDER BY loaded_at DESC NULLS LAST, upheld DESC NULLS LAST, regulated_other DESC NULLS LAST,
               unregulated DESC NULLS LAST, total_complaints DESC NULLS LAST, total_clients DESC NULLS LAST,
               ccs_clients DESC NULLS LAST, scr_clients DESC NULLS LAST, complaint_index DESC NULLS LAST,
               category DESC NULLS LAST, source_file DESC NULLS LAST, institution DESC NULLS LAST) AS rn
    FROM complaints_typed WHERE institution_clean IS NOT NULL) WHERE rn = 1
),
periods AS (
  SELECT * FROM (VALUES
    (0, 2020, 1), (1, 2020, 2), (2, 2020, 3), (3, 2020, 4), (4, 2021, 1), (5, 2021, 2), (6, 2021, 3),
    (7, 2021, 4), (8, 2022, 1), (9, 2022, 3), (10, 2022, 4), (11, 2023, 1), (12, 2023, 2), (13, 2023, 3),
    (14, 2023, 4)) AS p(p, py, pq)
)"""

CURRENT_CTE = "WITH " + _CURRENT_BODY

COMPLAINTS_TYPED = TYPED_CTE + "\nSELECT * FROM complaints_typed"

COMPLAINT_CURRENT = CURRENT_CTE + "\nSELECT * FROM complaint_current"

INGEST_COUNTS_BY_FILE = """
SELECT source_file, count(*) AS rows, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM complaint_reports GROUP BY source_file
"""

DISTINCT_COMPLAINT_ROWS = """
SELECT year, quarter, category, kind, institution_tax_id, institution, complaint_index, upheld,
       regulated_other, unregulated, total_complaints, total_clients, ccs_clients, scr_clients,
       count(*) AS copies
FROM complaint_reports
GROUP BY ALL
"""

COMPLAINTS_WITH_TAX_ID = "SELECT * FROM complaint_reports WHERE institution_tax_id IS NOT NULL"

ENCODE_COMPLAINT_LINES = """
SELECT source_file,
       concat_ws(';', coalesce(year, ''), coalesce(quarter, ''), coalesce(category, ''), coalesce(kind, ''),
                 coalesce(institution_tax_id, ''), coalesce(institution, ''), coalesce(complaint_index, ''),
                 coalesce(upheld, ''), coalesce(regulated_other, ''), coalesce(unregulated, ''),
                 coalesce(total_complaints, ''), coalesce(total_clients, ''), coalesce(ccs_clients, ''),
                 coalesce(scr_clients, '')) AS line
FROM complaint_reports
"""

TRUSTED_COMPLAINTS = """
SELECT year, quarter, category, kind, institution_tax_id AS tax_id, institution, complaint_index, upheld,
       regulated_other, unregulated, total_complaints, total_clients, ccs_clients, scr_clients
FROM complaint_reports WHERE institution_tax_id IS NOT NULL
"""

COMPLAINT_CONSISTENCY_CHECK = TYPED_CTE + """
SELECT source_file, year, quarter_no, institution, 'total_mismatch' AS rule,
       CAST(upheld + regulated_other + unregulated AS DOUBLE) AS expected, CAST(total_complaints AS DOUBLE) AS actual
FROM complaints_typed
WHERE upheld IS NOT NULL AND regulated_other IS NOT NULL AND unregulated IS NOT NULL
  AND total_complaints IS NOT NULL AND total_complaints <> upheld + regulated_other + unregulated
UNION ALL
SELECT source_file, year, quarter_no, institution, 'index_mismatch',
       1000000.0 * upheld / total_clients, complaint_index
FROM complaints_typed
WHERE complaint_index IS NOT NULL AND upheld IS NOT NULL AND total_clients IS NOT NULL AND total_clients > 0
  AND abs(complaint_index - 1000000.0 * upheld / total_clients) > 0.01
"""

INSTITUTION_QUARTER_CHANGE = CURRENT_CTE + """,
totals AS (
  SELECT institution_clean, p, year, quarter_no, sum(total_complaints) AS total
  FROM complaint_current JOIN periods ON year = py AND quarter_no = pq
  GROUP BY institution_clean, p, year, quarter_no
)
SELECT a.institution_clean, a.year, a.quarter_no, a.total, b.total AS previous_total, a.total - b.total AS change
FROM totals a LEFT JOIN totals b ON a.institution_clean = b.institution_clean AND b.p = a.p - 1
"""

TOP_INDEX_PER_PERIOD = CURRENT_CTE + """
SELECT year, quarter_no, category, rank, institution_clean, kind, institution_tax_id, complaint_index FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, quarter_no, category
      ORDER BY complaint_index DESC, institution_clean ASC NULLS LAST, kind ASC NULLS LAST,
               institution_tax_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM complaint_current WHERE complaint_index IS NOT NULL AND institution_clean IS NOT NULL)
WHERE rank <= 10
"""

COMPLAINT_RANK_IN_CATEGORY = CURRENT_CTE + """
SELECT year, quarter_no, kind, institution_clean, institution_tax_id, category, complaint_index,
       CAST(dense_rank() OVER (PARTITION BY year, quarter_no, category ORDER BY complaint_index DESC) AS INTEGER)
         AS rank
FROM complaint_current WHERE complaint_index IS NOT NULL
"""

_BANKS_CLEAN = """
banks_clean AS (
  SELECT segment, tax_id, regexp_replace(replace(name, ' - PRUDENCIAL', ''), '^\\s+|\\s+$', '', 'g') AS name
  FROM bank_registry
)"""

COMPLAINTS_BY_SEGMENT = CURRENT_CTE + "," + _BANKS_CLEAN + """,
seg AS (SELECT name, min(segment) AS segment FROM banks_clean WHERE name IS NOT NULL GROUP BY name)
SELECT segment, year, quarter_no, count(DISTINCT institution_clean) AS institutions, sum(upheld) AS upheld,
       sum(total_complaints) AS total_complaints, sum(total_clients) AS total_clients
FROM complaint_current c LEFT JOIN seg ON c.institution_clean = seg.name
GROUP BY segment, year, quarter_no
"""

COMPLAINT_CATEGORY_YEAR_TOTALS = CURRENT_CTE + """
SELECT year, category, kind, CAST(count(DISTINCT quarter_no) AS INTEGER) AS quarters,
       count(DISTINCT institution_clean) AS institutions, sum(upheld) AS upheld, sum(unregulated) AS unregulated,
       sum(total_complaints) AS total_complaints
FROM complaint_current GROUP BY year, category, kind
"""

COMPLAINT_KIND_CHANGES = CURRENT_CTE + """
SELECT institution_clean, list_sort(list(DISTINCT kind) FILTER (WHERE kind IS NOT NULL)) AS kinds,
       count(DISTINCT (year, quarter_no)) AS periods
FROM complaint_current GROUP BY institution_clean
HAVING count(DISTINCT kind) > 1
"""

INSTITUTION_COVERAGE_GAPS = CURRENT_CTE + """,
present AS (
  SELECT DISTINCT institution_clean, p FROM complaint_current JOIN periods ON year = py AND quarter_no = pq
),
labels AS (SELECT p, 'y' || py || 'q' || pq AS label FROM periods),
names AS (SELECT DISTINCT institution_clean FROM complaint_current),
span AS (SELECT n.institution_clean, count(p) AS n, min(p) AS lo, max(p) AS hi
         FROM names n LEFT JOIN present x ON n.institution_clean IS NOT DISTINCT FROM x.institution_clean
         GROUP BY n.institution_clean)
SELECT s.institution_clean, CAST(s.n AS INTEGER) AS periods_present,
       (SELECT label FROM labels WHERE p = s.lo) AS first_period,
       (SELECT label FROM labels WHERE p = s.hi) AS last_period,
       coalesce((SELECT list(l.label ORDER BY l.p) FROM labels l
                 WHERE l.p > s.lo AND l.p < s.hi
                   AND NOT EXISTS (SELECT 1 FROM present x WHERE x.institution_clean = s.institution_clean
                                   AND x.p = l.p)), []) AS missing
FROM span s
"""

COMPLAINTS_PIVOT_ALL_PERIODS = CURRENT_CTE + """
SELECT institution_clean,
""" + ",\n".join(
    f"  sum(total_complaints) FILTER (WHERE year = {y} AND quarter_no = {q}) AS y{y}q{q}_total_complaints"
    for y in range(2020, 2024) for q in range(1, 5) if (y, q) != (2022, 2)) + """
FROM complaint_current GROUP BY institution_clean
"""

_NORM_TAX = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]+') AND length(trim({c})) < 8 "
             "THEN lpad(trim({c}), 8, '0') ELSE trim({c}) END")

COMPLAINTS_UNKNOWN_TAX_ID = TYPED_CTE + f""",
reg AS (SELECT DISTINCT {_NORM_TAX.format(c='tax_id')} AS tax_id FROM bank_registry WHERE tax_id IS NOT NULL)
SELECT tax_id, institution_clean, count(*) AS rows FROM (
  SELECT {_NORM_TAX.format(c='institution_tax_id')} AS tax_id, institution_clean
  FROM complaints_typed WHERE institution_tax_id IS NOT NULL) c
WHERE tax_id NOT IN (SELECT tax_id FROM reg)
GROUP BY tax_id, institution_clean
"""

_WIDE = [(2021, 1), (2021, 2), (2021, 3), (2021, 4), (2022, 1), (2022, 3), (2022, 4)]
_MEASURES = ["upheld", "regulated_other", "unregulated", "total_complaints", "total_clients",
             "ccs_clients", "scr_clients"]


def _wide_sql() -> str:
    slices = ",\n".join(
        f"q{i} AS (SELECT * FROM complaints_typed WHERE year = {y} AND quarter_no = {q} AND institution IS NOT NULL)"
        for i, (y, q) in enumerate(_WIDE))
    joins = " ".join(f"JOIN q{i} ON q{i}.institution = q0.institution" for i in range(1, len(_WIDE)))
    measures = ", ".join(f"q{i}.{m} AS y{y}q{q}_{m}" for i, (y, q) in enumerate(_WIDE) for m in _MEASURES)
    return (TYPED_CTE + ",\n" + slices + "\nSELECT nullif(regexp_replace(replace(q0.institution, ' (conglomerado)', ''),"
            " '^\\s+|\\s+$', '', 'g'), '') AS institution, q0.category, q0.kind, q0.institution_tax_id, "
            "q0.complaint_index, " + measures + "\nFROM q0 " + joins)


COMPLAINT_QUARTERS_WIDE = _wide_sql()

COMPLAINTS_PARTITIONED_STORE = COMPLAINTS_TYPED
