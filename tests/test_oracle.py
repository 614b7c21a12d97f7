"""Each query against a DuckDB statement of its result, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from confluo.plans import (banks, banks_sql, complaints, complaints_sql, employers, employers_sql, layered,
                           profiles, profiles_sql, queue, queue_sql)
from oracle import assert_same

CASES = [
    (complaints.complaints_typed, complaints_sql.COMPLAINTS_TYPED),
    (complaints.complaint_current, complaints_sql.COMPLAINT_CURRENT),
    (complaints.ingest_counts_by_file, complaints_sql.INGEST_COUNTS_BY_FILE),
    (complaints.distinct_complaint_rows, complaints_sql.DISTINCT_COMPLAINT_ROWS),
    (complaints.complaints_with_tax_id, complaints_sql.COMPLAINTS_WITH_TAX_ID),
    (complaints.encode_complaint_lines, complaints_sql.ENCODE_COMPLAINT_LINES),
    (layered.trusted_complaints, complaints_sql.TRUSTED_COMPLAINTS),
    (complaints.complaint_consistency_check, complaints_sql.COMPLAINT_CONSISTENCY_CHECK),
    (complaints.institution_quarter_change, complaints_sql.INSTITUTION_QUARTER_CHANGE),
    (complaints.top_index_per_period, complaints_sql.TOP_INDEX_PER_PERIOD),
    (complaints.complaint_rank_in_category, complaints_sql.COMPLAINT_RANK_IN_CATEGORY),
    (complaints.complaints_by_segment, complaints_sql.COMPLAINTS_BY_SEGMENT),
    (complaints.complaint_category_year_totals, complaints_sql.COMPLAINT_CATEGORY_YEAR_TOTALS),
    (complaints.complaint_kind_changes, complaints_sql.COMPLAINT_KIND_CHANGES),
    (complaints.institution_coverage_gaps, complaints_sql.INSTITUTION_COVERAGE_GAPS),
    (complaints.complaints_pivot_all_periods, complaints_sql.COMPLAINTS_PIVOT_ALL_PERIODS),
    (complaints.complaints_unknown_tax_id, complaints_sql.COMPLAINTS_UNKNOWN_TAX_ID),
    (complaints.complaint_quarters_wide, complaints_sql.COMPLAINT_QUARTERS_WIDE),
    (complaints.complaints_partitioned_store, complaints_sql.COMPLAINTS_PARTITIONED_STORE),
    (banks.banks_clean, banks_sql.BANKS_CLEAN),
    (banks.bank_legal_forms, banks_sql.BANK_LEGAL_FORMS),
    (banks.trusted_banks, banks_sql.TRUSTED_BANKS),
    (banks.dimension_first_per_name, banks_sql.DIMENSION_FIRST_PER_NAME),
    (banks.dimension_duplicate_names, banks_sql.DIMENSION_DUPLICATE_NAMES),
    (banks.tax_id_conflicts, banks_sql.TAX_ID_CONFLICTS),
    (banks.registry_file_overlap, banks_sql.REGISTRY_FILE_OVERLAP),
    (banks.registry_dimension_reconcile, banks_sql.REGISTRY_DIMENSION_RECONCILE),
    (employers.employer_diff, employers_sql.EMPLOYER_DIFF),
    (employers.employer_changes, employers_sql.EMPLOYER_CHANGES),
    (employers.employer_key_check, employers_sql.EMPLOYER_KEY_CHECK),
    (employers.employer_change_fields, employers_sql.EMPLOYER_CHANGE_FIELDS),
    (employers.employer_rating_by_segment, employers_sql.EMPLOYER_RATING_BY_SEGMENT),
    (employers.employers_unknown_bank, employers_sql.EMPLOYERS_UNKNOWN_BANK),
    (employers.banks_without_ratings, employers_sql.BANKS_WITHOUT_RATINGS),
    (employers.bank_employer_join, employers_sql.BANK_EMPLOYER_JOIN),
    (layered.trusted_employers, employers_sql.TRUSTED_EMPLOYERS),
    (layered.layered_delivery, employers_sql.LAYERED_DELIVERY),
    (queue.queue_data_lines, queue_sql.QUEUE_DATA_LINES),
    (queue.queue_institution_field, queue_sql.QUEUE_INSTITUTION_FIELD),
    (queue.queue_redelivery_report, queue_sql.QUEUE_REDELIVERY_REPORT),
    (profiles.bank_scorecard, profiles_sql.BANK_SCORECARD),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, scale, query, sql):
    base = os.path.join(tables, scale)
    assert_same(query(spark, base), sql, base)
