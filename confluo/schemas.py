"""Dataset definitions: column names and the drifting headers that map onto them."""

from __future__ import annotations

# The 14 fields of a complaint record, in file order.
COMPLAINT_FIELDS = [
    "year", "quarter", "category", "kind", "institution_tax_id", "institution",
    "complaint_index", "upheld", "regulated_other", "unregulated", "total_complaints",
    "total_clients", "ccs_clients", "scr_clients",
]

# The complaint file header, in the same order as COMPLAINT_FIELDS (en dashes).
COMPLAINT_HEADER = [
    "Ano",
    "Trimestre",
    "Categoria",
    "Tipo",
    "CNPJ IF",
    "Instituição financeira",
    "Índice",
    "Quantidade de reclamações reguladas procedentes",
    "Quantidade de reclamações reguladas - outras",
    "Quantidade de reclamações não reguladas",
    "Quantidade total de reclamações",
    "Quantidade total de clientes – CCS e SCR",
    "Quantidade de clientes – CCS",
    "Quantidade de clientes – SCR",
]

COMPLAINT_COUNTS = ["upheld", "regulated_other", "unregulated", "total_complaints"]

# Typed complaint record, as produced by plans.complaints.type_complaints.
TYPED_COMPLAINT_COLUMNS = [
    "year", "quarter_no", "category", "kind", "institution_tax_id", "institution",
    "institution_clean", "complaint_index", "upheld", "regulated_other", "unregulated",
    "total_complaints", "total_clients", "ccs_clients", "scr_clients",
]

# Quarters whose SCR client counts use a decimal comma (with dot grouping).
SCR_DECIMAL_COMMA_PERIODS = [(2021, 2), (2021, 3), (2023, 1)]

# The 22 columns of an employer rating snapshot.
EMPLOYER_COLUMNS = [
    "employer_name", "reviews_count", "culture_count", "salaries_count", "benefits_count",
    "website", "headquarters", "founded", "industry", "revenue", "url",
    "rating_overall", "rating_culture", "rating_diversity", "rating_work_life",
    "rating_leadership", "rating_pay", "rating_career", "recommend_pct", "outlook_pct",
    "name", "match_percent",
]
# Key of the snapshot diff, and the values it compares.
EMPLOYER_KEY = ["employer_name", "name"]
EMPLOYER_COMPARED = [
    "reviews_count", "culture_count", "salaries_count", "benefits_count",
    "recommend_pct", "outlook_pct", "match_percent",
]

BANK_COLUMNS = ["segment", "tax_id", "name"]
DIMENSION_COLUMNS = ["bank_id", "bank_name", "segment", "tax_id", "created_at"]

# The 17 columns of the queue enrichment CSV: complaint header, then the bank's.
QUEUE_CSV_HEADER = COMPLAINT_HEADER + ["Segmento", "CNPJ", "Nome"]
