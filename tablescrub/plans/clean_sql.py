"""The cleaning rules written as DuckDB SQL, as an independent statement of
what the Spark jobs compute. Tests run these statements over the same tables
and compare results; the jobs never use them.

The whole-table statement assumes every date column passes its parse-rate
check (the tests confirm that separately), so date columns always come out
as dates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tablescrub.functions.category import BOROUGHS
from tablescrub.functions.dates import MAX_DATE, MIN_DATE, duckdb_parse_date_sql
from tablescrub.spec import BOROUGH, DATE, NUMERIC, TITLE, classify_column


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def title_v1_sql(x: str) -> str:
    return f"trim({x}, '?*- ')"


def title_v2_sql(x: str) -> str:
    return f"regexp_replace(trim(upper({x}), '#?*- '), '\\($', '')"


def name_norm_sql(x: str) -> str:
    return f"regexp_replace(replace(trim(upper({x}), '\"' || chr(10) || '%#?*- '), '\"', ''), '\\($', '')"


def borough_value_sql(x: str) -> str:
    v = f"coalesce(trim(upper({x}), ' '), '{BOROUGHS.sentinel}')"
    cases = " ".join(f"WHEN {v} = '{a}' THEN '{b}'" for a, b in BOROUGHS.aliases.items())
    return f"CASE {cases} ELSE {v} END"


def borough_keep_sql(v: str) -> str:
    allowed = ", ".join(f"'{a}'" for a in BOROUGHS.allowed)
    return f"coalesce({v} IN ({allowed}), false)"


def number_sql(x: str) -> str:
    return f"TRY_CAST({x} AS FLOAT)"


def date_sql(x: str) -> str:
    return duckdb_parse_date_sql(x)


def in_range_sql(d: str) -> str:
    return f"coalesce({d} BETWEEN DATE '{MIN_DATE}' AND DATE '{MAX_DATE}', false)"


def clean_table_sql(
    table: str,
    columns: Sequence[str],
    date_columns: Sequence[str] = (),
    overrides: Mapping[str, str] | None = None,
    title: str = "v2",
    on_null: str = "keep",
    source: str | None = None,
) -> str:
    """SELECT of the cleaned rows of ``table`` (or of the subquery
    ``source``): columns in order, each rewritten by its category's rule,
    rows kept only if every rule passes."""
    select, keeps = [], []
    for c in columns:
        x = q(c)
        k = classify_column(c, date_columns, overrides or {})
        if k == DATE:
            select.append(f"{date_sql(x)} AS {x}")
            ok = in_range_sql(date_sql(x))
            keeps.append(f"({x} IS NULL OR {ok})" if on_null == "keep" else ok)
        elif k == BOROUGH:
            select.append(f"{borough_value_sql(x)} AS {x}")
            keeps.append(borough_keep_sql(borough_value_sql(x)))
        elif k == NUMERIC:
            select.append(f"{number_sql(x)} AS {x}")
            keeps.append(f"coalesce({number_sql(x)} >= 0, false)")
        elif k == TITLE:
            rule = title_v2_sql if title == "v2" else title_v1_sql
            select.append(f"{rule(x)} AS {x}")
        else:
            select.append(x)
    where = " AND ".join(keeps) if keeps else "true"
    origin = f"({source}) AS src" if source else q(table)
    return f"SELECT {', '.join(select)} FROM {origin} WHERE {where}"


def replace_sql(table: str, columns: Sequence[str], replaced: Mapping[str, str], where: str | None = None) -> str:
    """SELECT of every column of ``table`` with some replaced by expressions."""
    cols = [f"{replaced[c]} AS {q(c)}" if c in replaced else q(c) for c in columns]
    tail = f" WHERE {where}" if where else ""
    return f"SELECT {', '.join(cols)} FROM {q(table)}{tail}"


def raw_kept_sql(
    table: str,
    columns: Sequence[str],
    date_columns: Sequence[str] = (),
    overrides: Mapping[str, str] | None = None,
    kept: bool = True,
) -> str:
    """SELECT of the raw rows of ``table`` that cleaning keeps (or drops)."""
    cleaned = clean_table_sql(table, columns, date_columns, overrides)
    where = cleaned.split(" WHERE ", 1)[1]
    cond = where if kept else f"NOT ({where})"
    return f"SELECT {', '.join(q(c) for c in columns)} FROM {q(table)} WHERE {cond}"


# Column lists of the city tables, in table order.
PAYROLL_COLUMNS = (
    "fiscal_year", "payroll_number", "agency_name", "last_name", "first_name", "mid_init",
    "agency_start_date", "work_location_borough", "title_description", "leave_status_as_of_june_30",
    "base_salary", "pay_basis", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid",
    "total_other_pay",
)
JOB_POSTINGS_COLUMNS = (
    "posting_id", "job_id", "agency", "posting_type", "number_of_positions", "business_title",
    "civil_service_title", "title_code_no", "level", "full_time_part_time_indicator",
    "salary_range_from", "salary_range_to", "salary_frequency", "work_location", "division_work_unit",
    "job_description", "hours_shift", "posting_date", "post_until", "posting_updated", "process_date",
)
SERVICE_REQUESTS_COLUMNS = (
    "RequestId", "CreatedDate", "ClosedDate", "CancelDate", "UpdatedDate", "CrewAssignedDate",
    "CrewCompletedDate", "Borough", "ComplaintType", "Descriptor", "Status", "IncidentAddress",
    "ZipCode", "Latitude", "Longitude", "CouncilDistrict", "LoadedAt",
)
INSPECTIONS_COLUMNS = (
    "INSPECTION_ID", "JOB_ID", "JOB_PROGRESS", "BORO_CODE", "BOROUGH", "BLOCK", "LOT", "HOUSE_NUMBER",
    "STREET_NAME", "ZIP_CODE", "LATITUDE", "LONGITUDE", "INSPECTION_TYPE", "RESULT", "INSPECTION_DATE",
    "APPROVED_DATE",
)
NONPROFITS_COLUMNS = (
    "OrganizationName", "EIN", "Address", "City", "State", "Postcode", "Borough", "CorporateStatus",
    "ContractAgency", "FiscalYear",
)
VENDOR_CONTRACTS_COLUMNS = (
    "contract_id", "agency", "vendor_name", "contract_start", "contract_end", "contract_amount",
    "hourly_rate", "procurement_method", "industry",
)

# Date columns and overrides of the shipped dataset specs.
PAYROLL_DATES = ("agency_start_date",)
JOB_POSTINGS_DATES = ("posting_date", "post_until", "posting_updated", "process_date")
JOB_POSTINGS_OVERRIDES = {"salary_frequency": "NONE", "hours_shift": "NONE"}
SERVICE_REQUESTS_DATES = ("CreatedDate", "ClosedDate", "CancelDate", "UpdatedDate", "CrewAssignedDate", "CrewCompletedDate")
INSPECTIONS_DATES = ("INSPECTION_DATE", "APPROVED_DATE")
NONPROFITS_OVERRIDES = {"CorporateStatus": "NONE"}
VENDOR_CONTRACTS_DATES = ("contract_start", "contract_end")
