"""Column lists, declared schemas and defaults for the wage and skills tables."""

from collections.abc import Iterable

DEFAULT_STATE = "md"
IMPORTANCE_SCALE = "im"
LEVEL_SCALE = "lv"
TOTAL_CODE = "00-0000"
NEXT_RELEASE_YEAR = 2025

# Wage sheet columns, in sheet order.
WAGE_MEASURES = (
    "tot_emp",
    "emp_prse",
    "jobs_1000",
    "pct_total",
    "pct_rpt",
    "h_mean",
    "a_mean",
    "mean_prse",
    "h_pct10",
    "h_pct25",
    "h_median",
    "h_pct75",
    "h_pct90",
    "a_pct10",
    "a_pct25",
    "a_median",
    "a_pct75",
    "a_pct90",
)
WAGE_COLUMNS = (
    "area",
    "area_title",
    "prim_state",
    "naics",
    "own_code",
    "occ_code",
    "occ_title",
    "o_group",
    *WAGE_MEASURES,
    "annual",
    "hourly",
    "footnote",
)

# Skills sheet columns, in sheet order.
SKILL_MEASURES = (
    "data_value",
    "sample_n",
    "standard_error",
    "lower_ci_bound",
    "upper_ci_bound",
)
SKILL_COLUMNS = (
    "onet_soc_code",
    "title",
    "element_id",
    "element_name",
    "scale_id",
    "scale_name",
    *SKILL_MEASURES,
    "recommend_suppress",
    "not_relevant",
    "rating_date",
    "domain_source",
)

MEASURES = (*WAGE_MEASURES, *SKILL_MEASURES)

# Curated wage table columns, in table order.
ANNUAL_WAGES = ("a_mean", "a_median", "a_pct10", "a_pct25", "a_pct75", "a_pct90")
HOURLY_WAGES = ("h_mean", "h_median", "h_pct10", "h_pct25", "h_pct75", "h_pct90")
CURATED_WAGE_COLUMNS = (
    "occ_code",
    "occ_title",
    "prim_state",
    "tot_emp",
    "jobs_1000",
    "mean_prse",
    "emp_prse",
    *ANNUAL_WAGES,
    *HOURLY_WAGES,
    "annual",
    "hourly",
    "pct_total",
    "pct_rpt",
)

# Wage sheet columns present in the next annual release, in that release's order.
RELEASE_COLUMNS = (
    "area",
    "prim_state",
    "naics",
    "occ_code",
    "occ_title",
    "o_group",
    "tot_emp",
    "emp_prse",
    "h_mean",
    "a_mean",
    "mean_prse",
    "h_median",
    "a_median",
    "annual",
    "hourly",
)

# Natural keys for wage estimates and skill ratings. The source sheets do not enforce either key.
ESTIMATE_KEY = ("area", "naics", "occ_code")
ESTIMATE_VALUES = ("prim_state", "tot_emp", "a_mean", "h_mean")
RATING_KEY = ("onet_soc_code", "element_id", "scale_id")


def text_schema(columns: Iterable[str]) -> str:
    """Build an all-string DDL schema, so that codes keep their leading zeros."""
    return ", ".join(f"`{column}` string" for column in columns)


_LANDED_FILE = "file_id bigint, file_name string, landed_at timestamp"

INPUT_SCHEMAS = {
    "wage_estimates": text_schema(WAGE_COLUMNS),
    "skill_ratings": text_schema(SKILL_COLUMNS),
    "next_wage_estimates": f"{text_schema(RELEASE_COLUMNS)}, release_year int",
    "code_crosswalk": text_schema(("old_code", "old_title", "new_code", "new_title")),
    "related_occupations": text_schema(
        ("onet_soc_code", "title", "related_code", "related_title", "tier")
    ),
    "wage_revisions": "revision_id bigint, revised_at timestamp, received_at timestamp, withdrawn boolean, "
    + text_schema((*ESTIMATE_KEY, *ESTIMATE_VALUES, "reason")),
    "wage_archives": f"{_LANDED_FILE}, content binary",
    "skill_workbooks": f"{_LANDED_FILE}, content binary",
    "wage_csv_files": f"{_LANDED_FILE}, content string",
    "skill_text_files": f"{_LANDED_FILE}, content string",
    "wage_pages": "page_id bigint, url string, fetched_at timestamp, html string",
}

# Merge keys for the warehouse tables that support upserts, indexed by (layer, name).
TABLE_KEYS = {
    ("curated", "estimates"): ESTIMATE_KEY,
    ("curated", "latest_revisions"): ESTIMATE_KEY,
    ("curated", "weighted_wages"): ("occ_code",),
    ("curated", "running_weighted_wages"): ("occ_code",),
    ("curated", "area_wages"): ("area",),
    ("curated", "current_ratings"): RATING_KEY,
    ("audit", "feed_health"): ("revised_day", "prim_state"),
    ("rejected", "wage_revisions"): ("revision_id",),
    ("rejected", "appended_files"): ("file_id",),
    ("rejected", "area_archives"): ("file_id",),
    ("rejected", "rating_workbooks"): ("file_id",),
    ("rejected", "rating_rows"): ("file_id",),
}

# In these tables, a row that matches the condition is a tombstone marking its key as deleted.
TOMBSTONE_CONDITIONS = {
    ("curated", "estimates"): "withdrawn",
    ("curated", "latest_revisions"): "withdrawn",
    ("curated", "weighted_wages"): "estimates IS NULL",
}
