"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wagemill.plans import refresh
from wagemill.plans.analysis import (
    careers,
    occupations,
    percentiles,
    releases,
    skills,
    wages,
)
from wagemill.plans.curation import exports, layers, sheets
from wagemill.plans.ingest import pages, text_files, workbooks
from wagemill.plans.maintenance import deliveries, revisions
from wagemill.plans.models import skill_models, wage_models
from wagemill.plans.profiling import estimates, exploration, profiles
from wagemill.plans.quality import checks, drift, plausibility, quarantine
from wagemill.plans.reporting import deliveries as delivery_reports
from wagemill.plans.reporting import reports, views
from wagemill.streaming import revisions as revision_streams
from wagemill.streaming import wages as wage_streams

_JOBS = (
    refresh.full_refresh,
    workbooks.load_raw_wages,
    workbooks.load_raw_skills,
    workbooks.archive_manifest,
    workbooks.workbook_header_map,
    workbooks.landed_file_audit,
    workbooks.workbook_column_drift,
    text_files.scan_csv_selected,
    text_files.scan_delimited_skills,
    text_files.infer_csv_types,
    pages.scan_html_tables,
    pages.load_html_wages,
    layers.curated_wages,
    layers.curated_skills,
    sheets.profile_and_curate_sheets,
    layers.rename_skill_columns,
    layers.filter_wages,
    exports.csv_roundtrip,
    exports.database_roundtrip,
    exports.publish_views_to_database,
    views.state_avg_per_child,
    views.skills_with_parent_wage,
    views.weighted_wage_per_child,
    views.state_vs_weighted,
    reports.wage_by_major_group,
    reports.top_codes_by_wage,
    reports.wage_insights,
    reports.report_bundle,
    delivery_reports.report_after_deliveries,
    reports.major_group_wages_by_state,
    reports.top_codes_by_state,
    profiles.profile_raw_layer,
    profiles.profile_overview,
    profiles.profile_sample,
    profiles.profile_top_values,
    profiles.profile_text,
    profiles.profile_words,
    profiles.profile_alerts,
    profiles.profile_missing_patterns,
    profiles.profile_numeric,
    profiles.profile_quantiles,
    profiles.profile_histogram,
    profiles.profile_correlations,
    profiles.profile_rank_correlations,
    exploration.profile_extreme_values,
    exploration.profile_characters,
    exploration.profile_missing_correlations,
    exploration.profile_associations,
    estimates.approx_distinct_counts,
    estimates.approx_frequent_values,
    estimates.approx_wage_quantiles,
    estimates.stratified_wage_sample,
    checks.check_duplicate_rows,
    checks.check_duplicate_keys,
    checks.check_code_format,
    checks.check_non_numeric,
    checks.check_join_coverage,
    checks.check_title_conflicts,
    checks.check_wage_outliers,
    checks.cleaning_audit,
    plausibility.check_wage_consistency,
    plausibility.check_rating_consistency,
    drift.release_drift,
    quarantine.quarantine_wage_rows,
    occupations.code_hierarchy,
    occupations.collapse_to_grain,
    occupations.skills_keep_unmatched,
    occupations.closest_published_wage,
    wages.weighted_wage_bias,
    wages.employment_rollup,
    wages.state_wage_index,
    wages.location_quotients,
    percentiles.pooled_wage_percentiles,
    releases.wage_change_between_releases,
    releases.wage_growth_by_state,
    skills.current_skill_ratings,
    skills.top_skills_by_major_group,
    skills.skill_wage_premium,
    skills.state_skill_demand,
    careers.better_paid_moves,
    careers.skill_gaps_for_moves,
    careers.career_families,
    careers.steps_to_high_pay,
    revisions.merge_wage_revisions,
    revisions.wage_revision_history,
    revisions.refresh_weighted_wages,
    deliveries.append_wage_deliveries,
    deliveries.replace_redelivered_areas,
    deliveries.upsert_skill_ratings,
    wage_models.state_wage_effects,
    wage_models.impute_withheld_wages,
    skill_models.predict_wage_from_skills,
    skill_models.similar_occupations,
    skill_models.cluster_occupations,
    skill_models.skill_components,
    wage_streams.stream_wage_archives,
    wage_streams.stream_weighted_wages,
    wage_streams.stream_skills_with_wage,
    revision_streams.stream_latest_revisions,
    revision_streams.stream_daily_feed_health,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
