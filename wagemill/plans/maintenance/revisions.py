"""Jobs that apply the revision feed to individual wage estimates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.measures import weighted_mean
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import with_running_totals
from wagemill.plans.conditions import all_not_null
from wagemill.plans.maintenance.upserts import upsert_latest
from wagemill.schemas import ESTIMATE_KEY, ESTIMATE_VALUES
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, clean_sheet, read_cleaned, read_input
from wagemill.storage.scratch import stage
from wagemill.storage.warehouse import Table, Warehouse

REVISION_ORDER = ("revised_at", "revision_id")
REVISION_COLUMNS = (
    *ESTIMATE_KEY,
    "revision_id",
    "revised_at",
    *ESTIMATE_VALUES,
    "withdrawn",
)
HAS_FULL_KEY = all_not_null(*ESTIMATE_KEY)

_AS_OF_LABEL_PREFIX = "as-of-"


def reject_incomplete_keys(revisions: DataFrame) -> DataFrame:
    """Return the cleaned revisions with an incomplete estimate key, adding the reason in `rejection`."""
    return revisions.filter(f"NOT {HAS_FULL_KEY}").selectExpr(
        "*", "'incomplete_key' AS rejection"
    )


def _read_revisions(spark: SparkSession, source: Source) -> DataFrame:
    return clean_sheet(read_input(spark, source, "wage_revisions"))


def _build_base_estimates(spark: SparkSession, source: Source) -> DataFrame:
    wages = read_cleaned(
        spark, source, "wage_estimates", [*ESTIMATE_KEY, *ESTIMATE_VALUES]
    )
    mean_exprs = (
        F.expr(f"avg({name}) AS {name}") for name in ("tot_emp", "a_mean", "h_mean")
    )
    return (
        wages.filter(HAS_FULL_KEY)
        .groupBy(*ESTIMATE_KEY)
        .agg(F.expr("min(prim_state) AS prim_state"), *mean_exprs)
    )


def get_or_create_estimates_table(
    spark: SparkSession, source: Source, warehouse: Warehouse
) -> Table:
    """Return `curated.estimates`, creating it from the wage rows on first use with one row per estimate key."""
    table = warehouse.table("curated", "estimates")
    if not table.exists():
        revision_defaults = (
            "bigint(NULL) AS revision_id",
            "timestamp(NULL) AS revised_at",
            "false AS withdrawn",
        )
        table.replace(
            _build_base_estimates(spark, source).selectExpr("*", *revision_defaults)
        )
    return table


def apply_revisions(estimates: Table, revisions: DataFrame) -> None:
    """Upsert cleaned revisions into the estimates, routing those with incomplete keys to `rejected.wage_revisions`."""
    rejected_table = estimates.warehouse.table("rejected", "wage_revisions")
    run_concurrently(
        estimates.spark,
        lambda: rejected_table.upsert(reject_incomplete_keys(revisions)),
        lambda: upsert_latest(
            estimates,
            revisions.filter(HAS_FULL_KEY).select(*REVISION_COLUMNS),
            REVISION_ORDER,
        ),
    )


def merge_wage_revisions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Update, insert or withdraw rows of `curated.estimates` using the latest revision of each estimate.

    Only changed estimates are written, and they are committed atomically. The feed may arrive out of
    order and in any number of batches; a revision older than the stored one is ignored.
    """
    estimates = get_or_create_estimates_table(
        spark, source, warehouse or Warehouse.scratch(spark)
    )
    apply_revisions(estimates, _read_revisions(spark, source))
    return estimates.read().select(*ESTIMATE_KEY, *ESTIMATE_VALUES, "revision_id")


def wage_revision_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `curated.estimate_history` with every revised version and its validity period (SCD Type 2).

    A withdrawal consumes a version number and closes the previous period, but produces no row.
    """
    revisions = (
        _read_revisions(spark, source)
        .filter(HAS_FULL_KEY)
        .select(*REVISION_COLUMNS)
        .distinct()
    )
    versions = with_running_totals(
        revisions, ESTIMATE_KEY, REVISION_ORDER, peek="revised_at"
    )
    history = versions.filter("NOT withdrawn").selectExpr(
        "revision_id",
        *ESTIMATE_KEY,
        "int(weight_before + 1) AS version_no",
        *ESTIMATE_VALUES,
        "revised_at AS valid_from",
        "next_value AS valid_to",
        "next_value IS NULL AS is_current",
    )
    return (
        (warehouse or Warehouse.scratch(spark))
        .table("curated", "estimate_history")
        .replace(history)
    )


def _aggregate_by_occupation(estimates: DataFrame) -> DataFrame:
    return estimates.groupBy("occ_code").agg(
        F.expr("count(*) AS estimates"),
        F.expr("sum(tot_emp) AS total_emp"),
        F.expr(f"{weighted_mean('a_mean', 'tot_emp')} AS weighted_a_mean"),
    )


def _refresh_incrementally(weighted_table: Table, estimates: Table) -> None:
    """Recompute the occupations whose estimates were written since the latest as-of version of `weighted_table`."""
    as_of_version = max(
        (
            int(label.removeprefix(_AS_OF_LABEL_PREFIX))
            for label in weighted_table.labels()
            if _AS_OF_LABEL_PREFIX in label
        ),
        default=1,
    )
    changed_codes = stage(
        estimates.written_since(as_of_version).select("occ_code").distinct()
    )
    recomputed = _aggregate_by_occupation(
        lookup_join(estimates.read(), changed_codes, ["occ_code"], "left_semi")
    )
    weighted_table.upsert(
        changed_codes.join(recomputed, "occ_code", "left"),
        f"{_AS_OF_LABEL_PREFIX}{estimates.version()}",
    )


def refresh_weighted_wages(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the revisions, incrementally refresh `curated.weighted_wages`, and return a before/after comparison.

    "Before" is the baseline prior to any revision, stored in `curated.unrevised_weighted_wages`, so a rerun returns
    the same values. Occupations changed by `merge_wage_revisions` since the last refresh are also updated.
    Unaffected occupations are neither recomputed nor rewritten, and the table matches a full refresh.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    estimates = get_or_create_estimates_table(spark, source, warehouse)
    baseline_table, weighted_table = (
        warehouse.table("curated", name)
        for name in ("unrevised_weighted_wages", "weighted_wages")
    )
    if not baseline_table.exists():
        base_estimates = (
            estimates.read()
            if estimates.version() == 1
            else _build_base_estimates(spark, source)
        )
        baseline_table.replace(_aggregate_by_occupation(base_estimates))
    baseline = baseline_table.read()
    if not weighted_table.exists():
        weighted_table.replace(baseline)

    revisions = _read_revisions(spark, source)
    revision_counts = (
        revisions.filter(HAS_FULL_KEY)
        .groupBy("occ_code")
        .agg(F.expr("count(DISTINCT revision_id) AS revisions"))
    )
    comparison, _ = run_concurrently(
        spark,
        lambda: stage(revision_counts),
        lambda: apply_revisions(estimates, revisions),
    )
    _refresh_incrementally(weighted_table, estimates)

    for suffix, metrics in (("before", baseline), ("after", weighted_table.read())):
        metrics = metrics.selectExpr(
            "occ_code",
            f"total_emp AS emp_{suffix}",
            f"weighted_a_mean AS wage_{suffix}",
        )
        comparison = comparison.join(metrics, "occ_code", "left")
    return comparison.select(
        "occ_code", "revisions", "emp_before", "emp_after", "wage_before", "wage_after"
    )
