"""Document quality rules and host-level filtering in pure Spark SQL.

A document can pass every rule and still come from a mostly low-quality site, so failures are aggregated
per host. Failure rates of small hosts are noisy, so they are shrunk towards the mean using a beta prior
fitted across all hosts. Rejecting a host rejects all of its documents.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import literal
from wagemill.llm.documents import TEXT, drop_rejected
from wagemill.operators.joins import lookup_join
from wagemill.storage.scratch import stage

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each rule is a SQL predicate on the signals and `n_lines` that is true on failure. The base rules always apply.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
ADDITIONAL_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}
MAX_FAILURE_RATE = 0.5

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SYMBOL_PATTERN = literal(r"[#*$%&|<>]")
_URL_HOST_PATTERN = literal(
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
)
_HOST = f"nullif(regexp_extract(lower(trim(source)), {_URL_HOST_PATTERN}, 1), '')"
_ROW_HASH = f"xxhash64({TEXT}, source)"


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, as pseudo-counts of failures (`alpha`) and passes (`beta`)."""

    alpha: float
    beta: float


def _compute_signals(docs: DataFrame) -> DataFrame:
    """Compute quality signals per row. Sorting each text's trigrams makes duplicates adjacent without a shuffle."""
    tokenized = docs.selectExpr(
        "doc_id",
        f"{_HOST} AS host",
        f"{_ROW_HASH} AS text_hash",
        f"bigint(regexp_count({TEXT}, {_SYMBOL_PATTERN})) AS n_symbols",
        f"regexp_extract_all({TEXT}, {_WORD_PATTERN}, 0) AS words",
        f"split({TEXT}, '\\n') AS lines",
    )
    word_slices = ", ".join(
        f"slice(words, {start}, size(words))" for start in (1, 2, 3)
    )
    with_trigrams = tokenized.selectExpr(
        "* EXCEPT (words, lines)",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"filter(lines, line -> line RLIKE {_WORD_PATTERN}) AS lines",
        f"sort_array(arrays_zip({word_slices}, sequence(0, size(words)))) AS windows",
    )
    is_duplicate = " AND ".join(
        f"windows[i].`{field}` = windows[i - 1].`{field}`" for field in (2, 1, 0)
    )
    positions = ", ".join(
        f"windows[{i}].`3` + {offset}" for i in ("i", "i - 1") for offset in range(3)
    )
    repeats = f"transform(filter(sequence(1, size(windows) - 1), i -> {is_duplicate}), i -> array({positions}))"
    return with_trigrams.selectExpr(
        "* EXCEPT (windows, lines)",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint(if(n_words > 3, size(array_distinct(flatten({repeats}))), 0)) AS n_repeat_words",
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to true host failure rates from `n_docs` and `n_failed`, using the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. The sampling variance
    expected for these host sizes is subtracted from the observed variance.
    """
    moments = (
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
        "sum(n_docs)",
    )
    mean, variance, mean_inv_size, n_docs = hosts.selectExpr(
        *(f"coalesce({moment}, 0)" for moment in moments)
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    weight = min_weight
    if 0 < mean < 1 and mean_inv_size < 1:
        correlation = (variance / (mean * (1 - mean)) - mean_inv_size) / (
            1 - mean_inv_size
        )
        weight = max(
            min_weight,
            min(
                1 / correlation - 1 if correlation > 0 else max_weight,
                max_weight,
                n_docs,
            ),
        )
    return BetaPrior(weight * mean, weight * (1 - mean))


def assess_hosts(
    rule_results: DataFrame, max_failure_rate: float = MAX_FAILURE_RATE
) -> DataFrame:
    """Aggregate `failed_rules` by `host` into `n_docs`, `n_failed`, smoothed `host_failure_rate` and `host_rejected`.

    A host is rejected if its observed rate exceeds `max_failure_rate` and its smoothed rate exceeds
    that limit by more than two posterior standard deviations.
    """
    counts = (
        F.expr("count(*) AS n_docs"),
        F.expr("count_if(size(failed_rules) > 0) AS n_failed"),
    )
    hosts = stage(rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts))
    prior = fit_prior(hosts)
    weight = F.col("n_docs") + prior.alpha + prior.beta
    rate = (F.col("n_failed") + prior.alpha) / weight
    lower_bound = rate - 2 * F.sqrt(rate * (1 - rate) / (weight + 1))
    is_rejected = (
        F.least(lower_bound, F.col("n_failed") / F.col("n_docs")) > max_failure_rate
    )
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": is_rejected})


def _assess_documents(
    docs: DataFrame, rules: Mapping[str, str], max_failure_rate: float
) -> DataFrame:
    checks = ", ".join(
        f"if({expr}, {literal(name)}, NULL)"
        for name, expr in (*BASE_RULES.items(), *rules.items())
    )
    rule_results = stage(_compute_signals(docs)).selectExpr(
        "*", f"array_compact(array({checks})) AS failed_rules"
    )
    return lookup_join(
        rule_results, assess_hosts(rule_results, max_failure_rate), ["host"], "left"
    ).selectExpr(
        "doc_id",
        *SIGNALS,
        f"{' OR '.join(BASE_RULES.values())} AS base_failed",
        "size(failed_rules) = 0 AND host_rejected IS NOT TRUE AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected IS TRUE AS host_rejected",
        "text_hash",
    )


def assess(
    docs: DataFrame,
    rules: Mapping[str, str] = ADDITIONAL_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Apply the base rules and `rules` to every document, and join the assessment of its host.

    Returns one row per input row, regardless of id: `doc_id`, the signals, `base_failed`, `kept`, the names
    of the `failed_rules`, and the `host` with its failure rate and rejection flag. A document is kept if it
    passes every rule and its host is not rejected. Words are split on ASCII whitespace. The signals count:

    * `n_words` and `word_chars`: words and the code points in them;
    * `n_symbols`: the characters # * $ % & | < >;
    * `n_dup_lines`: non-blank lines that duplicate an earlier line;
    * `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    The host is the lowercased `source`, or its domain if it is a URL. Rows without a host are assessed by the
    rules alone. Null text has no words. Duplicate rows each count towards their host. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    return _assess_documents(docs, rules, max_failure_rate).drop("text_hash")


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, str] = ADDITIONAL_RULES,
    max_failure_rate: float = MAX_FAILURE_RATE,
) -> DataFrame:
    """Return the rows that `assess` marks as kept, preserving all input columns."""
    return drop_rejected(
        docs,
        stage(_assess_documents(docs, rules, max_failure_rate).filter("NOT kept")),
        _ROW_HASH,
    )
