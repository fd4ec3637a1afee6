"""Detect and redact personally identifiable information (PII) in pure Spark SQL, without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as the Luhn or mod-97
checksum confirms them, and context words raise or lower their score. Backtracking is limited and
offsets are computed with prefix sums, so the cost stays close to linear in the text length.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import literal
from wagemill.llm.documents import TEXT

# Scores range from 0 to 100.
MIN_SCORE = 50
_SUPPORT, _DOUBT = 35, 30
_CHARS_BEFORE, _CHARS_AFTER = 40, 20

# Context words that suggest a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "isbn",
    "order",
    "invoice",
    "serial",
    "sku",
    "tracking",
)


class Recognizer(NamedTuple):
    """Detection rules for one PII type.

    `pattern` finds leftmost, non-overlapping matches, and runs only on texts that match the cheap prefilter
    regex `needs`. `validator` is a SQL predicate on the string `candidate`. A validated match gets the
    base `score`, which is boosted if one of the `context` words is nearby.
    """

    kind: str
    needs: str
    pattern: str
    validator: str
    score: int
    context: Sequence[str]


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`, evaluating `value` once even if it is used in a loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _prefix_scan(values: str, combine_expr: str) -> str:
    """Build a stride-doubling prefix scan over a non-empty array. `combine_expr` is an expression in `a` and `b`."""
    step = f"zip_with(done, concat(array_repeat(0, stride), slice(done, 1, size(done) - stride)), (a, b) -> {combine_expr})"
    strides = (
        "transform(sequence(0, int(log2(size(items)))), power -> shiftleft(1, power))"
    )
    return _let(
        "items", values, f"aggregate({strides}, items, (done, stride) -> {step})"
    )


def _digit_validator(min_digits: int, max_digits: int, check: str = "true") -> str:
    """Build a validator that checks the candidate's digit count, then evaluates `check` on the string `digits`."""
    predicate = (
        f"if(length(digits) BETWEEN {min_digits} AND {max_digits}, {check}, false)"
    )
    return _let("digits", "regexp_replace(candidate, '[^0-9]', '')", predicate)


def _mod_10_check(term: str) -> str:
    """Build a check that `term` sums to a multiple of 10 over each `digit` and its `place` (0 is the rightmost)."""
    terms = f"transform(CAST(reverse(split(digits, '')) AS array<int>), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


_LUHN_CHECK = _mod_10_check("if(place % 2 = 0, digit, 2 * digit - if(digit > 4, 9, 0))")
_ROUTING_NUMBER_CHECK = _mod_10_check("digit * array(1, 7, 3)[place % 3]")
_IP_OCTETS_CHECK = "forall(split(candidate, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))"
_MOD_97_CHECK = _let(
    "account",
    "replace(candidate, ' ')",
    """length(account) BETWEEN 15 AND 34 AND 1 = aggregate(
        split(substr(account, 5) || left(account, 4), ''), 0,
        (rest, sign) -> (rest * if(sign < 'A', 10, 100) + int(conv(sign, 36, 10))) % 97)""",
)
_SSN_CHECK = "NOT candidate RLIKE '^(000|666|9)|-00-|-0000'"
_PHONE_CONTEXT_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")

# High-confidence types that are reported regardless of context. The lookbehinds and possessive quantifiers
# do not change the matches: they stop the regex engine from retrying inside a run that has just failed.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        90,
        ("email", "mail", "mailto", "contact"),
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _IP_OCTETS_CHECK,
        80,
        ("ip", "address", "host", "client"),
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[\x20-]?[0-9])++",
        _digit_validator(12, 19, _LUHN_CHECK),
        80,
        ("card", "credit", "debit", "visa", "mastercard", "amex"),
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _digit_validator(9, 15),
        80,
        _PHONE_CONTEXT_WORDS,
    ),
)

# Except for IBANs, which have a strong checksum, the additional types need a context word to reach `MIN_SCORE`.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<=[0-9]))\b",
        _MOD_97_CHECK,
        80,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _SSN_CHECK,
        40,
        ("ssn", "social security"),
    ),
    Recognizer(
        "routing",
        "[0-9]",
        r"\b[0-9]{9}\b",
        _digit_validator(9, 9, _ROUTING_NUMBER_CHECK),
        25,
        ("routing", "aba"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]",
        r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "true",
        40,
        _PHONE_CONTEXT_WORDS,
    ),
)


def _context_match_expr(words: Sequence[str]) -> str:
    return (
        f"int(nearby RLIKE {literal(rf'(?i)\b(?:{"|".join(words)})\b')})"
        if words
        else "0"
    )


def _recognizer_spans_expr(recognizer: Recognizer, rank: int, min_score: int) -> str:
    """Build SQL for the validated spans of one PII type in `body`. Context stops at adjacent matches of that type."""
    pattern = literal(recognizer.pattern)
    score = _let(
        "nearby",
        f"right(gaps[i], {_CHARS_BEFORE}) || ' ' || left(gaps[i + 1], {_CHARS_AFTER})",
        f"least(100, {recognizer.score} + {_SUPPORT} * {_context_match_expr(recognizer.context)} - {_DOUBT} * {_context_match_expr(_NEGATIVE_CONTEXT_WORDS)})",
    )
    span = f"""named_struct(
        'start', ends[i] - length(candidate), 'rank', {rank}, 'end', ends[i], 'kind', {literal(recognizer.kind)},
        'score', if({recognizer.validator}, {score}, NULL),
        'byte_start', byte_ends[i] - octet_length(candidate), 'byte_end', byte_ends[i])"""
    spans = f"filter(transform(found, (candidate, i) -> {span}), span -> span.score >= {min_score})"
    for name, length_func in (("ends", "length"), ("byte_ends", "octet_length")):
        offset_deltas = f"transform(found, (candidate, i) -> {length_func}(gaps[i]) + {length_func}(candidate))"
        spans = _let(name, _prefix_scan(offset_deltas, "a + b"), spans)
    spans = _let("gaps", f"split(body, {pattern})", spans)
    return _let(
        "found",
        f"regexp_extract_all(body, {pattern}, 0)",
        f"if(size(found) > 0, {spans}, array())",
    )


def _all_spans_expr(recognizers: Sequence[Recognizer], min_score: int) -> str:
    """Build SQL for the spans of all PII types in the `text` column, sorted by start, then by recognizer order."""
    exprs_by_prefilter = {}
    for rank, recognizer in enumerate(recognizers):
        exprs_by_prefilter.setdefault(recognizer.needs, []).append(
            _recognizer_spans_expr(recognizer, rank, min_score)
        )
    groups = (
        f"if(body RLIKE {literal(prefilter)}, concat({', '.join(exprs)}), array())"
        for prefilter, exprs in exprs_by_prefilter.items()
    )
    return _let("body", TEXT, f"sort_array(concat({', '.join(groups)}))")


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, each with `kind`, `start`, `end` and `score`.

    Positions are zero-based code point offsets, and `end` is exclusive. Spans are sorted by start, then by recognizer
    order, and spans of different types may overlap. Rows are processed independently, regardless of id. Null texts
    have no spans. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    spans = f"transform({_all_spans_expr(recognizers, min_score)}, s -> struct(s.kind, s.start, s.end, s.score))"
    typed_spans = f"CAST({spans} AS array<struct<kind: string, start: int, end: int, score: int>>)"
    # Use a generator so the expression is evaluated once, however often downstream steps reference it.
    return docs.selectExpr("doc_id", f"explode_outer(array({typed_spans})) AS spans")


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as [EMAIL]. Overlapping spans share the first placeholder.

    All rows are kept. Other columns and null texts are unchanged.
    """
    prev_end = "if(i = 0, 0, reach[i - 1])"
    segment = f"string(substr(bytes, {prev_end} + 1, span.byte_start - {prev_end})) || '[' || upper(span.kind) || ']'"
    segments = f"transform(spans, (span, i) -> if(span.byte_start < {prev_end}, '', {segment}))"
    masked = (
        f"concat_ws('', {segments}) || string(substr(bytes, element_at(reach, -1) + 1))"
    )
    masked = _let(
        "bytes",
        "binary(text)",
        _let("reach", _prefix_scan("spans.byte_end", "greatest(a, b)"), masked),
    )
    text = _let(
        "spans",
        _all_spans_expr(recognizers, min_score),
        f"if(size(spans) > 0, {masked}, text)",
    )
    return docs.withColumn("text", F.expr(text))
