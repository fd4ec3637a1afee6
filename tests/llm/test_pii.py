"""Test PII detection against reference regexes in Python. All addresses and numbers are synthetic."""

import re
from random import Random

from tests.llm.support import create_documents_df, edge_case_rows, sort_rows
from tests.support.compare import as_dicts, as_tuples
from wagemill.llm.pii import BASE_RECOGNIZERS, find_personal_data, redact


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RECOGNIZERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def expected_spans(text):
    recognizers = (
        REFERENCE_RECOGNIZERS.items() if re.search("[0-9@]", text or "") else ()
    )
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in recognizers
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    rows = as_dicts(
        find_personal_data(create_documents_df(spark, list(enumerate(texts)))).orderBy(
            "doc_id"
        )
    )
    return [
        [(s["kind"], text[s["start"] : s["end"]], s["score"]) for s in row["spans"]]
        for text, row in zip(texts, rows)
    ]


def test_base_recognizers_match_reference_on_random_text(spark):
    rng = Random(3)
    fragments = [
        *"..  --@+_()é😀\n0a",
        "25",
        "256",
        "00000000001",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=i % 70))) for i in range(1500)),
        *edge_case_rows(),
    ]
    result_rows = as_dicts(
        find_personal_data(create_documents_df(spark, rows), BASE_RECOGNIZERS)
    )
    actual = [
        (row["doc_id"], [(s["kind"], s["start"], s["end"]) for s in row["spans"]])
        for row in result_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, expected_spans(text)) for doc_id, text in rows
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 80)
        ],
        "IBAN DE89370400440532013000.": [("iban", "DE89370400440532013000", 100)],
        "IBAN DE89370400440532013001.": [],
        "card 4111-1111-1111-1112": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 75)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "routing 123456780": [("routing", "123456780", 60)],
        "routing 123456789": [],
        "Call (202) 555-0143": [("local_phone", "(202) 555-0143", 75)],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 100)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 50)],
    }
    assert dict(zip(cases, detect_spans(spark, list(cases)))) == cases


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 x" * 20_000,
    ]
    assert list(map(len, detect_spans(spark, texts))) == [0, 0, 0, 1, 20_000]


def test_redaction_preserves_surrounding_text_and_other_columns(spark):
    cases = {
        "é😀 ann@example.org, 192.0.2.7é": "é😀 [EMAIL], [IP]é",
        "root@192.0.2.7 or +4111 1111 1117": "[EMAIL] or [PHONE]",
        "nothing in 2024": "nothing in 2024",
        "": "",
        None: None,
    }
    docs = create_documents_df(spark, list(enumerate(cases)))
    assert redact(docs).dtypes == docs.dtypes
    assert as_tuples(redact(docs).orderBy("doc_id"), "text", "spans") == [
        (text, "extra") for text in cases.values()
    ]
