"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from adwinnow.llm.personal_data import BootstrapConfig, find_personal_data, redact_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_seed_spans(row):
    return [tuple(span)[:3] for span in row.spans if span.is_seed]


def redact_texts(spark, texts, **options):
    pii_df = find_personal_data(
        create_df(spark, list(enumerate(texts))), BootstrapConfig(**options)
    )
    return dict(
        pii_df.select("text", redact_spans(col("text"), col("spans"))).collect()
    )


def test_seed_spans_match_reference_rules(spark):
    rng = random.Random(1)
    fragments = [*"a_.@+- (é\U0001f600", "1", "25", "256"]
    fragments += ["1.2.3.4", "b@c.d", "4111 1111 1111 1111"]
    texts = [
        *("".join(rng.choices([*fragments, "+49 30 5550"], k=25)) for _ in range(600)),
        *("a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"),
        *("0000000000001.2.3.4", "1" * 30 + ".1.1.1"),
        *("1 4111111111111111", "4111111111111112", "+1 234 5678", "+1 234 56789"),
    ]
    rows = [
        *enumerate(texts),
        *[(None, "x@y.example")] * 2,
        (1, "8.8.8.8"),
        *EDGE_CASE_ROWS,
    ]
    actual = find_personal_data(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    expected = [(doc_id, text, find_reference_spans(text)) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, row.text, get_seed_spans(row)) for row in actual
    ) == to_multiset(expected)


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    size = 300_000
    runs = [
        "a" * size,
        "7" * size,
        "1 " * (size // 2),
        "+1" * (size // 2),
        "a." * (size // 2),
    ]
    texts = [
        *(f"{run}, a@b.example" for run in runs),
        "a@b" + ".c" * size,
        "a@b.c " * 20_000,
    ]
    rows = find_personal_data(create_df(spark, [*enumerate(texts)])).collect()
    spans_by_id = {row.doc_id: get_seed_spans(row) for row in rows}
    assert [spans_by_id[doc_id] for doc_id in range(5)] == [
        [("email", size + 2, size + 13)]
    ] * 5
    assert spans_by_id[5] == [("email", 0, 3 + 2 * size)]
    assert spans_by_id[6] == [("email", 6 * i, 6 * i + 5) for i in range(20_000)]


@pytest.fixture(scope="module")
def directory():
    """Return texts where "telephone _" is learned from seeds and "hotline _" only from its new matches."""
    return [
        *(f"Telephone: +49 30 5550 1{i:02}" for i in range(60)),
        *(f"Telephone: (030) 555 02{i:02}" for i in range(20)),
        *(f"Hotline (030) 555 02{i:02}" for i in range(20)),
        *(f"Invoice 2024-00{i:02} {random_text(3, i)}" for i in range(30)),
        *(
            "Invoice +49 30 5550 999",
            "Hotline 0800-555-333.",
            "Dial (030) 555 0201 at night",
        ),
        "Telephone model4711",
    ]


def test_learned_patterns_detect_identifiers_missed_by_rules(spark, directory):
    result = redact_texts(spark, directory)
    assert result["Telephone: +49 30 5550 100"] == "Telephone: <phone>"
    assert result["Telephone: (030) 555 0200"] == "Telephone: <phone>"
    assert result["Dial (030) 555 0201 at night"] == "Dial <phone> at night"
    assert result["Hotline 0800-555-333."] == "Hotline <phone>."
    assert result["Telephone model4711"] == "Telephone model4711"
    assert all(
        redacted == text
        for text, redacted in result.items()
        if text.startswith("Invoice 2024")
    )


def test_single_pass_uses_only_patterns_learned_from_seeds(spark, directory):
    result = redact_texts(spark, directory, passes=1)
    assert result["Hotline (030) 555 0200"] == "Hotline <phone>"
    assert result["Hotline 0800-555-333."] == "Hotline 0800-555-333."


def test_bootstrapping_learns_patterns_transitively(spark):
    phones_by_hop = [[f"+49 30 5550 {i:04}" for i in range(4000)]]
    phones_by_hop += [
        [f"(0{size}) 555 {i:04}" for i in range(size)] for size in (800, 160, 40, 1)
    ]
    keywords = ["Telephone", "Hotline", "Mobile", "Fax"]
    texts = [
        f"{word} {phone}"
        for i, word in enumerate(keywords)
        for phone in phones_by_hop[i] + phones_by_hop[i + 1]
    ]
    assert redact_texts(spark, texts) == {
        text: f"{text.split()[0]} <phone>" for text in texts
    }


def test_bootstrapping_continues_when_only_confidences_increase(spark, directory):
    texts = [text for text in directory if text.startswith("Telephone:")]
    texts += [*(f"Fax (030) 555 02{i:02}" for i in range(7)), "Fax 0800-555-444"]
    assert redact_texts(spark, texts)["Fax 0800-555-444"] == "Fax <phone>"


def test_reports_all_identifiers_that_oscillate_between_passes(spark):
    texts = [f"Telephone +49 30 5550 10{i}" for i in range(6)]
    texts += [f"Mail user{i}@host.example" for i in range(6)]
    texts += [
        f"{word} {identifier}"
        for word in ("Telephone", "Mail")
        for identifier in ("555-0100", "me@home")
    ]
    result = redact_texts(spark, texts)
    assert result["Telephone 555-0100"] == "Telephone <phone>"
    assert result["Mail me@home"] == "Mail <email>"


def test_redaction_merges_overlapping_spans(spark):
    texts = ["é root@10.0.0.1 or +1 555 010.0.0.1!", "clean", None]
    assert redact_texts(spark, texts) == dict(
        zip(texts, ["é <email> or <phone>!", "clean", None])
    )


def test_handles_empty_input(spark):
    assert find_personal_data(create_df(spark, [])).collect() == []
