"""Tests for PII pseudonymisation. All addresses, numbers, secrets and keys are synthetic."""

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tocsin.llm import queries
from tocsin.llm.pii import pseudonymise, restore, rewrite_text

KEY = b"made up for these tests"
PII_SAMPLES = {
    "email": ["ann.lee+7@mail.example.org", "Éloïse@EXAMPLE.COM"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "GB82WEST12345698765432",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "ssn": ["123-45-6789"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+44 20 7946 0958",
        "+44 (0)20 7946 0958",
    ],
    "ipv4": ["192.0.2.17", "10.20.30.255"],
    "ipv6": ["2001:db8::8a2e:370:7334"],
    "date": ["1987-02-28", "29.02.2000", "3/4/1990", "25/12/1990"],
    "written_date": [
        "March 3, 1990",
        "21st of May 1975",
        "03-MAR-1990",
        "Sept. 30th, 2001",
    ],
    "mac": ["00:00:5e:00:53:af", "00-00-5E-00-53-01"],
    "access_key": ["ghp_" + "MadeUp123" * 4, "AKIA" + "MADEUP23" * 2],
}
INVALID_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 v2.0."


def format_mask(text):
    return re.sub(
        r"[^\W\d]", lambda match: "aA"[match[0].isupper()], re.sub(r"\d", "0", text)
    )


@pytest.mark.parametrize(
    "kind, value", [(kind, v) for kind in PII_SAMPLES for v in PII_SAMPLES[kind]]
)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    text = f"See {value}, or\nnot."
    rewritten, spans = rewrite_text(text, KEY, 1)
    assert spans == [(kind, 4, 4 + len(value))]
    assert value not in rewritten and format_mask(rewritten) == format_mask(text)
    assert rewrite_text(rewritten, KEY, -1) == (text, spans)
    assert rewrite_text(text, KEY[::-1], 1)[0] != rewritten


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(value):
        return re.findall(r"\d+", rewrite_text(value, KEY, 1)[0])

    assert (
        "".join(get_pseudonym_digits("4111 1111 1111 1111"))
        == get_pseudonym_digits("4111111111111111")[0]
    )
    assert get_pseudonym_digits("+1 (202) 555-0143")[1:] == get_pseudonym_digits(
        "202.555.0143"
    )
    assert (
        get_pseudonym_digits("1987-02-28") == get_pseudonym_digits("28.02.1987")[::-1]
    )


def test_hex_secret_detection_requires_keyword():
    secret = "0123456789abcdef" * 2
    rewritten, spans = rewrite_text(f'commit {secret}\ntoken = "{secret}"', KEY, 1)
    assert rewritten.count(secret) == 1 and [kind for kind, *_ in spans] == ["secret"]


def test_replaces_assigned_keys_consistently_and_ignores_identifiers_and_invalid_dates():
    key = PII_SAMPLES["access_key"][0]
    assert (
        rewrite_text(f"token: {key}", KEY, 1)[0]
        == "token: " + rewrite_text(key, KEY, 1)[0]
    )
    assignment = 'API_KEY = "made/Up+for-the_test42"'
    rewritten, spans = rewrite_text(assignment, KEY, 1)
    assert (
        spans == [("access_key", 11, 33)]
        and rewrite_text(rewritten, KEY, -1)[0] == assignment
    )
    clean = (
        "key = the_name_of_a_long_variable; February 30, 1990; 3th May 1990; May 1990"
    )
    assert rewrite_text(clean, KEY, 1) == (None, [])


@pytest.mark.parametrize("n_chars", [513, 1024, 100_001])
@pytest.mark.parametrize(
    "kind, prefix, unit",
    [
        ("secret", "", "0123abcd"),
        ("access_key", "", "MadeUp12"),
        ("access_key", "sk-", "MadeUp12"),
    ],
)
def test_long_secret_is_fully_replaced(kind, prefix, unit, n_chars):
    # The values are synthetic test data.
    text = f"key = {prefix}{(unit * n_chars)[:n_chars]}."
    rewritten, spans = rewrite_text(text, KEY, 1)
    assert spans == [(kind, 6, len(text) - 1)]
    assert unit * 2 not in rewritten and format_mask(rewritten) == format_mask(text)
    assert rewrite_text(rewritten, KEY, -1) == (text, spans)


def test_written_date_pseudonyms_are_unique_across_leap_year():
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(n) for n in range(366)]
    text = "\n".join(f"{day:%B} {day.day}, {day.year}" for day in days)
    rewritten, spans = rewrite_text(text, KEY, 1)
    assert len(spans) == len(set(rewritten.splitlines())) == 366
    assert rewrite_text(rewritten, KEY, -1) == (text, spans)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*sum(PII_SAMPLES.values(), []), *INVALID_PII_TEXT.split()]),
        max_size=6,
    )
)
def test_arbitrary_value_lists_round_trip(values):
    text = "; ".join(values)
    rewritten = rewrite_text(text, KEY, 1)[0] or text
    assert (rewrite_text(rewritten, KEY, -1)[0] or rewritten) == text


def test_preserves_edge_case_rows_and_pseudonymises_consistently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        INVALID_PII_TEXT,
        "1" * 300_000,
        "a" * 300_000 + "@",
        *[generate_text(1, 70_000) + " 192.0.2.17"] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, "192.0.2.17"], ids=[None] * 15)
    )
    *rows, ip_row = pseudonymise(docs, KEY).collect()
    assert [row.text for row in rows] == [
        t and t.replace("192.0.2.17", ip_row.text) for t in texts
    ]
    assert (
        ip_row.text != "192.0.2.17"
        and rows[0].pii_spans == []
        and ip_row._suspect == "own"
    )
    assert pseudonymise(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="at least 16 bytes"):
        pseudonymise(docs, b"short")


def test_sample_corpus_round_trips(spark, medium_data):
    original = queries.read_corpus_table(spark, medium_data, "documents").select(
        "doc_id", "text"
    )
    pseudonymised = queries.pseudonymised_texts(spark, medium_data)
    n_changed = pseudonymised.select(original.columns).subtract(original).count()
    assert 0 < n_changed == pseudonymised.filter("n_replaced > 0").count()
    assert_same_rows(
        restore(pseudonymised, queries.pseudonym_key(spark)).select(original.columns),
        original,
    )
