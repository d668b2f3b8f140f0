"""Test that pseudonyms preserve format, referential integrity and uniqueness. All PII and keys here are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, timedelta

from rowpress.llm.pseudonyms import pseudonymise
from tests.llm import corpus

PII_VALUES = [
    ("4111111111111111", "card"),
    ("4111 1111 1111 1111", "card"),
    ("3782-822463-10005", "card"),
    ("+1 (202) 555-0143", "phone"),
    ("202.555.0143", "phone"),
    ("+44 20 7946 0958", "phone"),
    ("078-05-1120", "ssn"),
    ("203.0.113.42", "ipv4"),
    ("2000-02-29", "date"),
    ("29.02.2000", "date"),
    ("02/29/2000", "date"),
    ("Jo.Doe-78@mail3.example.com", "email"),
]
NON_PII_VALUES = """
    4111111111111112 x4111111111111111 41111111111111110000 666-05-1120 078-00-1120 256.1.1.1 1.2.3.4.5 01.2.3.4
    1900-02-29 1850-01-01 31.04.2020 version 4.0. me@localhost +12 3
"""


def pseudonymise_texts(
    spark, texts: list[str | None], key: str = "key", **options
) -> list:
    return sorted(
        pseudonymise(
            corpus.frame(spark, list(enumerate(texts))), key, **options
        ).collect()
    )


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def passes_luhn(card: str) -> bool:
    digits = re.findall(r"\d", card)[::-1]
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    rows = pseudonymise_texts(spark, [value for value, _ in PII_VALUES])
    for (value, pii_type), row in zip(PII_VALUES, rows, strict=True):
        assert (
            row.kinds == [pii_type]
            and row.text != value
            and shape(row.text) == shape(value)
        )
    (
        visa,
        spaced_visa,
        amex,
        us_phone,
        dotted_phone,
        uk_phone,
        _,
        ip,
        iso_date,
        de_date,
        us_date,
        email,
    ) = (r.text for r in rows)
    assert (
        passes_luhn(visa)
        and passes_luhn(amex)
        and visa[0] == "4"
        and spaced_visa.replace(" ", "") == visa
    )
    assert re.findall(r"\d+", us_phone) == [
        "1",
        *dotted_phone.split("."),
    ] and uk_phone.startswith("+44 ")
    assert ipaddress.ip_address(ip) and email.endswith("@mail3.example.com")
    assert (
        date.fromisoformat(iso_date).strftime("%d.%m.%Y %m/%d/%Y")
        == f"{de_date} {us_date}"
    )


def test_replaces_only_the_date_part_of_a_timestamp(spark):
    iso_date, timestamp = (
        row.text
        for row in pseudonymise_texts(spark, ["2000-02-29", "2000-02-29T10:30:00Z"])
    )
    assert timestamp == f"{iso_date}T10:30:00Z"


def test_pseudonyms_are_consistent_across_documents_and_reversible_with_key(spark):
    values = [value for value, _ in PII_VALUES]
    templates = ["{}", "é ({}), $1 \\ " + NON_PII_VALUES, "word " * 100_000 + "{}."]
    texts = [template.format("; ".join(values)) for template in templates]
    pseudonyms = "; ".join(row.text for row in pseudonymise_texts(spark, values))
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert pseudonymised == [template.format(pseudonyms) for template in templates]
    assert [
        row.text for row in pseudonymise_texts(spark, pseudonymised, reverse=True)
    ] == texts
    assert (
        pseudonymise_texts(spark, texts[:1], key="another")[0].text != pseudonymised[0]
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    emails = [
        f"{letter}{digit}@example.org"
        for letter in "abcdefghijklmnopqrstuvwxyz"
        for digit in range(10)
    ]
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_049, 97), 73_048]
    ]
    ssns = [f"{area:03d}-01-0001" for area in range(1, 900) if area != 666]
    actual = [
        row.text.split()
        for row in pseudonymise_texts(
            spark, [" ".join(values) for values in (emails, dates, ssns)]
        )
    ]
    assert actual[0] != emails and sorted(actual[0]) == emails
    assert len(
        {
            date.fromisoformat(iso_date)
            for iso_date in actual[1]
            if "1900" < iso_date < "2100"
        }
    ) == len(dates)
    assert len(
        {ssn for ssn in actual[2] if not re.search("^(000|666|9)|-00-|-0000", ssn)}
    ) == len(ssns)


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udf_or_shuffle(spark):
    result_df = pseudonymise(corpus.frame(spark, corpus.EDGE_CASE_ROWS), "key")
    assert list(map(tuple, result_df.collect())) == [
        (*row, []) for row in corpus.EDGE_CASE_ROWS
    ]
    assert not re.search("Python|Arrow|Exchange", corpus.physical_plan(result_df))
    assert pseudonymise_texts(spark, []) == []
