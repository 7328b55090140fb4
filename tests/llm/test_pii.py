"""Tests for PII pseudonymization. All addresses, numbers and keys are synthetic test data."""

import ipaddress
import itertools
import re
from datetime import date, timedelta

from pyspark.sql import functions as F

from pricing_lake.llm.feistel import permute
from pricing_lake.llm.pii import DAY_RADICES, FIRST_DAY, pseudonymize
from tests.builders import make_df, physical_plan
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df

PII_SAMPLES = {
    "jörg.78@mail3.example.com": "email",
    "a5a6b8714a59bfca3cab47224b862a3bee98dc2b": "secret",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "123-45-6789": "ssn",
    "+1 (555) 555-0157": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "2021-02-28": "date",
}
NON_PII_SAMPLES = [
    "4111111111111112",
    "0.4111111111111111",
    "DE88370400440532013000",
    "666-45-6789",
    "2021-02-30",
    "256.1.1.1",
    "1.2.3.4.5",
    "version 2.0 of 1999, 12 pages",
    "someone@localhost",
    "1" * 40,
]


def anonymize_texts(spark, texts, key="key"):
    rows = pseudonymize(make_documents_df(spark, enumerate(texts)), key).collect()
    return [(row.text, row.pii_kinds) for row in sorted(rows)]


def shape(text):
    return re.sub(r"[^\W\d]", "a", re.sub(r"\d", "0", text))


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_feistel_network_is_a_keyed_permutation(spark):
    radices = [10, 3, 26]
    numbers = list(map(list, itertools.product(*map(range, radices))))
    permuted_cols = [permute(F.col("digits"), F.lit(radices), key) for key in "ab"]
    rows = (
        make_df(spark, "digits array<int>", *zip(numbers))
        .select("digits", *permuted_cols)
        .collect()
    )
    _, permuted_a, permuted_b = zip(*rows)
    assert sorted(permuted_a) == sorted(permuted_b) == numbers
    assert sum(len(set(map(tuple, row))) < 3 for row in rows) < 12
    for i, radix in enumerate(radices):
        assert sum(old[i] == new[i] for old, new, _ in rows) < 1.6 * len(rows) / radix


def test_replaces_pii_preserving_format_and_ignores_non_pii(spark):
    results = anonymize_texts(
        spark, [f'see "{value}"!! now' for value in (*PII_SAMPLES, *NON_PII_SAMPLES)]
    )
    outputs = {
        value: text[5:-7]
        for value, (text, _) in zip((*PII_SAMPLES, *NON_PII_SAMPLES), results)
    }
    expected_kinds = [[kind] for kind in PII_SAMPLES.values()] + [[]] * len(
        NON_PII_SAMPLES
    )
    assert [kinds for _, kinds in results] == expected_kinds
    assert all(
        outputs[value] != value and shape(outputs[value]) == shape(value)
        for value in PII_SAMPLES
    )
    assert all(outputs[value] == value for value in NON_PII_SAMPLES)
    assert passes_luhn(outputs["4111 1111 1111 1111"]) and passes_luhn(
        outputs["378282246310005"]
    )
    assert [
        kinds for _, kinds in anonymize_texts(spark, outputs.values())
    ] == expected_kinds


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111-1111-1111-1111 ann@example.org 555-555-0157 2021-02-28",
        "4111111111111111 ANN@EXAMPLE.ORG +15555550157 28.02.2021",
    ]
    first, second = (text.split() for text, _ in anonymize_texts(spark, texts))
    assert first[0].replace("-", "") == second[0]
    assert first[1].upper() == second[1]
    assert "+1" + first[2].replace("-", "") == second[2]
    assert first[3].split("-") == second[3].split(".")[::-1]
    assert not set(first) & set(
        anonymize_texts(spark, texts, "another key")[0][0].split()
    )


def test_distinct_values_do_not_collide(spark):
    assert FIRST_DAY + timedelta(DAY_RADICES[0] * DAY_RADICES[1]) == date(2100, 1, 1)
    dates = [str(date(2099, 12, 31) - timedelta(i * 97)) for i in range(750)]
    addresses = [
        f"10.0.{third}.{fourth}" for third in (7, 200) for fourth in range(256)
    ]
    (new_dates, _), (new_addresses, _) = anonymize_texts(
        spark, [" ".join(dates), " ".join(addresses)]
    )
    assert len(set(map(date.fromisoformat, new_dates.split()))) == len(dates)
    assert len(set(map(ipaddress.ip_address, new_addresses.split()))) == len(addresses)
    assert len({address.split(".")[2] for address in new_addresses.split()}) > 100


def test_edge_case_rows_are_unchanged(spark):
    result = pseudonymize(make_documents_df(spark, EDGE_CASE_ROWS), "key")
    assert_same_rows(result, [(*row, []) for row in EDGE_CASE_ROWS])


def test_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = physical_plan(pseudonymize(docs, "key"), capsys)
    assert "Python" not in plan and "Exchange" not in plan
