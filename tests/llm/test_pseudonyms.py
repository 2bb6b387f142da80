from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.comparison import sample_dir
from tests.llm.corpora import (
    collect_by_id,
    documents,
    get_physical_plan,
    random_text,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)
from visitmart.llm.pseudonyms import feistel_network, pseudonymize
from visitmart.llm.queries import pii_pseudonyms

# The secret and all PII in this file are synthetic test data.
SECRET = "made-up secret"
PII_VALUES = {
    "email": ["Ann.Lee+7@mail3.example.com", "josé@example.org"],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
        "BE68 5390 0754 7034",
    ],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "ip": ["192.0.2.15", "0.10.100.255"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143", "+44 20 7946 0958"],
    "date": ["1984-03-07", "03/07/1984", "25/12/1999", "29.02.2000"],
}
SPELLED_DATES = ["March 7, 1984", "7 March 1984"]
NON_PII_VALUES = (
    "4111111111111112 DE89370400440532013001 666-45-6789 000-12-3456 256.1.1.1 1.2.3.4.5 2023-02-30 13/13/2020"
    " version 2.0 x4111111111111111 0.4111111111111111 a@b @handle +3 12345"
)


def shape(text: str) -> str:
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(text)))
        )
        % 10
        == 0
    )


def pseudonymize_texts(spark, texts: list, secret: str = SECRET, **options) -> list:
    rows_by_id = collect_by_id(
        pseudonymize(documents(spark, enumerate(texts)), secret, **options)
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def pseudonym_of(spark) -> dict[str, str]:
    kind_by_value = {
        value: kind for kind, values in PII_VALUES.items() for value in values
    } | dict.fromkeys(SPELLED_DATES, "date")
    rows = pseudonymize_texts(spark, [f"({value})." for value in kind_by_value])
    assert [row.pii_kinds for row in rows] == [
        [kind] for kind in kind_by_value.values()
    ]
    return {value: row.text[1:-2] for value, row in zip(kind_by_value, rows)}


def test_replaces_values_and_preserves_format(pseudonym_of):
    assert all(value != pseudonym for value, pseudonym in pseudonym_of.items())
    assert all(
        shape(value) == shape(pseudonym_of[value])
        for values in PII_VALUES.values()
        for value in values
    )


def test_pseudonyms_pass_format_validation(pseudonym_of):
    assert all(
        passes_luhn(pseudonym_of[card]) and pseudonym_of[card][0] == card[0]
        for card in PII_VALUES["card"]
    )
    assert all(
        ipaddress.ip_address(pseudonym_of[address]) for address in PII_VALUES["ip"]
    )
    for iban in (pseudonym_of[value].replace(" ", "") for value in PII_VALUES["iban"]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert datetime.strptime(pseudonym_of["29.02.2000"], "%d.%m.%Y").day == 29


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    assert (
        len({extract_digits(pseudonym_of[card]) for card in PII_VALUES["card"][:2]})
        == 1
    )
    assert (
        len(
            {
                extract_digits(pseudonym_of[phone])[-10:]
                for phone in PII_VALUES["phone"][:3]
            }
        )
        == 1
    )
    dates_with_formats = zip(
        [*PII_VALUES["date"][:2], *SPELLED_DATES],
        ["%Y-%m-%d", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"],
    )
    assert (
        len(
            {
                datetime.strptime(pseudonym_of[value], fmt)
                for value, fmt in dates_with_formats
            }
        )
        == 1
    )


def test_long_text_pseudonyms_are_consistent_and_reversible_with_secret(
    large_scale, pseudonym_of
):
    filler = f" {random_text(1, 3000)} 😀\n{NON_PII_VALUES} and "
    text = filler.join(pseudonym_of)
    expected = filler.join(pseudonym_of.values())
    assert pseudonymize_texts(large_scale, [text])[0].text == expected
    assert pseudonymize_texts(large_scale, [expected], backwards=True)[0].text == text
    assert pseudonymize_texts(large_scale, [text], "another made-up secret")[
        0
    ].text not in (text, expected)


def test_detects_pii_adjacent_to_other_numbers(spark, pseudonym_of):
    card = PII_VALUES["card"][1]
    short_card = PII_VALUES["card"][3]
    iban = PII_VALUES["iban"][2]
    iso_date = PII_VALUES["date"][0]
    lines = [
        *([str(year), card] for year in range(2015, 2025)),
        ["7000", card, "0925", card, "1234"],
        [card, iso_date],
        [card, short_card],
        [card, "20201"],
        [*["1999"] * 40_000, card],
        [iban, "100 EUR"],
        [iban, "BANK"],
    ]
    expected = [
        " ".join(pseudonym_of.get(part, part) for part in line) for line in lines
    ]
    actual = pseudonymize_texts(spark, [" ".join(line) for line in lines])
    assert [
        row.text[-60:] for row, text in zip(actual, expected) if row.text != text
    ] == []


def test_date_pseudonyms_are_consistent_across_formats_and_languages(spark):
    month_names = {
        "de": "Januar Februar März April Mai Juni Juli August September Oktober November Dezember",
        "fr": "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "es": "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    }

    def format_date_variants(day: date) -> list[str]:
        de, fr, es = (names.split()[day.month - 1] for names in month_names.values())
        prefixes = (
            f"{day:%b} {day.day},",
            f"{day.day}. {de}",
            f"{day.day} {fr}",
            f"{day.day} de {es} de",
        )
        return [
            str(day),
            f"{day:%Y/%m/%d}",
            *(f"{prefix} {day.year}" for prefix in prefixes),
        ]

    dates = [date(1984, month, 2 * month) for month in range(1, 13) if month != 5]
    *rows, unpadded_row = pseudonymize_texts(
        spark,
        [
            *("; ".join(format_date_variants(day)) for day in dates),
            "1984-03-07 3/7/1984 7.3.1984",
        ],
    )
    for day, row in zip(dates, rows):
        pseudonym = date.fromisoformat(row.text[:10])
        assert pseudonym != day and row.text.split("; ") == format_date_variants(
            pseudonym
        )
    pseudonym = date.fromisoformat(unpadded_row.text[:10])
    assert (
        unpadded_row.text
        == "{0} {0.month}/{0.day}/{0.year} {0.day}.{0.month}.{0.year}".format(pseudonym)
    )


def test_compressed_and_exploded_ipv6_map_to_same_address(spark):
    address = ipaddress.ip_address("2001:db8:85a3::8a2e:370:7334")
    texts = [
        address.compressed,
        address.exploded.upper(),
        "Face::add 2024:10:05 2001:1:2:3:4::5:6:7",
    ]
    compressed, exploded, non_pii = (
        row.text for row in pseudonymize_texts(spark, texts)
    )
    assert (
        ipaddress.ip_address(compressed) == ipaddress.ip_address(exploded) != address
        and non_pii == texts[2]
    )
    assert pseudonymize_texts(spark, [compressed], backwards=True)[0].text == texts[0]


def test_feistel_network_is_a_permutation(spark):
    permutation_expr = feistel_network(SECRET)(
        "array(id % 7, id div 7 % 10, id div 70)", "array(7, 10, 13)"
    )
    outputs = [
        tuple(row[0]) for row in spark.range(910).selectExpr(permutation_expr).collect()
    ]
    inputs = [(i % 7, i // 7 % 10, i // 70) for i in range(910)]
    assert sorted(outputs) == sorted(inputs)
    assert sum(permuted == original for permuted, original in zip(outputs, inputs)) < 10


def test_distinct_dates_do_not_collide(spark):
    text = " ".join(
        f"{date(1999, 1, 1) + timedelta(offset)}T10:00" for offset in range(800)
    )
    assert (
        len(
            {
                datetime.fromisoformat(timestamp)
                for timestamp in pseudonymize_texts(spark, [text], kinds=["date"])[
                    0
                ].text.split()
            }
        )
        == 800
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        None,
        "",
        NON_PII_VALUES,
        "a" * 200_000 + "@",
        "1" * 200_000,
        "192.0.2.15",
        "192.0.2.15",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).selectExpr("*", "0 AS pii_kinds")
    result_df = pseudonymize(docs, SECRET)
    rows = result_df.collect()
    assert result_df.columns == docs.columns and all(
        row.hits == row.found == "mine" for row in rows
    )
    assert [(row.text, row.pii_kinds) for row in rows[:5]] == [
        (text, []) for text in texts[:5]
    ]
    assert rows[5] == rows[6] and rows[5].pii_kinds == ["ip"]
    assert pseudonymize(documents(spark, []), SECRET).collect() == []


def test_replaces_sample_pii_without_python_udf_or_shuffle(spark):
    result_df = pii_pseudonyms(spark, sample_dir("sf0.01"))
    assert not uses_python_udf(result_df) and "Exchange" not in get_physical_plan(
        result_df
    )
    actual = collect_by_id(result_df)
    for row in read_sample_rows("documents", "sf0.01"):
        pii_values = re.findall(
            r"[\w.]+@[\w.]+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}",
            row["text"],
        )
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", row["text"]))
        actual_row = actual[row["doc_id"]]
        assert actual_row.n_replaced == len(pii_values) and not any(
            value in actual_row.text for value in pii_values
        )
        assert pii_values or actual_row.text == row["text"]
