"""Format-preserving pseudonymization of PII, using only SQL functions and no shuffle.

Each value that passes its format's validation is encoded as an array of symbols, each with a radix. A keyed
Feistel network permutes those arrays, and the result is rendered in the original format with recomputed
check digits. Equal values therefore get the same pseudonym across documents, distinct values never
collide, and anyone with the secret can reverse the mapping.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitmart.functions.text import quoted
from visitmart.llm.expressions import let
from visitmart.llm.rows import restore_input_columns

_FEISTEL_ROUNDS = 10
_YEARS = "sequence(1900, 2099)"

# Each character is replaced by one from the same alphabet. All other characters are preserved.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
# Zeros are preserved, so that omitting them from an address doesn't change its pseudonym.
_HEX_ALPHABETS = ("123456789", "abcdef", "ABCDEF")

# Month names by language.
_MONTHS = {
    "en": "January|February|March|April|May|June|July|August|September|October|November|December",
    "de": "Januar|Februar|März|April|Mai|Juni|Juli|August|September|Oktober|November|Dezember",
    "es": "enero|febrero|marzo|abril|mayo|junio|julio|agosto|septiembre|octubre|noviembre|diciembre",
    "fr": "janvier|février|mars|avril|mai|juin|juillet|août|septembre|octobre|novembre|décembre",
}
_SHORT_MONTHS = "|".join(name[:3] for name in _MONTHS["en"].split("|"))
_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"

# (datetime format, language, regex). Dates with slashes are month-first, unless the first field can't be a month.
_DATE_FORMATS = (
    ("yyyy-MM-dd", "en", rf"{_YEAR}-\d\d-\d\d"),
    ("yyyy/MM/dd", "en", rf"{_YEAR}/\d\d/\d\d"),
    ("MM/dd/yyyy", "en", rf"(?:0\d|1[0-2])/\d\d/{_YEAR}"),
    ("dd/MM/yyyy", "en", rf"\d\d/\d\d/{_YEAR}"),
    ("dd.MM.yyyy", "en", rf"\d\d\.\d\d\.{_YEAR}"),
    ("M/d/yyyy", "en", rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}"),
    ("d/M/yyyy", "en", rf"\d\d/\d/{_YEAR}"),
    ("d.M.yyyy", "en", rf"\d\d?\.\d\d?\.{_YEAR}"),
    ("MMMM d, yyyy", "en", rf"(?:{_MONTHS['en']}) [1-9]\d?, {_YEAR}"),
    ("d MMMM yyyy", "en", rf"[1-9]\d? (?:{_MONTHS['en']}) {_YEAR}"),
    ("MMM d, yyyy", "en", rf"(?:{_SHORT_MONTHS}) [1-9]\d?, {_YEAR}"),
    ("d MMM yyyy", "en", rf"[1-9]\d? (?:{_SHORT_MONTHS}) {_YEAR}"),
    ("d. MMMM yyyy", "de", rf"[1-9]\d?\. (?:{_MONTHS['de']}) {_YEAR}"),
    ("d 'de' MMMM 'de' yyyy", "es", rf"[1-9]\d? de (?:{_MONTHS['es']}) de {_YEAR}"),
    ("d MMMM yyyy", "fr", rf"[1-9]\d? (?:{_MONTHS['fr']}) {_YEAR}"),
)

# Countries whose IBANs end with a full group of four characters, keyed by the number of groups after the first.
# That count is the only way to tell where such an IBAN ends.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    7: "LC",
}
_GROUPED_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: [0-9A-Z]{{4}}){{{n}}}"
    for n, codes in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
)

_MAX_CARD_DIGITS = 19
# Additional four-digit groups, excluding any that starts a value in another format.
_TRAILING_DIGIT_GROUPS = r"(?: \d{4}(?![\w@]|[-./]\w| \d{6}))*+"

# A match must not be part of a longer word or dotted number, but a date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"

# Takes SQL expressions for a symbol array and its radix array, and returns SQL for the permuted symbols.
Permutation = Callable[[str, str], str]


class PiiFormat(NamedTuple):
    """A PII type: its regex, and a SQL builder for the pseudonym of the match ``found`` (null if invalid)."""

    pattern: str
    pseudonym: Callable[[Permutation], str]


def pseudonymize(
    docs: DataFrame,
    secret: str,
    *,
    kinds: Collection[str] | None = None,
    backwards: bool = False,
    text_col: str = "text",
    kinds_col: str | None = "pii_kinds",
) -> DataFrame:
    """Pseudonymize the given ``kinds`` (default: all ``PII_FORMATS``) and list each replacement's kind in ``kinds_col``.

    All other text is unchanged, including matches that fail validation. Names and street addresses
    are not detected. Null text stays null and, like empty text, has no kinds. Rows are processed
    independently, so duplicate rows get identical results. An existing ``kinds_col`` is overwritten.

    Setting ``backwards`` with the same secret and kinds restores the original values, though an abbreviated
    date may come back in its long format, and a card number that follows other four-digit groups may be misparsed.
    A key derived from the secret appears in the query plan, so treat plans and event logs as sensitive too.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    kinds = PII_FORMATS if kinds is None else kinds
    if not kinds or not set(kinds) <= set(PII_FORMATS):
        raise ValueError(f"kinds must be some of {', '.join(PII_FORMATS)}")
    formats = {kind: fmt for kind, fmt in PII_FORMATS.items() if kind in kinds}
    pii_pattern = quoted(
        f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats.values())}){_RIGHT_BOUNDARY}"
    )
    cases = " ".join(
        f"WHEN found RLIKE {quoted(f'^(?:{fmt.pattern})$')} THEN named_struct('found', found, 'kind', '{kind}',"
        f" 'pseudonym', {fmt.pseudonym(feistel_network(f'{kind}:{secret}', backwards))})"
        for kind, fmt in formats.items()
    )
    matches = (
        f"IF(text RLIKE '[0-9@]', regexp_extract_all(text, {pii_pattern}, 0), array())"
    )
    input_df = docs.select(
        F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text")
    )
    matches_df = input_df.selectExpr(
        "*", f"transform({matches}, found -> CASE {cases} END) AS hits"
    )
    segments = f"zip_with(split(text, {pii_pattern}), hits, (plain, hit) -> plain || coalesce(hit.pseudonym, hit.found, ''))"
    result_exprs = {
        text_col: f"IF(size(hits) = 0, text, array_join({segments}, ''))",
        kinds_col: "transform(filter(hits, hit -> hit.pseudonym IS NOT NULL), hit -> hit.kind)",
    }
    return restore_input_columns(matches_df, result_exprs)


def feistel_network(secret: str, backwards: bool = False) -> Permutation:
    """Build a keyed permutation of symbol arrays, or its inverse.

    The two halves are the symbols at even and odd indices. Each round adds to every symbol of one half,
    modulo its radix, a SHA-256 of the key, the round number, the radices, the other half and its index.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    rounds, sign = (
        (f"sequence({_FEISTEL_ROUNDS - 1}, 0)", "-")
        if backwards
        else (f"sequence(0, {_FEISTEL_ROUNDS - 1})", "+")
    )
    other_half = "filter(state, (symbol, place) -> place % 2 <> pass % 2)"
    digest = f"sha2(concat_ws('/', '{key}', pass, array_join(radices, ','), array_join({other_half}, ',')), 256)"
    shift = "bigint(conv(left(sha2(digest || place, 256), 15), 16, 10))"
    shifted = f"IF(place % 2 = pass % 2, int(pmod(symbol {sign} {shift}, radices[place])), symbol)"
    round_sql = let(f"transform(state, (symbol, place) -> {shifted})", digest=digest)

    def permute(symbols: str, radices: str) -> str:
        return let(
            f"aggregate({rounds}, CAST({symbols} AS array<int>), (state, pass) -> {round_sql})",
            radices=radices,
        )

    return permute


def _permute_characters(
    permute: Permutation, text: str, alphabets: Sequence[str] = _ALPHABETS
) -> str:
    """Build SQL to permute a short string's letters and digits as one block, independent of separators and case."""
    char_pattern = quoted(f"[{''.join(alphabets)}]")
    alphabet_cases = " ".join(
        f"WHEN contains('{alphabet}', c) THEN '{alphabet}'" for alphabet in alphabets
    )
    return let(
        f"array_join(zip_with(split(layout, {char_pattern}), spelled, (gap, c) -> gap || coalesce(c, '')), '')",
        layout=text,
        characters=f"regexp_extract_all(layout, {char_pattern}, 0)",
        alphabets=f"transform(characters, c -> CASE {alphabet_cases} END)",
        permuted=permute(
            "zip_with(alphabets, characters, (letters, c) -> instr(letters, c) - 1)",
            "transform(alphabets, letters -> length(letters))",
        ),
        spelled="zip_with(alphabets, permuted, (letters, symbol) -> substr(letters, symbol + 1, 1))",
    )


def _pseudonymize_email(permute: Permutation) -> str:
    """Build SQL to pseudonymize an email address, preserving the top-level domain."""
    tld = "substring_index(found, '.', -1)"
    return f"{_permute_characters(permute, f'left(found, length(found) - length({tld}))')} || {tld}"


def _pseudonymize_card(permute: Permutation) -> str:
    """Build SQL to pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn digit.

    A longer run of digit groups is one match, in which a card number may start at any group except a leading year.
    """
    card = f"string(substr(run, start + 1, {_MAX_CARD_DIGITS}))"
    is_valid = f"luhn_check(translate({card}, ' -', '')) AND (start = last_start OR {card} NOT RLIKE '^(19|20)')"
    append_if_disjoint = f"IF(start < try_element_at(chosen, -1) + {_MAX_CARD_DIGITS}, chosen, array_append(chosen, start))"
    body = f"left(card, 1) || {_permute_characters(permute, 'substr(card, 2, length(card) - 2)')}"
    check_digit = "filter(sequence(0, 9), digit -> luhn_check(translate(body, ' -', '') || digit))[0]"
    replacement = let(
        f"string(substr(run, resume + 1, start - resume)) || body || {check_digit}",
        card=card,
        body=body,
    )
    segment = f"IF(start IS NULL, string(substr(run, resume + 1)), {replacement})"
    return let(
        f"IF(size(starts) = 0, NULL, array_join(zip_with(resumes, starts, (resume, start) -> {segment}), ''))",
        run="binary(found)",
        last_start=f"greatest(length(run) - {_MAX_CARD_DIGITS}, 0)",
        valid=f"filter(sequence(0, last_start, 5), start -> {is_valid})",
        starts=f"aggregate(valid, CAST(array() AS array<int>), (chosen, start) -> {append_if_disjoint})",
        resumes=f"array_prepend(transform(starts, start -> start + {_MAX_CARD_DIGITS}), 0)",
    )


def _pseudonymize_iban(permute: Permutation) -> str:
    """Build SQL to pseudonymize an IBAN, preserving the country code and recomputing the two check digits."""

    def mod97_sql(text: str) -> str:
        step = "(rest * IF(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
        return f"aggregate(regexp_extract_all({text}, '[0-9A-Z]', 0), 0, (rest, c) -> {step})"

    def iban_sql(account: str) -> str:
        check_digits = (
            f"lpad(98 - {mod97_sql('account || left(found, 2) || 0 || 0')}, 2, '0')"
        )
        return let(f"left(found, 2) || {check_digits} || account", account=account)

    account = "substr(found, 5)"
    return f"IF(found = {iban_sql(account)}, {iban_sql(_permute_characters(permute, account))}, NULL)"


def _pseudonymize_phone(permute: Permutation) -> str:
    """Build SQL to pseudonymize a phone number, preserving the North American prefix or the first two digits after '+'."""
    prefix = "regexp_extract(found, " + quoted(r"^(?:\+1|1(?=\D)|\+\d\D*\d)?") + ", 0)"
    pseudonym = let(
        f"prefix || {_permute_characters(permute, 'substr(found, length(prefix) + 1)')}",
        prefix=prefix,
    )
    return f"IF(regexp_count(found, '[0-9]') BETWEEN 8 AND 15, {pseudonym}, NULL)"


def _pseudonymize_ssn(permute: Permutation) -> str:
    """Build SQL to pseudonymize an SSN. No part is ever zero, and the area number is neither 666 nor above 899."""
    return let(
        "format_string('%03d-%02d-%04d', drawn[0] + IF(drawn[0] < 665, 1, 2), drawn[1] + 1, drawn[2] + 1)",
        parts="CAST(split(found, '-') AS array<int>)",
        drawn=permute(
            "array(parts[0] - IF(parts[0] < 666, 1, 2), parts[1] - 1, parts[2] - 1)",
            "array(898, 99, 9999)",
        ),
    )


def _pseudonymize_ipv4(permute: Permutation) -> str:
    """Build SQL to pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    return let(
        "array_join(zip_with(drawn, lowest, (symbol, low) -> symbol + low), '.')",
        octets="split(found, '[.]')",
        lowest="transform(octets, octet -> element_at(array(0, 10, 100), length(octet)))",
        drawn=permute(
            "zip_with(octets, lowest, (octet, low) -> int(octet) - low)",
            "transform(octets, octet -> element_at(array(10, 90, 156), length(octet)))",
        ),
    )


def _pseudonymize_ipv6(permute: Permutation) -> str:
    """Build SQL to pseudonymize an IPv6 address, preserving the first digit, which marks it as public."""
    pseudonym = f"left(found, 1) || {_permute_characters(permute, 'substr(found, 2)', _HEX_ALPHABETS)}"
    return f"IF(regexp_count(found, ':') <= 7, {pseudonym}, NULL)"


def _pseudonymize_date(permute: Permutation) -> str:
    """Build SQL to pseudonymize a date.

    Days after the 12th map to days after the 12th, so they are never parsed as months. Leap days map to leap days.
    """

    def month_names_sql(language: str) -> str:
        return f"split('{_MONTHS[language]}', '[|]')"

    def translate_months_sql(text: str, source: str, target: str) -> str:
        return f"aggregate(sequence(0, 11), {text}, (worded, m) -> replace(worded, {source}[m], {target}[m]))"

    format_cases = " ".join(
        f"WHEN found RLIKE {quoted(f'^{pattern}$')} THEN struct({quoted(fmt)} AS layout, {month_names_sql(lang)} AS months)"
        for fmt, lang, pattern in _DATE_FORMATS
    )
    non_leap_dates = "sequence(DATE '2001-01-01', DATE '2001-12-31')"
    permuted_date = (
        "make_date(years[drawn[0]], month(dates[drawn[1]]), day(dates[drawn[1]]))"
    )
    pseudonym = let(
        translate_months_sql(
            f"date_format({permuted_date}, spelling.layout)",
            month_names_sql("en"),
            "spelling.months",
        ),
        is_leap_day="month(given) = 2 AND day(given) = 29",
        years=f"filter({_YEARS}, y -> NOT is_leap_day OR day(last_day(make_date(y, 2, 1))) = 29)",
        dates=f"IF(is_leap_day, array(given), filter({non_leap_dates}, d -> (day(d) > 12) = (day(given) > 12)))",
        own="IF(is_leap_day, given, make_date(2001, month(given), day(given)))",
        drawn=permute(
            "array(array_position(years, year(given)) - 1, array_position(dates, own) - 1)",
            "array(size(years), size(dates))",
        ),
    )
    parsed_date = f"date(try_to_timestamp({translate_months_sql('found', 'spelling.months', month_names_sql('en'))}, spelling.layout))"
    return let(
        f"IF(given IS NULL, NULL, {pseudonym})",
        spelling=f"CASE {format_cases} END",
        given=parsed_date,
    )


# When two patterns match at the same position, the one listed first takes precedence.
PII_FORMATS = {
    "email": PiiFormat(
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiFormat(
        _GROUPED_IBAN_PATTERN
        + r"|[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?: \d{4}){3}"
        + _TRAILING_DIGIT_GROUPS,
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymize_ssn),
    "date": PiiFormat(
        "|".join(pattern for _, _, pattern in _DATE_FORMATS), _pseudonymize_date
    ),
    "ip": PiiFormat(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymize_ipv4),
    "ipv6": PiiFormat(
        rf"[23][0-9A-Fa-f]{{3}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
        _pseudonymize_ipv6,
    ),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}"
        r"|\+[2-9](?:[ .-]?\(?\d\)?){6,13}\d",
        _pseudonymize_phone,
    ),
}
