"""Format-preserving pseudonymisation of PII (numbers, dates and addresses) in pure Spark SQL.

Each valid value is parsed into mixed-radix symbols, permuted by a keyed Feistel network, and
rendered in its original format with recomputed check digits. The mapping is deterministic across
documents, collision-free, and reversible with the key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcast.llm.documents import evaluate_once, unique_column_name

FEISTEL_ROUNDS = 10
# Dates are permuted among the 73,049 = 17 * 4,297 days of the years 1900 to 2099.
FIRST_DAY = date(1900, 1, 1)
DATE_RADICES = (17, 4297)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?:(?![\p{L}\p{N}])|(?=T\d\d:))"
_PREFILTER_PATTERN = "[0-9@]"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Country codes by IBAN length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Permutes an array of symbols given an array of radices; each symbol is less than its radix.
Permute = Callable[[Column, Column], Column]


class PiiFormat(NamedTuple):
    """A text format for one ``kind`` of PII. Every match must contain a digit or an at sign.

    ``replace`` returns the pseudonym for a match of ``pattern``, or null if it fails validation.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, Permute], Column]


def feistel(
    symbols: Column, radices: Column, key: str, backwards: bool = False
) -> Column:
    """Apply a keyed permutation, or its inverse, to an array of symbols bounded by ``radices``.

    The two halves are the even and the odd positions. Each round adds offsets to one half, modulo
    its radices, derived by SHA-256 from the key, the round number and the other half.
    """
    rounds = sorted(range(FEISTEL_ROUNDS), reverse=backwards)
    key_digest = F.lit(hashlib.sha256(key.encode()).hexdigest())

    def apply_round(state: Column, round_index: Column, moduli: Column) -> Column:
        fixed_half = F.filter(
            state, lambda _, index: index % 2 != round_index % 2
        ).cast("array<string>")

        def shift_symbol(symbol: Column, index: Column) -> Column:
            digest = F.sha2(
                F.concat_ws(",", key_digest, round_index, index, fixed_half), 256
            )
            offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - offset if backwards else symbol + offset, moduli[index]
            )
            return F.when(index % 2 == round_index % 2, shifted).otherwise(symbol)

        return F.transform(state, shift_symbol)

    initial_state = symbols.cast("array<long>")
    return evaluate_once(
        radices,
        lambda moduli: F.aggregate(
            F.lit(rounds), initial_state, lambda acc, i: apply_round(acc, i, moduli)
        ),
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``value`` with ``replacements``, in order."""
    segments = F.zip_with(
        F.split(value, pattern),
        replacements,
        lambda prefix, replacement: F.concat_ws("", prefix, replacement),
    )
    return F.array_join(segments, "")


def _permute_characters(value: Column, permute: Permute) -> Column:
    """Map digits to digits and ASCII letters to same-case letters, preserving other characters."""

    def get_base_code(code: Column) -> Column:
        letter_base = F.when(code >= ord("a"), ord("a")).when(
            code >= ord("A"), ord("A")
        )
        return letter_base.otherwise(ord("0"))

    codes = F.transform(
        _extract_matches(value, "[0-9A-Za-z]"), lambda character: F.ascii(character)
    )
    symbols = F.transform(codes, lambda code: code - get_base_code(code))
    radices = F.transform(
        codes, lambda code: F.when(code <= ord("9"), 10).otherwise(26)
    )
    permuted = permute(symbols, radices)
    characters = F.zip_with(
        codes, permuted, lambda code, symbol: F.char(get_base_code(code) + symbol)
    )
    return _replace_matches(value, "[0-9A-Za-z]", characters)


def _permute_between(head: str, tail: str, value: Column, permute: Permute) -> Column:
    """Permute a value's characters, preserving the ``head`` prefix and ``tail`` suffix matches."""
    prefix, body, suffix = (
        F.regexp_extract(value, f"^({head})(.*?)({tail})$", n) for n in (1, 2, 3)
    )
    return F.concat(
        prefix,
        evaluate_once(body, lambda part: _permute_characters(part, permute)),
        suffix,
    )


def _luhn_remainder(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            2 * digit - (digit > 4).cast("int") * 9
        )

    digits = F.reverse(_extract_matches(number, r"\d")).cast("array<int>")
    return (
        F.aggregate(F.transform(digits, weight_digit), F.lit(0), lambda acc, x: acc + x)
        % 10
    )


def _pseudonymise_card(value: Column, permute: Permute) -> Column:
    """Pseudonymise a card number, preserving the first digit, which identifies the network."""

    def append_check_digit(body: Column) -> Column:
        return F.concat(body, F.pmod(-_luhn_remainder(F.concat(body, F.lit("0"))), 10))

    body = _permute_between(r"\d", "", F.regexp_replace(value, r"\d$", ""), permute)
    return F.when(_luhn_remainder(value) == 0, evaluate_once(body, append_check_digit))


def _pseudonymise_embedded_cards(run: Column, permute: Permute) -> Column:
    """Pseudonymise card numbers within a longer run of four-digit groups, from left to right.

    An embedded card number must use a consistent separator and must not begin with a year.
    """
    card_pattern = rf"(?!{_YEAR})[2-6]\d{{3}}([ -])\d{{4}}\2\d{{4}}\2\d{{4}}"
    candidates = F.regexp_extract_all(run, F.lit(rf"(?=({card_pattern}|))\d{{4}}"), 1)
    pseudonyms = F.transform(
        candidates, lambda card: F.when(card != "", _pseudonymise_card(card, permute))
    )

    def format_group(part: Column) -> Column:
        replaced = F.regexp_replace(part["group"], r"\d+", part["new"])
        return F.when(part["fate"] == "S", replaced).when(
            part["fate"] == ".", part["group"]
        )

    def apply_replacements(replacements: Column) -> Column:
        # Tag each valid card (v) that overlaps no earlier one as a start (S) plus three more groups.
        validity_flags = F.transform(
            replacements, lambda card: F.when(card.isNull(), ".").otherwise("v")
        )
        tags = _extract_matches(
            F.regexp_replace(F.array_join(validity_flags, ""), "v...", "S---"), "."
        )
        groups = _extract_matches(run, r"[ -]?\d{4}")
        zipped = F.arrays_zip(groups, replacements, tags)
        parts = zipped.cast("array<struct<group string, new string, fate string>>")
        return F.when(
            F.array_contains(tags, "S"),
            F.array_join(F.transform(parts, format_group), ""),
        )

    return evaluate_once(pseudonyms, apply_replacements)


def _iban_pattern() -> str:
    """Build the IBAN regex. Spaced IBANs stop at a known country's length, even if digits follow."""
    country_patterns = []
    for length, countries in IBAN_COUNTRIES.items():
        n_groups, remainder = divmod(length - 4, 4)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        country_patterns.append(
            rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{n_groups}}}{last_group}"
        )
    spaced_pattern = r" [A-Z\d]{4}(?: (?![A-Z]{4})[A-Z\d]{4}){1,6}(?: \d{1,3})?"
    fallback_pattern = rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|{spaced_pattern})"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback_pattern})"


def _pseudonymise_iban(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IBAN, preserving the country code."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    def build_iban(bban: Column) -> Column:
        characters = _extract_matches(F.concat(bban, country, F.lit("00")), r"\w")
        check_digits = 98 - F.aggregate(characters, F.lit(0), update_mod97)
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), bban)

    pseudonym = evaluate_once(_permute_characters(account, permute), build_iban)
    return F.when(build_iban(account) == value, pseudonym)


def _pseudonymise_ssn(value: Column, permute: Permute) -> Column:
    """Map an SSN to a valid pseudonym: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[n].cast("int") for n in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return evaluate_once(permute(symbols, F.lit([898, 99, 9999])), format_ssn)


def _pseudonymise_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = F.split(value, r"\.")
    lower_bounds = F.transform(
        octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = F.transform(
        octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
    )
    symbols = F.zip_with(
        octets, lower_bounds, lambda octet, low: octet.cast("int") - low
    )
    new_octets = F.zip_with(
        permute(symbols, radices), lower_bounds, lambda symbol, low: symbol + low
    )
    return F.array_join(new_octets.cast("array<string>"), ".")


def _pseudonymise_date(layout: str, value: Column, permute: Permute) -> Column:
    """Pseudonymise a date, mapping it to the same new date regardless of format."""
    _, radix = DATE_RADICES
    day_offset = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY))
    permuted = permute(
        F.array(F.floor(day_offset / radix), day_offset % radix),
        F.lit(list(DATE_RADICES)),
    )
    new_offset = evaluate_once(
        permuted, lambda symbols: symbols[0] * radix + symbols[1]
    ).cast("int")
    return F.when(
        day_offset.isNotNull(),
        F.date_format(F.date_add(F.lit(FIRST_DAY), new_offset), layout),
    )


def standard_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return the default PII formats, in order of precedence for matches at the same position.

    ``day_first`` parses 01/02/2000 as 1 February. Email addresses keep their top-level domain.
    Phone numbers keep the North American prefix 1, or the first two digits of another international
    prefix. A run of four-digit groups counts as one value, however many card numbers it contains.
    """
    replace_email = partial(_permute_between, "", r"\.[A-Za-z]+")
    replace_phone = partial(_permute_between, r"\+1|1(?=[ .(-])|\+\d\D*\d|", "")
    date_patterns = {
        "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
        "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
        "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
        "dd/MM/yyyy" if day_first else "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
        "MMMM d, yyyy": rf"{_MONTH} [1-9]\d?, {_YEAR}",
        "d MMMM yyyy": rf"[1-9]\d? {_MONTH} {_YEAR}",
    }
    # Exclude a trailing group that starts a date or a 15-digit card number.
    digit_run_pattern = r"\d{4}(?:[ -]\d{4}){4,}(?![-/]\d\d[-/]\d\d|[ -]\d{6}[ -]\d{5})"
    return [
        PiiFormat(
            "email",
            r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            replace_email,
        ),
        PiiFormat("iban", _iban_pattern(), _pseudonymise_iban),
        PiiFormat("card", digit_run_pattern, _pseudonymise_embedded_cards),
        PiiFormat(
            "card",
            r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
            _pseudonymise_card,
        ),
        PiiFormat(
            "ssn", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _pseudonymise_ssn
        ),
        PiiFormat(
            "ip",
            rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
            _pseudonymise_ip_address,
        ),
        PiiFormat(
            "phone",
            r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
            replace_phone,
        ),
        PiiFormat("phone", r"\+[1-9](?:[ ()-]{0,2}\d){7,14}", replace_phone),
        *[
            PiiFormat("date", pattern, partial(_pseudonymise_date, layout))
            for layout, pattern in date_patterns.items()
        ],
    ]


def pseudonymise(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] | None = None,
    kinds_as: str | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Replace every valid PII value in the ``text`` column of ``docs`` with its pseudonym.

    Values that fail checksum or date validation are unchanged, as are null and empty texts. Rows
    are processed independently, regardless of id, and other columns are preserved. ``kinds_as``
    names a column to add or replace, listing the kinds of the replaced values in order.
    ``backwards`` restores the original values, unless a card's pseudonym and the four-digit numbers
    just before it happen to form another valid card number. The query plan contains a digest of
    ``key`` that is as sensitive as the key itself, so protect Spark's logs accordingly.
    """
    if not key:
        raise ValueError("Pseudonyms need a key that is not empty")
    formats = standard_formats() if formats is None else formats
    pii_pattern = f"{_START}(?:{'|'.join(pattern for _, pattern, _ in formats)}){_END}"

    def pseudonymise_match(value: Column) -> Column:
        branches = []
        for kind, pattern, replace in formats:
            pseudonym = replace(
                value, partial(feistel, key=f"{kind}:{key}", backwards=backwards)
            )
            fields = (
                F.lit(kind).alias("kind"),
                value.alias("old"),
                pseudonym.alias("new"),
            )
            branches.append(F.when(value.rlike(f"^(?:{pattern})$"), F.struct(*fields)))
        return F.coalesce(*branches)

    matches_col = unique_column_name(docs, "found")
    replacements = F.transform(
        matches_col, lambda match: F.coalesce(match["new"], match["old"])
    )
    rewritten = F.when(
        F.array_size(matches_col) > 0,
        _replace_matches(F.col("text"), pii_pattern, replacements),
    )
    columns = {"text": F.coalesce(rewritten, "text")}
    if kinds_as:
        kinds = F.filter(matches_col, lambda match: match["new"].isNotNull())["kind"]
        columns[kinds_as] = F.coalesce(kinds, F.array())
    candidate_text = F.when(F.col("text").rlike(_PREFILTER_PATTERN), F.col("text"))
    docs_with_matches = docs.withColumn(
        matches_col,
        F.transform(_extract_matches(candidate_text, pii_pattern), pseudonymise_match),
    )
    return docs_with_matches.withColumns(columns).drop(matches_col)
