"""Candidate PII spans and their features, implemented as built-in Spark expressions.

Every regex runs in linear time and constant stack space: quantifiers are possessive or bounded, and
a lookbehind prevents a failed match from being retried at each later character of the same run.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from skymart.llm.expressions import exclusive_scan, let

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address")

# Matches of these patterns are PII regardless of context, provided they pass `is_valid_base_span`.
_BASE_PATTERNS = (
    ("email", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT_PATTERN = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_STREET_PATTERN = (
    "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Place|Square|Way)"
)

# Permissive patterns whose matches may not be PII. They overlap each other and the base patterns.
_CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT_PATTERN}(?:[a-z0-9-]++{_DOT_PATTERN}){{1,5}}[a-z]{{2,12}}(?![\w@])",
    ),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{1,4}::?){2,7}\p{XDigit}{1,4}(?![\w:])"),
    ("ip", r"(?<!\d)\d{1,3}(?:[\[(](?:\.|dot)[\])]\d{1,3}){3}(?!\d)"),
    (
        "card",
        r"(?<!\d)(?:\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    ),
    (
        "phone",
        r"(?<![\d+])(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?!\d)",
    ),
    ("phone", r"(?<![\d+])\+?\d(?:[ ./-]?\d){6,14}(?!\d)"),
    ("national_id", r"(?<!\d)\d{3}([ -]?)\d{2}\1\d{4}(?!\d)"),
    ("iban", r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)"),
    ("birth_date", r"(?<!\d)(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\d)"),
    (
        "birth_date",
        rf"(?<!\w)(?:\d\d? {_MONTH_PATTERN}|{_MONTH_PATTERN} \d\d?,) \d{{4}}(?!\d)",
    ),
    ("address", rf"(?<!\w)\d{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}{_STREET_PATTERN}(?!\w)"),
)

# Context keywords for each kind of PII, followed by keywords and units that suggest non-PII numbers.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|from",
    "card": "card|visa|mastercard|amex|cc|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|cell|fax|text|contact",
    "national_id": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "birth_date": "born|birth|birthday|dob|geboren|née?|naissance|nacimiento|nacid[oa]",
    "address": "lives?|address|home|resides?|ship|send",
}
_NEGATIVE_KEYWORDS = (
    "order|invoice|isbn|tracking|serial|version|build|ref|reference|sku|part|ticket|timestamp|total"
    "|price|population|pages?|years|visit|available|hosted|published|updated|mac"
)
_UNITS_PATTERN = "%|€|usd|eur|dollars|euros|bytes|km|ms|people|views|rows"
_CONTEXT_CHARS = 48

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _switch_on_kind(
    kind: Column, cases: Mapping[str, Column], otherwise: bool = False
) -> Column:
    def add_case(acc: Column, case: tuple[str, Column]) -> Column:
        return F.when(kind == case[0], case[1]).otherwise(acc)

    return reduce(add_case, cases.items(), F.lit(otherwise))


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in `value` pass the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    return (
        F.aggregate(
            F.transform(reversed_digits, luhn_term),
            F.lit(0),
            lambda acc, x: (acc + x) % 10,
        )
        == 0
    )


def passes_mod_97(value: Column) -> Column:
    """Check whether an IBAN passes the mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def is_valid_base_span(span: Column) -> Column:
    """Check whether a base pattern match passes the range, length and checksum rules for its kind."""
    digit_count = F.length(_extract_digits(span.value))
    checks = {
        "ip": span.value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        "card": digit_count.between(16, 19) & passes_luhn(span.value),
        "phone": digit_count.between(8, 15),
    }
    return _switch_on_kind(span.kind, checks, otherwise=True)


def _extract_matches(
    text: Column, kind: str, pattern: str, is_base: bool, prefilter: Column
) -> Column:
    """Return a pattern's matched `values` and the `gaps` around them, or null if nothing matches."""

    def with_gaps(values: Column) -> Column:
        fields = {
            "kind": F.lit(kind),
            "base": F.lit(is_base),
            "gaps": F.split(text, pattern),
        }
        aliased = (
            field.alias(name) for name, field in (fields | {"values": values}).items()
        )
        return F.when(F.size(values) > 0, F.struct(*aliased))

    return F.when(
        prefilter, let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)
    )


def _add_match_offsets(found: Column) -> Column:
    """Derive offsets from value and gap lengths, since `regexp_extract_all` returns no positions."""
    segment_lengths = F.transform(
        found.values, lambda value, i: F.length(found.gaps[i]) + F.length(value)
    )

    def build_span(gap_start: Column, i: Column) -> Column:
        start = gap_start + F.length(found.gaps[i])
        return F.struct(
            found.kind.alias("kind"),
            found.base.alias("base"),
            start.alias("start"),
            (start + F.length(found.values[i])).alias("end"),
            found.values[i].alias("value"),
            F.right(found.gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
            F.left(found.gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
        )

    return F.transform(exclusive_scan(segment_lengths, add), build_span)


def _extract_all_matches(text: Column, has_digit: Column) -> Column:
    has_at = text.contains("@")
    base_matches = (
        _extract_matches(
            text, kind, pattern, True, has_at if kind == "email" else has_digit
        )
        for kind, pattern in _BASE_PATTERNS
    )
    candidate_matches = (
        _extract_matches(
            text, kind, pattern, False, F.lit(True) if kind == "email" else has_digit
        )
        for kind, pattern in _CANDIDATE_PATTERNS
    )
    return F.array_compact(F.array(*base_matches, *candidate_matches))


def find_candidate_spans(text: Column) -> Column:
    """Return each pattern's leftmost matches with `kind`, `base`, `start`, `end`, `value` and context."""
    matches = let(
        text, lambda text: let(text.rlike("[0-9]"), partial(_extract_all_matches, text))
    )
    return F.flatten(F.transform(matches, _add_match_offsets))


def features(span: Column) -> Column:
    """Build an integer feature array describing a candidate span's format and context."""
    value = span.value
    before = span.before
    after = span.after

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iU)\b(?:{keywords})\W+(?:\w+\W+){{0,2}}\z")

    checks = {
        "card": passes_luhn(value),
        "iban": passes_mod_97(value),
        "ip": value.rlike(
            rf"::|^(?:[^:]+:){{7}}|^{_OCTET_PATTERN}(?:[\[(]\D+{_OCTET_PATTERN}){{3}}$"
        ),
        "national_id": _extract_digits(value).rlike(
            "^(?!000|666|9)...(?!00)..(?!0000)"
        ),
    }
    format_features = [
        *(span.kind == kind for kind in KINDS),
        _switch_on_kind(span.kind, checks),
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit("[0-9]+")),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "[0-9]+", 0)),
        F.ascii(value),
        value.rlike(r"[\[({]"),
        value.contains("."),
        value.contains("-"),
    ]
    context_features = [
        _switch_on_kind(
            span.kind,
            {
                kind: is_preceded_by(keywords)
                for kind, keywords in _CONTEXT_KEYWORDS.items()
            },
        ),
        is_preceded_by(_NEGATIVE_KEYWORDS),
        before.rlike(r"(?:\w|\d[.,/-]|[$€£#=/(]|\) )\z"),
        before.rlike(r"\d \z"),
        after.rlike(r"^(?:\w|[.,:/-]\w)"),
        after.rlike(r"^ \d"),
        after.rlike(rf"(?i)^ ?(?:{_UNITS_PATTERN})(?!\w)"),
    ]
    return F.array(
        *(feature.cast("int") for feature in (*format_features, *context_features))
    )
