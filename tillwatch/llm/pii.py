"""Detect PII by matching regexes, validating candidates with checksums and scoring them by context words.

Detection is a single projection of SQL functions, so it needs no shuffle. Regex quantifiers are possessive and
match only from the start of a run, which keeps matching linear and avoids stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let, extract_matches, text_or_empty
from tillwatch.llm.spans import Match, find_spans, merge_sorted_spans

CHARACTERS_BEFORE, CHARACTERS_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.25

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_PATTERN = "version|build|release|order|invoice|isbn|serial|sku|tracking|ticket|part|dummy|sample"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, index)`` over a string of digits."""
    terms = F.transform(
        extract_matches(digits, "[0-9]"),
        lambda digit, index: term_fn(digit.cast("int"), index),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _digit_sum(F.reverse(value), luhn_term) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum, moving the first four characters to the end and mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code <= ord("9"), remainder * 10 + code - ord("0")).otherwise(
                remainder * 100 + code - 55
            )
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(extract_matches(rotated, "[A-Z0-9]"), F.lit(0), update_remainder)
        == 1
    )


def _is_card_number(value: Column) -> Column:
    return F.when(F.length(_extract_digits(value)).between(12, 19), passes_luhn(value))


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_double_colons = F.regexp_count(value, F.lit(":(?=:)"))
    return ((n_double_colons == 0) & (n_groups == 8)) | (
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_routing_number(value: Column) -> Column:
    return (
        _digit_sum(value, lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]) % 10
        == 0
    )


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|0000$")


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
    33: "RU",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one PII type. If ``conclusive``, valid matches are reported regardless of their score."""

    kind: str
    pattern: str
    prior: float
    context: str
    is_valid: Callable[[Column], Column] | None = None
    conclusive: bool = False

    def score(self, match: Match, min_score: float) -> Column:
        """Return the match's confidence score from 0 to 1, or null if it should not be reported."""

        def score_with_context(context_text: Column) -> Column:
            def contains_keyword(keywords: str) -> Column:
                return context_text.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

            score = (
                self.prior
                + SUPPORT * contains_keyword(self.context)
                - DOUBT * contains_keyword(NEGATIVE_CONTEXT_PATTERN)
            )
            return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 2)

        before = F.right(match.before, F.lit(CHARACTERS_BEFORE))
        after = F.left(match.after, F.lit(CHARACTERS_AFTER))
        score = let(F.concat_ws(" ", before, after), score_with_context)
        if not self.conclusive:
            score = let(score, lambda value: F.when(value >= min_score, value))
        return F.when(self.is_valid(match.value), score) if self.is_valid else score


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        prior=0.8,
        context="e-?mail|mailto|contact|write|reach",
        conclusive=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        prior=0.6,
        context="ip|ipv4|address|host|client|login",
        is_valid=_is_ipv4,
        conclusive=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        prior=0.65,
        context="card|credit|debit|visa|mastercard|amex|cvv|expires",
        is_valid=_is_card_number,
        conclusive=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        prior=0.6,
        context="phone|telephone|tel|mobile|cell|call|fax",
        is_valid=_is_phone,
        conclusive=True,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        prior=0.8,
        context="iban|account|bank|transfer|konto|compte|cuenta",
        is_valid=passes_mod97,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        prior=0.5,
        context="ssn|social security|taxpayer",
        is_valid=_is_social_security_number,
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        prior=0.2,
        context="routing|aba|transit",
        is_valid=_is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-]|[0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{4}(?![\w-]| [0-9])",
        prior=0.3,
        context="phone|telephone|tel|mobile|cell|call|fax",
        is_valid=_is_phone,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){2,7}+(?![\w:])",
        prior=0.6,
        context="ip|ipv6|address|host|client|login",
        is_valid=_is_ipv6,
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``pii``, the PII spans found in the full ``text``, sorted by start offset and then by recognizer order.

    Recognizers run independently, so spans of different types may overlap. A match that fails validation is
    dropped and not rescanned. Use ``spans.redact`` to redact the spans.

    Rows are processed independently, so duplicates are preserved and empty input gives an empty result. A null or
    empty text has no spans. Other columns pass through unchanged, including nulls, but an existing ``pii`` column
    is replaced.
    """

    def detect_spans(recognizer: Recognizer) -> Column:
        return find_spans(
            text_or_empty(),
            recognizer.kind,
            recognizer.pattern,
            lambda match: recognizer.score(match, min_score),
        )

    return docs.withColumn(
        "pii",
        merge_sorted_spans([detect_spans(recognizer) for recognizer in recognizers]),
    )
