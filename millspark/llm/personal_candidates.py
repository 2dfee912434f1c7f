"""Find candidate PII spans and extract their features using built-in Spark functions.

The patterns use possessive quantifiers and lookbehinds to avoid catastrophic backtracking on long
or repetitive text.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    flatten,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from millspark.llm.array_expressions import (
    paged_substring,
    let,
    split_into_pages,
    running,
)

PII_TYPES = ("email", "ip", "card", "phone")

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"(?: ?[\[({](?:at|@)[\])}] ?| (?:at|@) )"
_OBFUSCATED_DOT = r"(?: ?[\[({](?:dot|\.)[\])}] ?| dot |\.)"
# Context keywords that indicate each PII type, and keywords that indicate a non-PII value.
_PII_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|adresse|login|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "tel|t[eé]l[eé](?:ph|f)on[eo]?|phone|call|mobile|cell|fax|handy|dial|contact",
}
_NON_PII_KEYWORDS = "order|invoice|isbn|version|serial|ticket|sku|id|total|item|part|tracking|build|code"
_CONTEXT_CHARS = 24


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(character: Column, position: Column) -> Column:
        digit = (F.ascii(character) - ord("0")) * (1 + position % 2)
        return when(digit > 9, digit - 9).otherwise(digit)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _is_valid_card_number(value: Column) -> Column:
    return let(
        extract_digits(value),
        lambda d: length(d).between(13, 19) & (luhn_remainder(d) == 0),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Finds the leftmost non-overlapping matches of `pattern` in texts prefiltered by `hint`.

    A match that passes `is_certain` is classified as PII based on its format alone.
    """

    kind: str
    hint: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda value: lit(False)

    def proposals(self, text: Column) -> Column:
        """Return an array of (`kind`, `start`, `end`, `value`, `certain`), or null if no match."""

        def build_candidate(value: Column, end: Column) -> Column:
            return struct(
                lit(self.kind).alias("kind"),
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                self.is_certain(value).alias("certain"),
            )

        def locate_matches(matches: Column) -> Column:
            gaps = F.slice(split(text, self.pattern), 1, size(matches))
            segment_lengths = zip_with(
                gaps, matches, lambda gap, match: length(gap) + length(match)
            )
            ends = running(segment_lengths, operator.add)
            return when(size(matches) > 0, zip_with(matches, ends, build_candidate))

        return let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)


_DIGIT_PATTERN = "[0-9]"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    CandidateGenerator(
        "card", _DIGIT_PATTERN, "[0-9](?:[ -]?[0-9])++", _is_valid_card_number
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
    # An email address obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        rf"(?i){_OBFUSCATED_AT}[a-z0-9-]{{1,63}}{_OBFUSCATED_DOT}[a-z]",
        rf"(?i)(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_OBFUSCATED_AT}[a-z0-9-]++(?:{_OBFUSCATED_DOT}[a-z]++)++",
    ),
    # A defanged IPv4 address (dots in brackets), and an IPv6 address.
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"(?<![0-9])[0-9]{1,3}(?:[\[(](?:\.|dot)[\])][0-9]{1,3}){3}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        _DIGIT_PATTERN,
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
    ),
    # A card number that is adjacent to other numbers or has unusual separators.
    CandidateGenerator(
        "card",
        _DIGIT_PATTERN,
        r"(?<!\d)(?:\d{13,19}|\d{4}([ ./_-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    # An international phone number followed by other numbers.
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"\+\d{1,3}[ .-](?:\(\d{1,5}\) ?)?\d{1,5}([ .-])\d{2,8}(?:\1\d{2,4}){0,3}(?!\d)",
    ),
    # A phone number without a country code: in a common format, or as any group of digits.
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![0-9])(?:[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}|0[0-9]([ .])[0-9]{2}(?:\2[0-9]{2}){3})\b",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT_PATTERN,
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?)?[0-9]{2,12}+(?:[ ./-][0-9]{2,8}+){0,4}(?!\w)",
    ),
)


def _extract_features(candidate: Column, before: Column, after: Column) -> list[Column]:
    kind = candidate["kind"]
    value = candidate["value"]
    has_pii_keyword = coalesce(
        *(
            when(kind == k, before.rlike(rf"\b(?:{keywords})\b"))
            for k, keywords in _PII_KEYWORDS.items()
        )
    )
    return [
        *(kind == name for name in PII_TYPES),
        length(value),
        length(extract_digits(value)),
        regexp_count(value, lit("[0-9]+")),
        regexp_count(value, lit(":")),
        F.ascii(value),
        _is_valid_card_number(value),
        value.contains("::"),
        value.rlike(r"[\[({]"),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|info|io|uk)$"),
        value.rlike(r"(?i)\Wdot\W"),
        value.rlike(r"^\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
        value.rlike(
            r"^(?:19|20)[0-9]{2}[./-]|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}"
        ),
        value.rlike(r"^[0-9]{1,3}(?:[ .][0-9]{3}){1,5}$"),
        has_pii_keyword,
        before.rlike(rf"\b(?:{_NON_PII_KEYWORDS})\b"),
        before.rlike(r"[\pL=_/#$€-]\z"),
        after.rlike(r"^(?:\pL|[.,:/-][0-9])"),
    ]


def find_candidate_spans(text: Column) -> Column:
    """Return candidates from all generators, with format and context `features`. They may overlap."""

    def featurize_candidate(candidate: Column, pages: Column) -> Column:
        start, end = candidate["start"], candidate["end"]
        context = array(
            lower(
                paged_substring(pages, greatest(start - _CONTEXT_CHARS, lit(0)), start)
            ),
            paged_substring(pages, end, end + 2),
        )
        features = let(
            context,
            lambda c: array(
                *(f.cast("double") for f in _extract_features(candidate, c[0], c[1]))
            ),
        )
        fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "certain")
        )
        return struct(*fields, when(~candidate["certain"], features).alias("features"))

    def featurize_all(candidates: Column) -> Column:
        pages = when(size(candidates) > 0, split_into_pages(text))
        return let(
            pages,
            lambda pages: transform(
                candidates, lambda c: featurize_candidate(c, pages)
            ),
        )

    def find_candidates_for_hint(hint: str) -> Column:
        matches = array(
            *(
                generator.proposals(text)
                for generator in CANDIDATE_GENERATORS
                if generator.hint == hint
            )
        )
        return when(
            text.rlike(hint), flatten(F.filter(matches, lambda part: part.isNotNull()))
        )

    groups = array(
        *map(
            find_candidates_for_hint,
            dict.fromkeys(generator.hint for generator in CANDIDATE_GENERATORS),
        )
    )
    spans = flatten(F.filter(groups, lambda group: group.isNotNull()))
    # Drop uncertain candidates shorter than a minimal address such as "1.2.3.4".
    spans = F.filter(spans, lambda c: c["certain"] | (c["end"] - c["start"] >= 7))
    return let(spans, featurize_all)
