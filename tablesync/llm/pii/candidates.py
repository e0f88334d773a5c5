"""Pattern recognizers that generate candidate PII spans, and the features used to classify them.

Every pattern runs in linear time and without deep recursion: quantifiers are bounded or possessive,
and a match cannot start in the middle of a character run that it would have to rescan.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.expressions import let, prefix_scan

PII_TYPES = ("email", "ip", "card", "phone", "national_id", "secret")

_CONTEXT_CHARS = 32

# Keywords that precede each PII type, and keywords that precede non-personal numbers and codes.
_CONTEXT_KEYWORDS = {
    "email": "e-?mail|contact|write to|reach",
    "ip": "ip|ipv6|address|client|host|login from",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|national id|tax id",
    "secret": "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer",
}
_NON_PII_KEYWORDS = (
    "order|invoice|isbn|serial|sku|part|ticket|tracking|version|build|commit|checksum|sha1|sha256"
    "|md5|total|timestamp"
)
_FILLER_WORDS = "number|no|is|me|us|at"

# API key prefixes of widely used services.
_API_KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|gho_|xox[bp]-|sk_live_|sk-|eyJ"


class PatternRecognizer(NamedTuple):
    """A regex for one PII type, and a validator that marks a match as certain PII."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda _: F.lit(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column, min_digits: int) -> Column:
    def is_valid(digits: Column) -> Column:
        weighted = F.transform(
            F.split(F.reverse(digits), ""),
            lambda digit, i: digit.cast("int") * (1 + i % 2),
        )
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + n - (n > 9).cast("int") * 9
        )
        return F.when(
            F.length(digits).between(min_digits, 19), total % 10 == 0
        ).otherwise(False)

    return let(_extract_digits(value), is_valid)


_IPV4_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT, _DOT = (rf"(?: ?[\[(]{word}[\])] ?| {word} )" for word in ("at", "dot"))
_TOKEN_CHAR = "[A-Za-z0-9_+/-]"

# Recognizers, keyed by a cheap prefilter regex that a text must match for any of them to match.
_RECOGNIZERS = {
    "@": [
        PatternRecognizer(
            "email",
            rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            lambda _: F.lit(True),
        )
    ],
    r"dot[\]) ]": [
        PatternRecognizer(
            "email",
            rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        )
    ],
    "[0-9]": [
        PatternRecognizer(
            "ip",
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
            lambda value: value.rlike(rf"^{_IPV4_OCTET}(?:\.{_IPV4_OCTET}){{3}}$"),
        ),
        PatternRecognizer(
            "card", r"[0-9](?:[\x20-]?[0-9])++", lambda value: _passes_luhn(value, 16)
        ),
        PatternRecognizer(
            "card",
            r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
            r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])",
        ),
        PatternRecognizer(
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: F.length(_extract_digits(value)).between(8, 15),
        ),
        PatternRecognizer(
            "phone",
            r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-]?)"
            r"[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
        ),
        PatternRecognizer("phone", r"(?<![0-9])0[1-9](?:[ .][0-9]{2}){4}(?![0-9])"),
        PatternRecognizer(
            "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
        ),
    ],
    "[:=]": [
        PatternRecognizer(
            "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"
        ),
        PatternRecognizer("secret", r"""(?<=[:=] ?["']?)[^\s"',;]{6,}+"""),
    ],
    f"{_TOKEN_CHAR}{{16}}": [
        PatternRecognizer(
            "secret",
            rf"(?<!{_TOKEN_CHAR})(?![A-Z]?[a-z]*+(?!{_TOKEN_CHAR})){_TOKEN_CHAR}{{16,}}+",
        )
    ],
}


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans as ``kind, start, end, certain, features``. Spans may overlap.

    Offsets are zero-based code points with an exclusive end. The text must not be null.
    """
    match_arrays = [
        F.when(
            text.rlike(prefilter),
            F.concat(*[_find_matches(text, r) for r in recognizers]),
        )
        for prefilter, recognizers in _RECOGNIZERS.items()
    ]
    return F.transform(
        F.flatten(F.array_compact(F.array(*match_arrays))),
        lambda match: F.struct(
            *[match[name].alias(name) for name in ("kind", "start", "end", "certain")],
            _extract_features(match).alias("features"),
        ),
    )


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return a recognizer's leftmost matches, with offsets from cumulative match and gap lengths."""

    def build_matches(values_and_gaps: Column) -> Column:
        values = values_and_gaps[0]
        gaps = values_and_gaps[1]

        def build_match(end: Column, i: Column) -> Column:
            value = F.get(values, i)
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                recognizer.certain(value).alias("certain"),
                value.alias("value"),
                F.right(F.get(gaps, i), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, i + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(prefix_scan(lengths, lambda a, b: a + b), build_match)

    values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return let(F.array(values, F.split(text, recognizer.pattern)), build_matches)


def _extract_features(match: Column) -> Column:
    kind, value, before, after = (
        match[name] for name in ("kind", "value", "before", "after")
    )

    def count_chars(char_class: str) -> Column:
        return F.regexp_count(value, F.lit(char_class))

    def preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{keywords})(?: (?:{_FILLER_WORDS}))*\P{{L}}*$"
        )

    format_features = [
        *[kind == name for name in PII_TYPES],
        match["certain"],
        F.length(value),
        *[
            count_chars(char_class)
            for char_class in ("[0-9]", "[a-z]", "[A-Z]", "[^0-9A-Za-z]")
        ],
        _passes_luhn(value, 13),
        value.rlike("^(?:3[47]|4|5[1-5]|6)"),
        value.rlike(r"^\+|[(\[]"),
        value.rlike("^[0-9A-Fa-f:]+$"),
        value.contains("::"),
        value.rlike(f"^(?:{_API_KEY_PREFIXES})"),
    ]
    context_features = [
        F.coalesce(
            *[
                F.when(kind == name, preceded_by(keywords))
                for name, keywords in _CONTEXT_KEYWORDS.items()
            ]
        ),
        preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"(?:[\p{L}0-9]|[0-9][.-])\z")
        | after.rlike(r"^(?:[\p{L}0-9]|[.-][0-9])"),
    ]
    return F.array(
        *[feature.cast("int") for feature in format_features + context_features]
    )
