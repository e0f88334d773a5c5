"""Synthetic annotated sentences for training a ``SpanModel`` when no real annotations exist."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tablesync.sources.literal import create_literal_df

# Template syntax: ``{d4}`` expands to four random characters from alphabet ``d``, ``{d3-6}`` to
# between three and six, and ``{luhn}`` to the Luhn check digit of the preceding digits.
_ALPHABETS = {
    "d": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "K": string.ascii_uppercase + "234567",
    "m": string.ascii_letters + string.digits,
}

_NEUTRAL_PREFIXES = ("", "and ", "see ", "then. ", "it was, ", "\n")
_PHONE_PREFIXES = ("call ", "Phone: ", "tel. ", "mobile number ", "Telefon ")
_CARD_PREFIXES = ("card ", "Visa: ", "card number is ", "tarjeta ")
_ORDER_PREFIXES = (
    "order ",
    "Invoice no. ",
    "serial number ",
    "tracking: ",
    "part ",
    "timestamp ",
)
_SECRET_PREFIXES = (
    "password=",
    "Password: ",
    'token = "',
    "api_key='",
    "SECRET=",
    "pwd: ",
)

# Each entry is (PII type, or None for a hard negative; value templates; possible prefixes).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("{a3-9}.{d2}@{a4-8}.example", "{a3-9}@{a5}.example.org"),
        _NEUTRAL_PREFIXES,
    ),
    (
        "email",
        ("{a3-9} [at] {a6} [dot] example", "{a5}(at){a4-9}(dot)example"),
        _NEUTRAL_PREFIXES,
    ),
    ("email", ("{a3-9} at {a6} dot example",), ("email ", "Contact: ", "write to ")),
    (None, ("look at the dot there", "{a3-9} at {a3-6} dot {a3-7}"), _NEUTRAL_PREFIXES),
    (
        "ip",
        ("203.0.113.{d1-2}", "2001:db8::{x1-4}", "fe80::{x4}:{x4}"),
        (*_NEUTRAL_PREFIXES, "host "),
    ),
    (
        "ip",
        ("2001:db8:{x4}:{x4}:{x3}:{x4}:{x1-4}:{x4}",),
        (*_NEUTRAL_PREFIXES, "IP address "),
    ),
    (
        None,
        ("{d1}.{d2}.9{d2-4}.{d1-3}", "{d1-2}:{d1-2}:{d2}"),
        (*_NEUTRAL_PREFIXES, "version "),
    ),
    (
        "card",
        ("4{d14}{luhn}", "53{d13}{luhn}", "37{d12}{luhn}", "34{d2} {d6} {d4}{luhn}"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (
        "card",
        ("4{d3} {d4} {d4} {d3}{luhn}", "6{d3}-{d4}-{d4}-{d3}{luhn}"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    ("card", ("4{d15}", "5{d3} {d4} {d4} {d4}"), _CARD_PREFIXES),
    (
        None,
        ("{d13-19}", "{d16}", "1{d12}", "{d4} {d4} {d4} {d4}"),
        _NEUTRAL_PREFIXES + _ORDER_PREFIXES,
    ),
    (
        None,
        ("{d2-8}", "{d4}-{d2}-{d2}", "{d2} {d3} {d3}", "{d20-32}"),
        _NEUTRAL_PREFIXES + _CARD_PREFIXES,
    ),
    (
        "phone",
        ("+1 ({d3}) 555-{d4}", "({d3}) 555-{d4}", "{d3}-555-{d4}", "{d3}.555.{d4}"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    (
        "phone",
        ("+44 {d2} {d4} {d4}", "06 {d2} {d2} {d2} {d2}"),
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    ("phone", ("{d10}", "0{d2} {d4} {d4}"), _PHONE_PREFIXES),
    (None, ("{d9-12}",), _NEUTRAL_PREFIXES + _ORDER_PREFIXES),
    (None, ("{d3}-{d3}-{d4}", "{d3}-{d2}-{d4}"), _ORDER_PREFIXES),
    ("national_id", ("9{d2}-{d2}-{d4}",), (*_NEUTRAL_PREFIXES, "SSN ")),
    (
        "national_id",
        ("9{d8}", "9{d2} {d2} {d4}"),
        ("SSN: ", "social security number ", "tax id "),
    ),
    (
        "secret",
        ("{x12-64}", "{X40}", "{m8-40}", "{a4-8}{d2-4}!", "{a8-14}"),
        _SECRET_PREFIXES,
    ),
    (
        "secret",
        ("AKIA{K16}", "AKIA{A16}", "ghp_{m36}", "sk_live_{m24}"),
        (*_NEUTRAL_PREFIXES, "key="),
    ),
    ("secret", ("{m24-48}",), ("Bearer ", "token ")),
    (
        None,
        ("{x40}", "{x32-64}"),
        ("commit ", "sha256: ", "checksum=", *_NEUTRAL_PREFIXES),
    ),
    (
        None,
        ("{A16-28}", "{a6}_{a7}_{a5}", "{a8}-{a6}-{d4}", "{a5}/{a8}/{a6}"),
        _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ("{a6-14}", "{A1}{a5-12}", "{a4}{d2-4}"),
        ("note: ", "name=", 'title = "', "Step 2: "),
    ),
    (None, ("//{a6}.example/{a4-12}",), ("https:", "see http:")),
)


def made_up_examples(
    spark: SparkSession, count: int = 2500, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, each with 1-3 PII values or negatives."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text = _fill_template("{A1}{a2-8} {a1-9}", rng)
        spans = []
        for _ in range(rng.randint(1, 3)):
            kind, templates, prefixes = rng.choice(_EXAMPLE_TEMPLATES)
            # Oversample adjacent values: they are the hard cases, as a pattern can span both.
            prefix = (
                "" if "" in prefixes and rng.random() < 0.5 else rng.choice(prefixes)
            )
            value = _fill_template(rng.choice(templates), rng)
            text += f" {prefix}{value}"
            if kind:
                spans.append(
                    {"kind": kind, "start": len(text) - len(value), "end": len(text)}
                )
            text += prefix[-1] if prefix.endswith(("'", '"')) else ""
        rows.append(
            (text + rng.choice(("", " and so on.", ", as agreed", "\nNext")), spans)
        )
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_literal_df(spark, rows, schema).repartition(
        spark.sparkContext.defaultParallelism
    )


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    value = re.sub(r"\{(\w)(\d+)(?:-(\d+))?\}", expand_placeholder, template)
    digits = [int(digit) for digit in reversed(re.findall(r"\d", value))]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return value.replace("{luhn}", str(-total % 10))
