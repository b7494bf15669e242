"""Synthetic annotated sentences with random values, for training when no labeled data exists."""

import random
import string
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from carestrata.operators.frames import create_local_df

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

# Character set for each placeholder in a format. "!" is replaced with a Luhn check digit.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_GENERIC_TEMPLATES = [
    "{}",
    "{}",
    "see {}",
    "it is {}",
    '"{}"',
    "({})",
    "note: {}",
    "### {}",
]
_NUMBER_TEMPLATES = [
    "order {}",
    "invoice no. {}",
    "serial: {}",
    "tracking number {}",
    "ticket #{}",
]
_DIGEST_TEMPLATES = ["commit {}", 'checksum = "{}"', "sha: {}", "uuid {}", "build {}"]

# Per kind: keyword templates, unambiguous formats, and formats that are PII only after a keyword.
_PII_FORMATS = {
    "email": (
        ["email {}", "contact: {}", "write to {}"],
        [
            "~~~~.~~@~~~~~.com",
            "~~~~~ [at] ~~~~ [dot] org",
            "~~~#(at)~~~~~~.~~",
            "~~~~~~ at ~~~~~ dot com",
            "~~~.~~ AT ~~~ DOT ~~~~ DOT net",
            "~~~~ @ ~~~~~.de",
        ],
        ["~~~~~ at ~~~~ dot ~~"],
    ),
    "ip": (
        ["ip {}", "host = {}", "client address: {}"],
        ["1##.##.#.1##", "2###:%%%::%%%%:%%", "2###:%%%%:%%%%:%:%%%%:%%%%:%%%:%%%%"],
        [],
    ),
    "card": (
        ["card {}", "credit card number: {}", "Visa {}"],
        [
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ],
        ["4###############", "5###-####-####-####"],
    ),
    "phone": (
        ["phone: {}", "call me at {}", "Tel. {}", "fax {}"],
        [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "1-###-###-####",
            "+1 (###) ###-####",
        ],
        ["##########", "0## #### ####", "0### ### ###", "### ### ####"],
    ),
    "ssn": (
        ["SSN {}", "social security number: {}"],
        ["###-##-####"],
        ["#########", "### ## ####"],
    ),
    "iban": (
        ["IBAN {}", "account: {}", "transfer to {}"],
        ["DE## #### #### #### #### ##", "GB## ^^^^ #### #### #### ##", "FR" + "#" * 25],
        ["BE" + "#" * 14],
    ),
    "secret": (
        [
            'token = "{}"',
            "api_key: {}",
            "Bearer {}",
            "the password is {}",
            "SECRET='{}'",
        ],
        ["~~_~~~~_#" + "*" * 24],
        [
            "%" * 32,
            "%" * 40,
            "#" + "*" * 23,
            "#" + "^" * 19,
            "#" + "*" * 20 + "/" + "*" * 18,
        ],
    ),
}
# Hard negatives: templates and formats for values that only resemble PII.
_NON_PII_FORMATS = [
    (
        _NUMBER_TEMPLATES,
        ["###-###-####", "###-##-####", "####-####-####-####", "AB" + "#" * 14],
    ),
    (
        _GENERIC_TEMPLATES + _NUMBER_TEMPLATES,
        ["#" * size for size in (4, 9, 10, 11, 13, 15, 16, 16, 16, 22)],
    ),
    (
        _GENERIC_TEMPLATES,
        ["20##-0#-1#", "1#:3#:0#", "### ### ###", "###.###.###", "19## 19## 20##"],
    ),
    (
        _GENERIC_TEMPLATES + ["version {}"],
        ["1#.#.3###.###", "###.9##.###.###", "AB##^^^^^^^^"],
    ),
    (
        ["${}", "{} units", "{} bytes", "total: {} EUR"],
        ["#########", "##########", "### ### ###"],
    ),
    (
        _GENERIC_TEMPLATES + _DIGEST_TEMPLATES,
        ["%" * 32, "%" * 40, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"],
    ),
    (
        _GENERIC_TEMPLATES,
        [
            "~~~~/~~~~~~/20##/~~~~~-~~~~",
            "~~~~~~_~~~~~_~~~~~~_v#",
            "~~~~ at ~~~ dot ~~~~~",
        ],
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, samples_per_format: int = 12, seed: int = 0
) -> DataFrame:
    """Generate ``samples_per_format`` sentences per template and format, with PII spans annotated."""
    rng = random.Random(seed)
    specs = [(None, templates, formats) for templates, formats in _NON_PII_FORMATS]
    for kind, (keyword_templates, unambiguous, ambiguous) in _PII_FORMATS.items():
        specs += [
            (kind, _GENERIC_TEMPLATES + keyword_templates, unambiguous),
            (kind, keyword_templates, ambiguous),
        ]

    def build_example(kind: str | None, template: str, value_format: str) -> tuple:
        prefix, suffix = template.split("{}")
        before = _generate_value("~~~~~ ~~~ ", rng) + prefix
        value = _generate_value(value_format, rng)
        spans = [(kind, len(before), len(before) + len(value))] if kind else []
        after = suffix + _generate_value(
            rng.choice([" ~~~~", ". ~~", ", ~~~", ""]), rng
        )
        return before + value + after, spans

    rows = [
        build_example(kind, template, value_format)
        for kind, templates, formats in specs
        for template, value_format, _ in product(
            templates, formats, range(samples_per_format)
        )
    ]
    return create_local_df(spark, rows, ANNOTATED_SCHEMA)


def _generate_value(value_format: str, rng: random.Random) -> str:
    value = "".join(rng.choice(_ALPHABETS.get(char, char)) for char in value_format)
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("!", str(-luhn_sum % 10))
