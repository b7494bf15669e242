"""Feature extraction for PII candidates: boolean features packed into a single integer bitmask."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, lit, when

from carestrata.llm.common.arrays import bind_once
from carestrata.llm.pii.candidates import PII_KINDS, extract_digits

# Context keywords that indicate each kind of PII, and keywords that indicate non-PII numbers.
_PII_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|host|address|client|server|from",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|call|mobile|cell|fax",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|secret|key|apikey|password|passwd|bearer|auth|credential",
}
_NON_PII_KEYWORDS = (
    "order|invoice|serial|tracking|ticket|ref|sku|part|isbn|version|build|timestamp|"
    "commit|checksum|hash|sha|md5|uuid|total"
)

_DIGIT_COUNT_THRESHOLDS = (7, 9, 10, 11, 13, 15, 17)
_LENGTH_THRESHOLDS = (10, 12, 16, 24, 32)
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"[(\[{]",
    "-",
    r"\.",
    " ",
    "/",
    "_",
    "::",
    "(?::[^:]*+){6}",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    r"\d{3}[ .-]\d{4}$",
    r"(?i)\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$",
)
_LEFT_CONTEXT_PATTERNS = (r"[=:]\s*[\"']?$", r"[\"']$", r"[$€£#]\s?$", r"\w[./-]$")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[./:-]\w",
    r"(?i)^ ?(?:usd|eur|units|items|bytes|km|kg|ms)\b",
)


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, validation result, format and context as a bitmask."""
    kind = candidate["kind"]
    value = candidate["value"]
    before = candidate["before"]

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\pL)(?:{keywords})s?(?!\pL)\PL*+(?:\pL++\PL*+){{0,2}}$"
        )

    def build_flags(digit_count: Column) -> Column:
        return array(
            *(kind == name for name in PII_KINDS),
            candidate["checked"],
            *(digit_count >= count for count in _DIGIT_COUNT_THRESHOLDS),
            *(F.length(value) >= length for length in _LENGTH_THRESHOLDS),
            *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
            coalesce(
                *(
                    when(kind == name, is_preceded_by(keywords))
                    for name, keywords in _PII_KEYWORDS.items()
                )
            ),
            is_preceded_by(_NON_PII_KEYWORDS),
            *(before.rlike(pattern) for pattern in _LEFT_CONTEXT_PATTERNS),
            *(candidate["after"].rlike(pattern) for pattern in _RIGHT_CONTEXT_PATTERNS),
        )

    bits = bind_once(F.length(extract_digits(value)), build_flags)
    return aggregate(
        bits, lit(0).cast("bigint"), lambda acc, bit: 2 * acc + bit.cast("int")
    )
