"""Row-at-a-time Python reference implementations of the text rules, used as test oracles."""

import json
import re
from itertools import groupby

from assayhouse.functions.pii import PATTERNS

_COMBINED_PII_PATTERN = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in PATTERNS.items())
)


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def words(text: str) -> list[str]:
    return re.findall(r"\S+", text, re.ASCII)


def terms(text: str | None) -> list[str]:
    tokens = (
        "".join(chars).lower()
        for is_term, chars in groupby(text or "", str.isalnum)
        if is_term
    )
    return list(dict.fromkeys(tokens))


def statements(text: str | None) -> list[str]:
    return [sentence for sentence in re.split("[.!?\n]", text or "") if terms(sentence)]


def prompt(row: dict) -> str:
    return f"### Question: {row['question'] or ''}\n### Answer: {row['answer'] or ''}"


def pii_hits(text: str | None) -> list[tuple[str, str]]:
    matches = (
        (match.lastgroup, match[0])
        for match in _COMBINED_PII_PATTERN.finditer(text or "")
    )
    return [
        (pii_type, value)
        for pii_type, value in matches
        if _is_valid_pii_match(pii_type, value)
    ]


def _is_valid_pii_match(pii_type: str, value: str) -> bool:
    if pii_type == "iban":
        return (
            int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97 == 1
        )
    if pii_type == "card":
        digits = re.sub(r"\D", "", value)
        return (
            sum(
                map(
                    int,
                    digits[1::2]
                    + "".join(str(2 * int(digit)) for digit in digits[::2]),
                )
            )
            % 10
            == 0
        )
    return pii_type != "ipv4" or max(map(int, value.split("."))) <= 255
