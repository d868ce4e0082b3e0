"""Secret detection rules, with validators for credentials that embed a checksum."""

from __future__ import annotations

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass

# Encoding alphabets, ordered by digit value.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0OIl")
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# The generator of the Bech32 checksum (BIP 173).
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keywords are matched against a copy of the text normalized with one of these translation tables.
# Hex strings have no fixed prefix, so the second table maps them to the keyword "000...".
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
HEX_TO_ZERO_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)


@dataclass(frozen=True)
class SecretRule:
    """A rule for one kind of secret. Every ``pattern`` match starts with one of the ``keywords``.

    Non-ASCII characters are replaced with question marks before matching. A match rejected by
    ``confirm`` is dropped, and the search for this kind resumes after it.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    confirm: Callable[[re.Match[str]], bool] = bool
    folding: bytes = LOWERCASE_TABLE


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _has_long_value(match: re.Match[str]) -> bool:
    return len(match[2]) >= 6


def _has_key_id_length(match: re.Match[str]) -> bool:
    return len(match[0]) >= 20


def _has_crc32(match: re.Match[str]) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _has_double_sha256(match: re.Match[str]) -> bool:
    value = _decode_base_n(match[0], BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_bech32_checksum(match: re.Match[str]) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    high_bits = [ord(char) >> 5 for char in prefix]
    low_bits = [ord(char) & 31 for char in prefix]
    checksum = 1
    for value in (*high_bits, 0, *low_bits, *map(BECH32.index, data)):
        carry = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (carry >> bit & 1)
    return checksum == 1


def _has_jwt_alg_header(match: re.Match[str]) -> bool:
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(match["header"] + "=="))
    except (ValueError, RecursionError):
        return False


# Provider-agnostic secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _has_long_value,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", _has_key_id_length),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]{24,}", folding=HEX_TO_ZERO_TABLE),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    SecretRule(
        "npm_token",
        ("npm_",),
        r"\bnpm_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    SecretRule(
        "wallet_key",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{BASE58}]{{107}}\b",
        _has_double_sha256,
    ),
    SecretRule(
        "age_key",
        ("age-secret-key-1",),
        rf"\bAGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        _has_bech32_checksum,
    ),
    SecretRule(
        "web_token",
        ("eyj",),
        r"(?<![\w-])(?P<header>eyJ[\w-]+)\.[\w-]+\.[\w-]{16,}",
        _has_jwt_alg_header,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{40,}-----END \1-----",
    ),
)

DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES
