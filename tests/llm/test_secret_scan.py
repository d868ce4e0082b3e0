"""Tests for secret detection and masking. All credentials are synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import zlib

import pytest

from stayline.llm import queries
from stayline.llm.secret_rules import (
    BASE58,
    BASE62,
    BECH32,
    BECH32_GENERATOR,
    DEFAULT_RULES,
)
from stayline.llm.secret_scan import SecretScanner, find_secrets, mask_secrets
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    read_sample_column,
    with_conflicting_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number, alphabet, width):
    base = len(alphabet)
    return "".join(
        alphabet[number // base**pos % base] for pos in reversed(range(width))
    )


def make_crc_token(prefix):
    body = "MadeUpForThisTest".ljust(30, "X")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)


def wallet_key():
    payload = bytes.fromhex("0488ade4") + bytes(74)
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    return encode_base_n(int.from_bytes(payload_with_checksum, "big"), BASE58, 111)


def age_key():
    prefix, checksum = b"age-secret-key-", 1
    for value in [*(b >> 5 for b in prefix), 0, *(b & 31 for b in prefix), *[0] * 58]:
        terms = [
            term
            for bit, term in enumerate(BECH32_GENERATOR)
            if checksum >> 25 + bit & 1
        ]
        checksum = checksum % 2**25 * 32 ^ value
        for term in terms:
            checksum ^= term
    return f"{prefix.decode()}1{encode_base_n(checksum ^ 1, BECH32, 58)}".upper()


def test_prefiltered_scan_matches_full_text_scan():
    rng = random.Random(4)
    scanner = SecretScanner(DEFAULT_RULES)
    parts = [
        "token",
        "TOKEN",
        "toKen",
        "to\u212aen",
        "Api_Key",
        "apikey",
        "passwd",
        "secret",
        "İ",
        "😀",
    ]
    parts += [
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "abc",
        "AKIA",
        "akia",
        "ABCD1234",
        "0123456789ab",
        "-",
    ]
    for _ in range(5_000):
        text = "".join(rng.choices(parts, [1] * 10 + [3] * 12, k=rng.randint(0, 30)))
        assert scanner.scan(text) == plain_spans(text)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github_token", make_crc_token("ghp_")),
        ("npm_token", make_crc_token("npm_")),
        ("wallet_key", wallet_key()),
        ("age_key", age_key()),
    ],
)
def test_detects_credential_only_with_valid_checksum(kind, secret):
    scanner = SecretScanner(DEFAULT_RULES)
    assert scanner.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.scan(f"é {secret[:20]}Z{secret[21:]}.") == []


def test_detects_jwts_and_private_keys_only_when_well_formed():
    def make_jwt(header):
        return f"{base64.urlsafe_b64encode(header).decode().rstrip('=')}.e30.{'x' * 20}"

    key = (
        f"-----BEGIN EC PRIVATE KEY-----\n{'MadeUp' * 10}\n-----END EC PRIVATE KEY-----"
    )
    texts = [
        make_jwt(b'{"alg":"HS256"}'),
        make_jwt(b'{"no":1}'),
        make_jwt(b'{"broken'),
        key,
        key[:-30],
    ]
    kinds = [
        [span[0] for span in SecretScanner(DEFAULT_RULES).scan(text)] for text in texts
    ]
    assert kinds == [["web_token"], [], [], ["private_key"], []]


def test_find_and_mask_handle_edge_cases(table):
    secret_text = "😀 token = '" + "ab12" * 8 + "' end"
    texts = [
        None,
        "",
        secret_text,
        secret_text,
        "f" * 200_000 + " x" * 1_000_000 + secret_text,
    ]
    docs_df = with_conflicting_columns(
        table(DOCS_SCHEMA, *zip([1, 2, 3, 3, None], texts))
    )
    actual = find_secrets(docs_df.selectExpr("*", "1 AS secrets")).collect()
    assert [list(map(tuple, row.secrets)) for row in actual] == list(
        map(plain_spans, texts)
    )
    masked_rows = mask_secrets(docs_df.selectExpr("*", "1 AS secrets")).collect()
    assert [(row.text, row.secrets) for row in masked_rows[:3]] == [
        (None, 1),
        ("", 1),
        ("😀 [ASSIGN]' end", 1),
    ]
    assert find_secrets(table(DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_reference(spark, larger_folder):
    def build_expected_row(spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    texts = read_sample_column(larger_folder, "documents", "doc_id", "text")
    expected = {
        doc_id: build_expected_row(plain_spans(text)) for doc_id, text in texts.items()
    }
    assert collect_by_id(queries.secret_findings(spark, larger_folder)) == expected
