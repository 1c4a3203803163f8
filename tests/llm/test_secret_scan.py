"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import re
from base64 import encodebytes, urlsafe_b64encode
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from redress.llm import queries
from redress.llm.kernels.key_formats import is_private_key

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_pem(label: str, data: bytes, headers: str = "", checksum: str = "") -> str:
    body = f"{headers}{encodebytes(data).decode()}{checksum}"
    return f"-----BEGIN {label}-----\n{body}-----END {label}-----"


def token(header: bytes, signature_bytes: int) -> str:
    parts = (header, b'{"sub":"nobody"}', b"\xfe" * signature_bytes)
    return ".".join(urlsafe_b64encode(part).decode().rstrip("=") for part in parts)


def encode_length_prefixed(*values: bytes) -> bytes:
    return b"".join(len(value).to_bytes(4) + value for value in values)


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(0x30, encode_der(2, b"\0"), *[encode_der(2, b"\x55" * 40)] * 8)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, b"\x55" * 32)),
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, b"\xee" * 32),
    encode_der(0xA0, encode_der(6, b"\x2b\x81")),
)
PUBLIC_KEY = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, b"\x55" * 33))
SSH_KEY = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(b"p", b"s")
)
PGP_USER_ID_PACKET = b"\xb4\x06nobody"
OLD_FORMAT_PGP_KEY = b"\x95\x01\x01\x04" + b"\x55" * 256 + PGP_USER_ID_PACKET
NEW_FORMAT_PGP_KEY = (
    b"\xc5\xc0\x08\x06"
    + b"\x55" * 199
    + b"\xcd\x01x\xc2\xff"
    + encode_length_prefixed(b"signature")
)
CIPHER_HEADERS = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'AB' * 16}\n\n"


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sampled_from(
        [RSA_KEY, PKCS8_KEY, EC_KEY, SSH_KEY, OLD_FORMAT_PGP_KEY, NEW_FORMAT_PGP_KEY]
    ),
    st.integers(0, 45),
    st.binary(),
)
def test_parser_handles_truncated_and_corrupted_keys(key, offset, noise):
    assert is_private_key(key[:offset]) == (offset >= len(key))
    assert is_private_key(key[:offset] + noise + key[offset + len(noise) :]) in (
        True,
        False,
    )
