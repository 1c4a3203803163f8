"""Detect private keys and signed tokens in encoded data by parsing their structure."""

import base64
import json
import re

# DER tags, and the leading tag sequence of each private key format.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_RSA, _DSA = (_INTEGER,) * 9, (_INTEGER,) * 6
_EC_KEY_TAGS = (_INTEGER, _OCTETS)
_WRAPPED = (_INTEGER, _SEQUENCE, _OCTETS)
_ENCRYPTED = (_SEQUENCE, _OCTETS)
_MAX_DEPTH = 16

# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Tag and valid versions of an OpenPGP secret-key packet (RFC 9580).
_SECRET_KEY_PACKET = 5
_OPENPGP_VERSIONS = range(3, 7)

# Keys embedded in source code or JSON have escaped line breaks.
_LINE_BREAK = re.compile(r"[\r\n]|(?<!\\)\\++[rn]")
_CHECKSUM_LINE = re.compile(r"=[A-Za-z0-9+/]{4}")
_MIN_KEY_BYTES = 48

# Signature sizes in bytes for JWS algorithms with a fixed-length signature (RFC 7518).
_SIGNATURE_BYTES = {
    "none": 0,
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}
_MIN_SIGNATURE_BYTES = 32

# A DER element: its tag, and either its raw bytes or its nested elements.
Element = tuple[int, "memoryview | list[Element]"]


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def from_hex(encoded: str) -> bytes:
    """Decode a hex string; return empty bytes if invalid."""
    try:
        return bytes.fromhex(encoded.removeprefix("0x"))
    except ValueError:
        return b""


def is_armoured_key(body: str) -> bool:
    """Return whether the text between BEGIN and END lines is a private key, encrypted or not."""
    lines = [line.strip() for line in _LINE_BREAK.split(body)]
    headers = dict(line.split(":", 1) for line in lines if ":" in line)
    data_lines = (
        line for line in lines if ":" not in line and not _CHECKSUM_LINE.fullmatch(line)
    )
    data = from_base64(re.sub(r"[\s\\]", "", "".join(data_lines)))
    # With a DEK-Info header the key is encrypted, so its length must be a multiple of the IV size.
    if iv := from_hex(headers.get("DEK-Info", "").partition(",")[2]):
        return len(data) >= _MIN_KEY_BYTES and len(data) % len(iv) == 0
    return is_private_key(data)


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one PKCS #1, PKCS #8, SEC 1, DSA, OpenSSH or OpenPGP key."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _is_openssh_key(memoryview(data)[len(_OPENSSH_MAGIC) :])
        if data[0] != _SEQUENCE:
            return _is_openpgp_key(memoryview(data))
        ((_, fields),) = _elements(memoryview(data), _MAX_DEPTH)
        return _is_der_key(fields)
    except (ValueError, IndexError):
        return False


def _elements(data: memoryview, max_depth: int) -> list[Element]:
    """Parse DER elements recursively, requiring each level to consume its buffer exactly."""
    elements = []
    while data:
        tag, length, start = data[0], data[1], 2
        if length >= 0x80:
            start += length - 0x80
            length = int.from_bytes(data[2:start])
        if start + length > len(data) or not max_depth:
            raise ValueError("not DER")
        content = data[start : start + length]
        data = data[start + length :]
        elements.append(
            (tag, _elements(content, max_depth - 1) if tag & _CONSTRUCTED else content)
        )
    return elements


def _is_der_key(fields: list[Element]) -> bool:
    tags, values = zip(*fields)
    if tags == _ENCRYPTED:
        tag, scheme = values[0][0]
        return tag == _OBJECT_ID and bytes(scheme).startswith(_PASSWORD_SCHEMES)
    if values[0] not in (b"\0", b"\1"):
        return False
    if tags[:3] == _WRAPPED:
        return values[1][0][0] == _OBJECT_ID
    if tags[:2] == _EC_KEY_TAGS:
        return values[0] == b"\1" and len(values[1]) >= 20
    return tags[:9] == _RSA or tags == _DSA


def _is_openssh_key(data: memoryview) -> bool:
    def skip_field(remaining: memoryview) -> memoryview:
        end = 4 + int.from_bytes(remaining[:4])
        if end > len(remaining):
            raise ValueError("a field overruns the key")
        return remaining[end:]

    for _ in ("cipher", "key derivation", "its options"):
        data = skip_field(data)
    n_keys, data = int.from_bytes(data[:4]), data[4:]
    # The public keys are followed by a single field containing all private keys.
    for _ in range(n_keys + 1):
        data = skip_field(data)
    return n_keys > 0 and not data


def _is_openpgp_key(data: memoryview) -> bool:
    """Check for a secret-key packet followed by one or more packets, with no trailing bytes."""
    tag, key, remaining = _read_packet(data)
    if tag != _SECRET_KEY_PACKET or key[0] not in _OPENPGP_VERSIONS or not remaining:
        return False
    while remaining:
        _, _, remaining = _read_packet(remaining)
    return True


def _read_packet(data: memoryview) -> tuple[int, memoryview, memoryview]:
    """Read an old- or new-format OpenPGP packet and return (tag, body, remaining bytes)."""
    header_format, tag = divmod(data[0], 0x40)
    if header_format == 0b10:
        tag, start = tag >> 2, 1 + (1 << (tag & 0b11))
        length = int.from_bytes(data[1:start])
    elif data[1] < 192:
        start, length = 2, data[1]
    elif data[1] < 255:
        start = 3
        length = (data[1] - 192) * 256 + data[2] + 192
    else:
        start, length = 6, int.from_bytes(data[2:6])
    if header_format < 0b10 or start + length > len(data):
        raise ValueError("not an OpenPGP packet")
    return tag, data[start : start + length], data[start + length :]


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the parts form a JWS whose signature size matches the header's algorithm."""
    try:
        fields = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or not from_base64(payload):
        return False
    size = len(from_base64(signature))
    return size == _SIGNATURE_BYTES.get(algorithm, max(size, _MIN_SIGNATURE_BYTES))
