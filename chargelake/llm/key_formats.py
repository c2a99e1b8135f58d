"""Structure-based detection of private keys and signed tokens in binary data."""

from __future__ import annotations

import base64
import json
import re
from contextlib import suppress

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 16
_OPENSSH_MAGIC = b"openssh-key-v1\x00"

# Possible first bytes of an OpenPGP secret-key packet, and the tags of its associated packets (RFC 4880).
_OPENPGP_HEADERS = (0x94, 0x95, 0x96, 0xC5)
_OPENPGP_KEY_PARTS = (2, 7, 12, 13, 14, 17)

# Public key fields per OpenPGP algorithm: an MPI (n), or a curve OID or KDF parameters with a one-byte length (s).
_OPENPGP_FIELDS = {
    1: "nn",
    2: "nn",
    3: "nn",
    16: "nnn",
    17: "nnnn",
    18: "sns",
    19: "sn",
    22: "sn",
}
_OPENPGP_PROTECTIONS = (0, 253, 254, 255)

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 2049)
    ),
}


def decode_base64(digits: str) -> bytes:
    """Decode unpadded standard or URL-safe Base64, ignoring any incomplete trailing byte."""
    return base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )


def decode_hex(digits: str) -> bytes:
    """Decode a hex string, ignoring any incomplete trailing byte."""
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def detect_private_key(data: memoryview) -> tuple[str, int] | None:
    """Return the type and size of the private key at the start of ``data``.

    Returns ``None`` for anything else, including public keys and certificates.
    """
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return _detect_openssh_key(data)
        return (
            _detect_openpgp_key(data)
            if data[0] in _OPENPGP_HEADERS
            else _detect_der_key(data)
        )
    except (ValueError, IndexError):
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the signature length is valid for the algorithm in the JSON Web Token header."""
    try:
        return (
            len(decode_base64(signature))
            in _SIGNATURE_BYTES[json.loads(decode_base64(header))["alg"]]
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def _detect_der_key(data: memoryview) -> tuple[str, int] | None:
    tag, body, size = _parse_der_value(data, 0)
    fields = _parse_der_fields(body) if tag == _SEQUENCE else []
    tags = [tag for tag, _ in fields]
    has_version = bool(fields) and fields[0] in (
        (_INTEGER, b"\x00"),
        (_INTEGER, b"\x01"),
    )
    if has_version and tags[:9] == [_INTEGER] * 9:
        return "rsa_key", size
    if has_version and tags == [_INTEGER] * 6:
        return "dsa_key", size
    if has_version and tags[1:2] == [_OCTETS] and len(fields[1][1]) >= 20:
        return "ec_key", size
    if (
        has_version
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and fields[1][1][:1] == bytes([_OBJECT_ID])
    ):
        return "pkcs8_key", size
    # Match the OIDs of the PKCS #5 and PKCS #12 password-based encryption schemes.
    if tags == [_SEQUENCE, _OCTETS] and re.match(
        rb"(?s)\x06.\x2a\x86\x48\x86\xf7\x0d\x01[\x05\x0c]", fields[0][1]
    ):
        return "encrypted_key", size
    return None


def _parse_der_value(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the DER value at ``offset``."""
    tag, size = data[offset : offset + 2]
    offset += 2
    if size & 0x80:
        n_length_bytes = size & 0x7F
        size = int.from_bytes(data[offset : offset + n_length_bytes], "big")
        offset = offset + n_length_bytes
    if offset + size > len(data):
        raise ValueError("a value is longer than what holds it")
    return tag, data[offset : offset + size], offset + size


def _parse_der_fields(body: memoryview, depth: int = 0) -> list[tuple[int, memoryview]]:
    """Parse all of ``body`` into (tag, content) pairs, recursively validating the lengths of nested values."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("no key is nested so deeply")
    fields, offset = [], 0
    while offset < len(body):
        tag, content, offset = _parse_der_value(body, offset)
        if tag & _CONSTRUCTED:
            _parse_der_fields(content, depth + 1)
        fields.append((tag, content))
    return fields


def _detect_openssh_key(data: memoryview) -> tuple[str, int] | None:
    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4], "big")
            if offset > len(data):
                raise ValueError("a string is longer than the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    n_keys = int.from_bytes(data[offset : offset + 4], "big")
    return ("openssh_key", skip_strings(offset + 4, n_keys + 1)) if n_keys else None


def _detect_openpgp_key(data: memoryview) -> tuple[str, int] | None:
    """Detect a version 4 secret key, including the user IDs, signatures and secret subkeys that follow it."""
    _, body, end = _parse_openpgp_packet(data, 0)
    if body[0] != 4 or body[5] not in _OPENPGP_FIELDS:
        return None
    offset = 6
    for field in _OPENPGP_FIELDS[body[5]]:
        offset += (
            1 + body[offset]
            if field == "s"
            else 2 + (int.from_bytes(body[offset : offset + 2], "big") + 7) // 8
        )
    if body[offset] not in _OPENPGP_PROTECTIONS:
        return None
    with suppress(ValueError, IndexError):
        while (packet := _parse_openpgp_packet(data, end))[0] in _OPENPGP_KEY_PARTS:
            end = packet[2]
    return "openpgp_key", end


def _parse_openpgp_packet(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the packet at ``offset``. Supports old- and new-format headers."""
    header, length_byte = data[offset : offset + 2]
    if not header & 0x80:
        raise ValueError("no packet begins like this")
    if not header & 0x40:
        tag = header >> 2 & 0x0F
        start = offset + 1 + (1 << (header & 3))
        size = int.from_bytes(data[offset + 1 : start], "big")
    elif length_byte < 192:
        tag = header & 0x3F
        start = offset + 2
        size = length_byte
    elif length_byte < 224:
        tag = header & 0x3F
        start = offset + 3
        size = ((length_byte - 192) << 8) + data[offset + 2] + 192
    else:
        tag = header & 0x3F
        start = offset + 6
        size = int.from_bytes(data[offset + 2 : offset + 6], "big")
    if start + size > len(data):
        raise ValueError("a packet is longer than the key")
    return tag, data[start : start + size], start + size
