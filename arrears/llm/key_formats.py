"""Parsers that detect private key material from its binary structure alone.

Each returns the secret type, or None for well-formed public data such as a certificate. Data with inconsistent
nested length fields raises ValueError.
"""

import base64
import json

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING_DEPTH = 32
# Encoded OID prefixes for the PKCS #5 and #12 password-based encryption schemes and the PKCS #7 content types.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_OID_PREFIX = bytes.fromhex("2a864886f70d0107")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_JWT_SIGNATURE_LENGTHS = {
    **{f"HS{bits}": [bits // 8] for bits in (256, 384, 512)},
    **{
        f"{padding}{bits}": range(128, 1025)
        for padding in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
}


class _ByteReader:
    def __init__(self, data: bytes):
        self.rest = memoryview(data)

    def take(self, count: int) -> bytes:
        if count > len(self.rest):
            raise ValueError("A length reaches beyond the data")
        chunk, self.rest = self.rest[:count], self.rest[count:]
        return bytes(chunk)

    def number(self, width: int = 1) -> int:
        return int.from_bytes(self.take(width))

    def string(self) -> bytes:
        return self.take(self.number(4))


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, with or without padding."""
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
    )


def detect_key_format(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None if it is not a private key."""
    if data.startswith(_OPENSSH_MAGIC):
        return _detect_openssh_format(_ByteReader(data.removeprefix(_OPENSSH_MAGIC)))
    if data.startswith(b"{"):
        jwk = _parse_json_object(data)
        return "json_web_key" if "kty" in jwk and jwk.keys() & {"d", "k"} else None
    if data.startswith(bytes([_SEQUENCE])):
        ((_, body),) = _parse_der_elements(data)
        return _detect_der_format(_parse_der_elements(body))
    return _detect_pgp_format(_ByteReader(data))


def token_kind(token: str) -> str | None:
    """Classify a JWT as signed or encrypted, or return None if its header and segments match neither format."""
    header_bytes, *parts = map(from_base64, token.split("."))
    header = _parse_json_object(header_bytes)
    if len(parts) == 4:
        return (
            "encrypted_token"
            if {"alg", "enc"} <= header.keys() and len(parts[1]) in (12, 16)
            else None
        )
    is_signed = len(parts) == 2 and len(parts[1]) in _JWT_SIGNATURE_LENGTHS.get(
        str(header.get("alg")), ()
    )
    return "signed_token" if is_signed else None


def _parse_json_object(data: bytes) -> dict:
    try:
        parsed = json.loads(data)
    except RecursionError as error:
        raise ValueError("The JSON is nested too deeply") from error
    return parsed if isinstance(parsed, dict) else {}


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, content) pairs. Elements must fill the data exactly at every nesting level."""
    if depth > _MAX_NESTING_DEPTH:
        raise ValueError("The elements are nested too deeply")
    reader, elements = _ByteReader(data), []
    while reader.rest:
        tag, length = reader.number(), reader.number()
        content = reader.take(length if length < 0x80 else reader.number(length - 0x80))
        if tag & _CONSTRUCTED:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _detect_der_format(fields: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    version = int.from_bytes(contents[0]) if tags[:1] == [_INTEGER] else None
    if tags[:9] == [_INTEGER] * 9 and version in (0, 1):
        modulus, p, q = (int.from_bytes(contents[i]) for i in (1, 4, 5))
        return "rsa_key" if min(modulus, p, q) > 1 and modulus % (p * q) == 0 else None
    if tags == [_INTEGER] * 6 and version == 0:
        p = int.from_bytes(contents[1])
        q = int.from_bytes(contents[2])
        return "dsa_key" if q > 1 and p % q == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS] and version == 1:
        return "ec_key" if 20 <= len(contents[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and version in (0, 1):
        return (
            "pkcs8_key"
            if _parse_object_id(contents[1])
            and len(_parse_der_elements(contents[2])) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_object_id(contents[0]).startswith(_PBE_OID_PREFIXES)
            else None
        )
    if tags[:2] == [_INTEGER, _SEQUENCE] and version == 3:
        return (
            "key_store"
            if _parse_object_id(contents[1]).startswith(_PKCS7_OID_PREFIX)
            else None
        )
    return None


def _parse_object_id(sequence: bytes) -> bytes:
    (tag, content), *_ = _parse_der_elements(sequence)
    return content if tag == _OBJECT_ID else b""


def _detect_openssh_format(reader: _ByteReader) -> str | None:
    cipher, *_ = (reader.string() for _ in range(3))
    public_keys = [reader.string() for _ in range(reader.number(4))]
    private_blob = reader.string()
    # An unencrypted private section starts with two identical check integers.
    is_complete = (
        public_keys and private_blob and not reader.rest and len(private_blob) % 8 == 0
    )
    return (
        "openssh_key"
        if is_complete and (cipher != b"none" or private_blob[:4] == private_blob[4:8])
        else None
    )


def _detect_pgp_format(reader: _ByteReader) -> str | None:
    packets = []
    while reader.rest:
        header = reader.number()
        if header < 0x80:
            return None
        if header < 0xC0:
            packets.append(
                (header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3))))
            )
            continue
        length = reader.number()
        if length >= 192:
            length = (
                reader.number(4)
                if length == 255
                else (length - 192) * 256 + reader.number() + 192
            )
        packets.append((header & 0x3F, reader.take(length)))
    (tag, body), *_ = packets
    return (
        "pgp_key"
        if tag == _PGP_SECRET_KEY_TAG and len(body) > 38 and 3 <= body[0] <= 6
        else None
    )
