"""Masking, hashing and authenticated encryption for sensitive string columns."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    base64,
    crc32,
    lit,
    mask,
    md5,
    sha2,
    translate,
    try_aes_decrypt,
    try_to_binary,
)

from shelfwise.functions import ColumnOrName, as_column

_REDACTION = "spark.sql.redaction.string.regex"
# Matches a binary literal of AES key length as printed in query plans.
_KEY_LITERAL = "(?:0x|X')[0-9A-F]{32,64}"


def mask_and_hash(text: ColumnOrName) -> dict[str, Column]:
    """Return the masked text (X, x and n for letters and digits) and the original's MD5, SHA-256 and CRC32."""
    raw = as_column(text).cast("binary")
    return {
        "masked": mask(text),
        "md5": md5(raw),
        "sha256": sha2(raw, 256),
        "crc32": crc32(raw),
    }


def _key_literal(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    conf = SparkSession.active().conf
    patterns = conf.get(_REDACTION, None)
    if _KEY_LITERAL not in (patterns or ""):
        conf.set(_REDACTION, f"{patterns}|{_KEY_LITERAL}" if patterns else _KEY_LITERAL)
    return lit(key)


def encrypt(text: ColumnOrName, key: bytes) -> Column:
    """Encrypt with AES-GCM and a fresh nonce per row, returning nonce, ciphertext and tag as single-line Base64.

    The key is a literal in the query plan, so this configures the active session to redact such literals from
    plans and event logs.
    """
    encrypted = aes_encrypt(as_column(text), _key_literal(key), lit("GCM"))
    return translate(base64(encrypted), "\r\n", "")


def decrypt(ciphertext: ColumnOrName, key: bytes) -> Column:
    """Decrypt the output of `encrypt`. Return null if the key is wrong or the value was altered."""
    encrypted = try_to_binary(ciphertext, lit("base64"))
    return try_aes_decrypt(encrypted, _key_literal(key), lit("GCM")).cast("string")
