"""Request signing with HMAC-SHA256 (RFC 2104), implemented using Spark's built-in `sha2`."""

import hashlib
import os

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, concat, lit, sha2, unhex

SECRET_VARIABLE = "FLOWWARDEN_SECRET"

_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C

_REDACTION_SETTING = "spark.sql.redaction.string.regex"
_KEY_REDACTION_PATTERN = f"(?:0x|X')[0-9A-F]{{{2 * _BLOCK_BYTES}}}"


def require_secret(secret: str | None) -> str:
    """Return `secret`, falling back to the environment if it is None. Raises ValueError if missing or empty."""
    secret = os.environ.get(SECRET_VARIABLE) if secret is None else secret
    if not secret:
        raise ValueError(
            f"the signing secret is empty; pass one or set {SECRET_VARIABLE}"
        )
    return secret


def _redact_keys_in_plans() -> None:
    conf = SparkSession.active().conf
    pattern = conf.get(_REDACTION_SETTING, None)
    if _KEY_REDACTION_PATTERN not in (pattern or ""):
        conf.set(
            _REDACTION_SETTING,
            (
                f"{pattern}|{_KEY_REDACTION_PATTERN}"
                if pattern
                else _KEY_REDACTION_PATTERN
            ),
        )


def hmac_sha256(secret: str, message: Column) -> Column:
    """Compute the HMAC of `message` as a lowercase hex string.

    The padded key is a literal in the query plan, so this also configures the session to redact it from plan output.
    """
    _redact_keys_in_plans()
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def hash_with_key(pad: int, data: Column) -> Column:
        return sha2(
            concat(
                lit(bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))), data
            ),
            256,
        )

    return hash_with_key(
        _OUTER_PAD, unhex(hash_with_key(_INNER_PAD, message.cast("binary")))
    )


def request_signature(secret: str) -> Column:
    """Compute the signature over the raw values of the `x_timestamp`, `x_nonce` and `body` columns."""
    body = coalesce("body", lit(""))
    return hmac_sha256(
        secret, concat("x_timestamp", lit("."), "x_nonce", lit("."), body)
    )
