"""Column expressions: text cleaning, lenient parsing and fingerprints."""

from emporion.functions.parse import (
    TIMESTAMP_PROFILES,
    parse_double,
    parse_int,
    parse_timestamp,
    strict_int_error,
    strip_outer,
)
from emporion.functions.hashing import content_hash, key_hash, key_part, md5_of

__all__ = [
    "TIMESTAMP_PROFILES",
    "content_hash",
    "key_hash",
    "key_part",
    "md5_of",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "strict_int_error",
    "strip_outer",
]
