"""Surrogate key generation.

Each surrogate key is a hash of the natural key. It is deterministic across runs, needs no sequence or lookup,
and can be computed by any engine that supports MD5.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
UNKNOWN_CUSTOMER_KEY = 0

_MAX_BIGINT = 2**63 - 1


def surrogate_key(text: Column | str) -> Column:
    """Hash `text` to a deterministic, positive 63-bit integer."""
    hash_value = F.conv(F.md5(text).substr(1, 16), 16, -10).cast("bigint")
    return F.greatest(hash_value.bitwiseAND(_MAX_BIGINT), F.lit(1))


def customer_key(customer_id_col: str, valid_from_col: str) -> Column:
    """Return the surrogate key of the customer version identified by the two columns."""
    version_key = surrogate_key(
        F.concat_ws("|", customer_id_col, F.col(valid_from_col).cast("string"))
    )
    return F.when(F.col(customer_id_col) == UNKNOWN, UNKNOWN_CUSTOMER_KEY).otherwise(
        version_key
    )


def fingerprint(*columns: str) -> Column:
    """Return the MD5 hex digest of the concatenated column values, or null if any value is null."""
    return F.md5(F.concat(*(F.col(name).cast("string") for name in columns)))
