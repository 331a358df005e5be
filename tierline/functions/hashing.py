"""Row hashes.

``raw_hash`` is the staging hash: MD5 of the raw texts joined with no
separator, NULL as soon as one input is NULL.  ``fingerprint`` is NULL-safe
and separator-safe: it hashes the JSON array of the values, so moving text
between neighbouring fields or swapping NULL and empty text changes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_hash(cols: list[Column]) -> Column:
    return F.md5(F.concat(*[c.cast("string") for c in cols]))


def fingerprint(cols: list[Column]) -> Column:
    return F.md5(F.to_json(F.array(*[c.cast("string") for c in cols])))
