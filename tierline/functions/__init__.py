"""Column expressions shared by every job: typing rules, hashes, text and time."""

from tierline.functions.hashing import fingerprint, raw_hash
from tierline.functions.text import extract_date_of, html_escape, strip_quotes
from tierline.functions.timeutil import SENTINEL_END, utc_wallclock, wallclock_in
from tierline.functions.typing import Field, first_failure, typed_value

__all__ = [
    "Field",
    "SENTINEL_END",
    "extract_date_of",
    "fingerprint",
    "first_failure",
    "html_escape",
    "raw_hash",
    "strip_quotes",
    "typed_value",
    "utc_wallclock",
    "wallclock_in",
]
