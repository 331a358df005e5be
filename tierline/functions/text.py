"""Text helpers used by loads and notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder date of a staged file: stage/<area>/<entity>/YYYY-MM-DD/<file>
_FOLDER_DATE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$"


def extract_date_of(path: Column) -> Column:
    """The extract date named by a staged file's folder; NULL if it names none."""
    return F.try_to_date(F.regexp_extract(path, _FOLDER_DATE, 1), "yyyy-MM-dd")


def strip_quotes(c: Column) -> Column:
    """Remove every single quote."""
    return F.translate(c, "'", "")


def html_escape(c: Column) -> Column:
    """Escape &, <, > and double quotes as HTML entities."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))
