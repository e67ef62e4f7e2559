"""Text normalization for string comparisons."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim leading and trailing spaces from ``text`` and lowercase its ASCII letters.

    Non-ASCII letters are unchanged, so the result is independent of locale and Unicode version.
    """
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)
