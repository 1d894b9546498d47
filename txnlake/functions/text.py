"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() sees it: \s under Java's
# UNICODE_CHARACTER_CLASS plus the separators Java leaves out.
_WS = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def strip_unicode(s: Column) -> Column:
    """Strip surrounding Unicode white space (tabs, newlines, ideographic spaces);
    Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(s, _STRIP, "")


def norm_city(s: Column) -> Column:
    """City key for coordinate lookups: stripped and lower-cased."""
    return F.lower(strip_unicode(s))
