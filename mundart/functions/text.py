"""String expressions: Unicode stripping, XML escaping and duration text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes every character for which str.isspace() holds.
# Java's Unicode white-space class covers all of them except the four
# information separators U+001C to U+001F, which are added explicitly.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"

US_PER_DAY = 86_400_000_000


def strip_ws(c: Column) -> Column:
    """Remove surrounding Unicode white space, as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, _EDGE_WS, "")


def first_non_empty(*cols: Column) -> Column:
    """The first argument that is neither null nor the empty string, else ''."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols], F.lit(""))


# Control characters that XML cannot hold; each is written as the replacement character.
FORBIDDEN = "".join(chr(i) for i in range(1, 32) if chr(i) not in "\t\n\r") + "\ufffe\uffff"
REPLACED = "\ufffd" * len(FORBIDDEN)


def xml_text(c: Column) -> Column:
    """Escape text content. CR is written as a reference so parsing keeps it."""
    c = F.translate(c, FORBIDDEN, REPLACED)
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    return F.replace(c, F.lit("\r"), F.lit("&#13;"))


def xml_attr(c: Column) -> Column:
    """Escape a double-quoted attribute value; tab, LF and CR survive parsing."""
    c = xml_text(c)
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    c = F.replace(c, F.lit("\t"), F.lit("&#9;"))
    return F.replace(c, F.lit("\n"), F.lit("&#10;"))


def vertical_field(c: Column) -> Column:
    """A vertical-file field: tab, CR and LF become spaces, and characters that XML cannot hold are replaced."""
    return F.translate(c, "\t\r\n" + FORBIDDEN, "   " + REPLACED)


def attribute_value(c: Column) -> Column:
    """A structure-line attribute value of the vertical file."""
    return F.replace(vertical_field(c), F.lit('"'), F.lit("&quot;"))


def format_duration(us: Column) -> Column:
    """Microseconds as Python prints a ``timedelta``.

    ``0:00:00``, ``0:00:01.500000``, ``1 day, 0:00:01``, ``-1 day, 23:59:59.990000``:
    days are floored, the rest is ``H:MM:SS`` with six fraction digits when the
    rest has a fraction of a second.
    """
    day = F.lit(US_PER_DAY)
    rest = F.pmod(us, day)
    days = (us - rest) / day
    days = days.cast("long")
    secs = rest.cast("long") / 1_000_000
    h = F.floor(secs / 3600)
    m = F.floor(secs / 60) % 60
    s = F.floor(secs) % 60
    frac = rest % 1_000_000
    clock = F.format_string("%d:%02d:%02d", h, m, s)
    clock = F.when(frac != 0, F.concat(clock, F.format_string(".%06d", frac))).otherwise(clock)
    prefix = F.format_string("%d %s, ", days, F.when(F.abs(days) == 1, "day").otherwise("days"))
    return F.when(us.isNull(), F.lit(None)).when(days != 0, F.concat(prefix, clock)).otherwise(clock)


def ordered_join(value: str, order: str, sep: str) -> Column:
    """Aggregate: non-null values of column ``value`` joined by ``sep`` in ``order``.

    ``order`` is a SQL ordering such as ``"token_pos"`` or ``"a, b DESC"``;
    the result is null when every value is null.
    """
    quoted = sep.replace("\\", "\\\\").replace("'", "\\'")
    return F.expr(f"listagg(`{value}`, '{quoted}') WITHIN GROUP (ORDER BY {order})")
