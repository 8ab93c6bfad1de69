"""Text cleaning, hashing and rounding as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The whitespace characters the feeds' rules mean: space, tab, LF, CR and FF (not vertical tab, not Unicode spaces).
WHITESPACE = "[ \\t\\n\\r\\f]"


def collapse_whitespace(c: Column) -> Column:
    """Replace each whitespace run by one space, then strip leading and trailing whitespace."""
    return strip_whitespace(F.regexp_replace(c, WHITESPACE + "+", " "))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing whitespace; inner whitespace is kept."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def has_whitespace_run(c: Column) -> Column:
    """True when the text holds two or more consecutive whitespace characters."""
    return c.rlike(WHITESPACE + "{2,}")


def shape_pattern(c: Column) -> Column:
    """ASCII upper-case letters become 'A', lower-case 'a' and digits '9'; everything else stays."""
    return F.translate(
        c,
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A" * 26 + "a" * 26 + "9" * 10,
    )


def md5_of(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts concatenated with no separator, each null as ''."""
    return F.md5(F.concat(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def ratio_half_up(n: Column, d: Column, places: int) -> Column:
    """n / d rounded half up to ``places`` decimals, computed in integers so ties are exact."""
    scale = 10 ** places
    num = n.cast("decimal(38,0)") * (2 * scale) + d.cast("decimal(38,0)")
    return (F.floor(num / (d.cast("decimal(38,0)") * 2)) / F.lit(scale)).cast("double")


def percent_text(rate: Column, suffix: str, prefix: str = "") -> Column:
    """'62.0% null'-style text of a rate with one decimal."""
    return F.concat(F.lit(prefix), F.format_string("%.1f", rate * 100), F.lit("%" + suffix))
