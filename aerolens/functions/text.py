"""Text helpers for loosely matching names."""

from pyspark.sql import Column, functions as F

# Leading or trailing white space, Unicode spaces included.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_space(c: Column) -> Column:
    """Removes leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


# Letters that lower-casing leaves alone but case folding maps to another
# letter, such as a final sigma, a long s or the micro sign.
_FOLDS = {c: c.casefold() for c in map(chr, range(128, 0xD800))
          if c.lower() == c and len(c.casefold()) == 1 and c.casefold() != c}


def fold_name(c: Column) -> Column:
    """Trimmed, case-folded form of a name, for matching across sources.

    Follows Unicode case folding for every letter that folds to one letter,
    and for sharp s, which folds to two.
    """
    lower = F.translate(F.lower(strip_space(c)), "".join(_FOLDS), "".join(_FOLDS.values()))
    return F.replace(lower, F.lit("ß"), F.lit("ss"))
