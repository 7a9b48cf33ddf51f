"""Text cleaning functions: e-mail validation, stripping, title case, label canonicalisation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid e-mail starts with one or more non-@ characters, then @, then one or
# more non-@ characters, a dot and one more non-@ character; anything may follow.
EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]"

# Default department synonyms: lower-cased, stripped label -> canonical label.
DEPARTMENT_SYNONYMS = {
    "hr": "Human Resources",
    "human resources": "Human Resources",
    "it": "Information Technology",
    "information technology": "Information Technology",
    "finance": "Finance",
}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_email(c: Column | str) -> Column:
    """True when the text looks like an e-mail address; NULL counts as invalid."""
    return F.coalesce(_c(c).rlike(EMAIL_PATTERN), F.lit(False))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-case each character that starts the text or follows a non-letter, lower-case the rest.

    ``r&d`` gives ``R&D`` and ``customer support`` gives ``Customer Support``.
    The text is split after every non-letter, so each piece starts at a word
    boundary; each piece is then capitalised.  NULL stays NULL.
    """
    pieces = F.split(_c(c), r"(?<=\P{L})", -1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.array_join(capitalised, "")


def canonicalize(c: Column | str, synonyms: Mapping[str, str] = DEPARTMENT_SYNONYMS) -> Column:
    """Strip a label, map known synonyms (ignoring case), otherwise title-case it.  NULL stays NULL."""
    stripped = strip_whitespace(c)
    if synonyms:
        lookup = F.create_map(*[x for k, v in synonyms.items() for x in (F.lit(k.lower()), F.lit(v))])
        mapped = F.try_element_at(lookup, F.lower(stripped))
    else:
        mapped = F.lit(None).cast("string")
    return F.coalesce(mapped, title_case(stripped))


def normalize_label(c: Column | str, capitalize: bool = True) -> Column:
    """Trim surrounding spaces and, optionally, capitalise each space-separated word."""
    trimmed = F.trim(_c(c))
    return F.initcap(trimmed) if capitalize else trimmed


def key_text(c: Column | str) -> Column:
    """Case- and padding-insensitive key: trimmed and lower-cased."""
    return F.lower(F.trim(_c(c)))
