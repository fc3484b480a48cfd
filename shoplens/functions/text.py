"""Search tokens and highlighting.

A text is lower-cased; each Han character is one token and so is each maximal
run of other letters and digits.  Everything else separates tokens.  The
pattern below is a Java regular expression, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters and digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column) -> Column:
    """Tokens of ``text`` in order of appearance, repeats kept; empty for null or blank text."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def highlight_terms(text: Column, terms: Column) -> Column:
    """Wrap every token of ``text`` whose lower-case form is in ``terms`` with ``<em>`` tags.

    The token keeps its original case and all other characters are untouched,
    so removing the tags gives the text back.  Han tokens are single characters
    and are wrapped one at a time.
    """
    pieces = F.regexp_extract_all(text, F.lit(r"(?:" + TOKEN_PATTERN + r")|[^\p{L}\p{N}\p{IsHan}]+|."), F.lit(0))
    marked = F.transform(
        pieces,
        lambda p: F.when(
            F.array_contains(terms, F.lower(p)), F.concat(F.lit("<em>"), p, F.lit("</em>"))
        ).otherwise(p),
    )
    return F.array_join(marked, "")
