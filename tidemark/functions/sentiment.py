"""Lexicon sentiment of news text.

A text scores the number of positive terms it contains minus the number of
negative terms it contains. Terms are matched as substrings of the
lower-cased text and each counts at most once, so 'against' matches both
'gain' and 'gains' and 'Download update' nets to zero. The score is a native
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms that raise the score.
POSITIVE_TERMS = ("gain", "gains", "rally", "bull", "surge", "up", "record", "approve")
# Terms that lower the score.
NEGATIVE_TERMS = ("loss", "losses", "bear", "drop", "down", "crash", "selloff", "risk")


def news_text(title: Column, description: Column) -> Column:
    """Title and description joined by one space, NULL parts left out."""
    return F.concat_ws(" ", title, description)


def lexicon_score(
    text: Column,
    positive: Sequence[str] = POSITIVE_TERMS,
    negative: Sequence[str] = NEGATIVE_TERMS,
) -> Column:
    """Positive terms present minus negative terms present, as a double."""
    lowered = F.lower(F.coalesce(text, F.lit("")))

    def present(term: str) -> Column:
        return (F.instr(lowered, term.lower()) > 0).cast("int")

    score = F.lit(0)
    for term in positive:
        score = score + present(term)
    for term in negative:
        score = score - present(term)
    return score.cast("double")


def lexicon_score_sql(text_sql: str) -> str:
    """The same score as SQL text over an expression, for reference queries."""
    lowered = f"lower(coalesce({text_sql}, ''))"
    pos = " + ".join(f"(CASE WHEN strpos({lowered}, '{t}') > 0 THEN 1 ELSE 0 END)" for t in POSITIVE_TERMS)
    neg = " + ".join(f"(CASE WHEN strpos({lowered}, '{t}') > 0 THEN 1 ELSE 0 END)" for t in NEGATIVE_TERMS)
    return f"CAST(({pos}) - ({neg}) AS DOUBLE)"
