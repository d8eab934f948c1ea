"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link to an item's external title page: the id is zero-padded to at least
# seven digits and never cut.
IMDB_URL_FORMAT = "https://www.imdb.com/title/tt%07d/"

# Strength bands of a similarity score, tested in this order with strict ">"
# on the unrounded score: (lower bound, label, display colour).
STRENGTH_BANDS = [
    (65.0, "Excellent", "rainbow"),
    (60.0, "Strong", "green"),
    (50.0, "Average", "orange"),
]
WEAK_BAND = ("Weak", "grey")

# Characters of a title shown as a column label in explanations.
LABEL_LENGTH = 25


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_score(score: str | Column) -> Column:
    """True when a score is usable: neither NULL nor NaN."""
    s = col(score)
    return s.isNotNull() & ~F.isnan(s)


def imdb_url(imdb_id: str | Column) -> Column:
    """External title link, NULL when the id is NULL."""
    i = col(imdb_id)
    return F.when(i.isNotNull(), F.format_string(IMDB_URL_FORMAT, i))


def strength(score: str | Column) -> Column:
    s = col(score)
    expr = None
    for bound, label, _ in STRENGTH_BANDS:
        expr = F.when(s > bound, label) if expr is None else expr.when(s > bound, label)
    return expr.otherwise(WEAK_BAND[0])


def colour(score: str | Column) -> Column:
    s = col(score)
    expr = None
    for bound, _, shade in STRENGTH_BANDS:
        expr = F.when(s > bound, shade) if expr is None else expr.when(s > bound, shade)
    return expr.otherwise(WEAK_BAND[1])


def score_text(score: str | Column) -> Column:
    """The score as display text with exactly two decimals."""
    return F.format_string("%.2f", col(score))


def title_label(title: str | Column) -> Column:
    """First characters (code points) of a title, untrimmed; NULL stays NULL."""
    return F.substring(col(title), 1, LABEL_LENGTH)


def rank_key(score: str | Column, item: str | Column = "item_id") -> list[Column]:
    """Deterministic ranking order: score rounded to 9 places descending, then item id."""
    return [F.round(col(score), 9).desc(), col(item).asc()]


def clean_tag_list(tags: str | Column) -> Column:
    """Distinct non-NULL tags of a list, sorted; a NULL list becomes empty."""
    t = F.coalesce(col(tags), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(t, lambda x: x.isNotNull())))
