"""Scalar column expressions for scores, ratios, bins and profile labels."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weights of the review score: base points for a recommendation, points per
# minute played, points per helpful vote.
SCORE_BASE = 10.0
SCORE_PER_MINUTE = 0.02
SCORE_PER_VOTE = 1.0

# Weights of the relevancy score: recency, helpfulness, comments, playtime.
RELEVANCY_WEIGHTS = (0.1, 0.3, 0.3, 0.3)

# Upper edges of the ratio bins '1', '2' and '3'; anything above is '4'.
BIN_EDGES = (0.25, 0.5, 0.75)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_score(recommended, playtime, votes, base: float = SCORE_BASE,
                 per_minute: float = SCORE_PER_MINUTE,
                 per_vote: float = SCORE_PER_VOTE) -> Column:
    """Score of a review: base + per_minute * playtime + per_vote * votes when
    recommended, else 0. A null recommendation counts as not recommended."""
    points = F.lit(base) + F.lit(per_minute) * _col(playtime)
    points = points + (_col(votes) if per_vote == 1.0 else F.lit(per_vote) * _col(votes))
    return F.when(F.coalesce(_col(recommended), F.lit(False)), points).otherwise(F.lit(0.0))


# Scale at which doubles are read as decimals before rounding or averaging.
# Scores carry at most a few decimals, so this drops only floating-point noise.
EXACT_SCALE = 9


def as_exact(c) -> Column:
    """The value as a decimal with EXACT_SCALE places (floating noise removed)."""
    return _col(c).cast(f"decimal(38,{EXACT_SCALE})")


def round_half_away(c, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as a double.

    Rounding the decimal value makes ties such as 27.2425 round up whatever
    floating-point noise the double carries.
    """
    return F.round(as_exact(c), digits).cast("double")


def exact_mean(c) -> Column:
    """Mean computed in decimal arithmetic: the same digits whatever the
    order in which partitions are summed (a decimal result)."""
    return F.avg(as_exact(c))


def format_decimal(c, digits: int = 3) -> Column:
    """Fixed-point text with a decimal point whatever the locale, e.g. '12.500'."""
    return F.format_string(f"%.{digits}f", round_half_away(c, digits))


@F.arrow_udf(T.StringType())
def shortest_decimal(values: pa.Array) -> pa.Array:
    """The shortest text that reads back as the same double, such as '0.25' or '5e-05', whatever the locale.

    This takes a Python worker because the JVM's own text for a double isn't
    always the shortest.
    """
    return pa.array([None if value is None else repr(value) for value in values.to_pylist()], pa.string())


def ratio_to_max(x, group_max) -> Column:
    """x / group_max as a double, 0.0 when the maximum is 0."""
    x, group_max = _col(x), _col(group_max)
    return F.when(group_max == 0, F.lit(0.0)).otherwise(x.cast("double") / group_max.cast("double"))


def min_max_scale(x, lo, hi) -> Column:
    """(x - lo) / (hi - lo), 0.0 when the range is empty; null x stays null."""
    x, lo, hi = _col(x).cast("double"), _col(lo).cast("double"), _col(hi).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)) \
        .otherwise((x - lo) / (hi - lo))


def ratio_bin(r, edges=BIN_EDGES) -> Column:
    """Label '1'..'4' for fixed, right-closed bins: an edge value belongs to the lower bin."""
    r = _col(r)
    expr = F.when(r <= edges[0], F.lit("1"))
    for i, edge in enumerate(edges[1:], start=2):
        expr = expr.when(r <= edge, F.lit(str(i)))
    return expr.otherwise(F.lit(str(len(edges) + 1)))


def flag_label(flag, if_true: str, if_false: str) -> Column:
    """Label of a boolean flag; null counts as false."""
    return F.when(F.coalesce(_col(flag), F.lit(False)), F.lit(if_true)).otherwise(F.lit(if_false))


# Labels of the profile parts: verdict, store and acquisition.
VERDICT_LABELS = ("Positive", "Negative")
STORE_LABELS = ("Steam", "Not Steam")
ACQUISITION_LABELS = ("Free", "Purchased")


def profile_key(language, recommended, author_class, steam_purchase, received_for_free) -> Column:
    """Reviewer profile such as 'english|Positive|41|Steam|Purchased'."""
    return F.concat_ws(
        "|",
        _col(language),
        flag_label(recommended, *VERDICT_LABELS),
        _col(author_class),
        flag_label(steam_purchase, *STORE_LABELS),
        flag_label(received_for_free, *ACQUISITION_LABELS),
    )


def relevancy_score(time_norm, vote_score, comment_ratio, playtime_norm,
                    weights=RELEVANCY_WEIGHTS) -> Column:
    """Weighted sum of recency, helpfulness, comments and playtime signals."""
    w_time, w_vote, w_comments, w_play = weights
    return (F.lit(w_time) * _col(time_norm) + F.lit(w_vote) * _col(vote_score)
            + F.lit(w_comments) * _col(comment_ratio) + F.lit(w_play) * _col(playtime_norm))
