"""Engagement segment labels and release-age buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import col

# Segment labels of the engagement feed that the reports keep as they are, lowest first.
KNOWN_SEGMENTS = ("1_LIGHT", "2_MIDDLE", "3_DEMOTE_HEAVY", "4_HEAVY")
# The full label list of the feed, including the unknown segment.
FEED_SEGMENTS = ("1_LIGHT", "2_MIDDLE", "3_DEMOTE_HEAVY", "4_HEAVY", "9_UNKNOWN")
# Label for a member day without a login, as the acquisition report spells it.
NO_LOGIN = "0_NO_LOGIN_GOLD"
# The same label as the activity report spells it.
NO_LOGIN_ACTIVITY = "0_NO-LOGIN_GOLD"
OTHER_LABEL = "else"
# Action types of the action feed.
ACTION_TYPES = ("view", "read", "click", "search", "bookmark", "download", "share", "review")

# Release-age buckets: lower edges in days and their names; negative or unknown ages are "else".
RELEASE_EDGES = (0, 7, 30, 60)
RELEASE_BUCKETS = ("in_7days", "in_30days", "in_60days", "over_60days")


def normalize_segment(
    c: str | Column, missing_label: str = NO_LOGIN, keep: tuple[str, ...] = KNOWN_SEGMENTS
) -> Column:
    """Keep exact known labels, map null to ``missing_label`` and everything else to ``else``."""
    c = col(c)
    return (
        F.when(c.isNull(), F.lit(missing_label))
        .when(c.isin(*keep), c)
        .otherwise(F.lit(OTHER_LABEL))
    )


def segment_rank(c: str | Column) -> Column:
    """Place of a normalized label among all in text order: 0 for missing, known ones, then ``else``.

    The minimum of numbers is a hash aggregate, that of texts sorts its rows.
    """
    c = col(c)
    rank = F.when(c.isNull(), 0)
    for place, label in enumerate(KNOWN_SEGMENTS, 1):
        rank = rank.when(c == label, place)
    return rank.otherwise(len(KNOWN_SEGMENTS) + 1)


def segment_name(rank: str | Column, missing_label: str = NO_LOGIN) -> Column:
    """The normalized label at a place of ``segment_rank``."""
    names = F.array(*[F.lit(label) for label in (missing_label, *KNOWN_SEGMENTS, OTHER_LABEL)])
    return F.get(names, col(rank).cast("int"))


def release_bucket(
    age_days: str | Column,
    edges: tuple[int, ...] = RELEASE_EDGES,
    names: tuple[str, ...] = RELEASE_BUCKETS,
) -> Column:
    """Bucket a signed release age: ``[e_i, e_{i+1})`` gets ``names[i]``, the last is open."""
    a = col(age_days)
    expr = None
    for i, name in enumerate(names):
        lo = edges[i]
        cond = a >= lo
        if i + 1 < len(edges):
            cond = cond & (a < edges[i + 1])
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_LABEL))
