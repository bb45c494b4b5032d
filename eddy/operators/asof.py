"""As-of join: each row with what was last known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.rolling import Max, rolling


def join_latest(rows: DataFrame, measures: DataFrame, at: str, order: list[str], **kw) -> DataFrame:
    """Add to each of ``rows`` the columns of the latest of ``measures`` whose ``at`` is not after its own.

    Of several measures at the same time the greatest in ``order`` counts; the
    columns of ``order`` are not added. They are NULL in rows that come before
    all measures or have no time. The other columns need names of their own.

    Only different times are put in order, not rows. A running maximum, which
    splits long stretches of time across tasks (``kw`` as for
    :func:`eddy.operators.rolling.rolling`), finds the latest measure for each;
    an equal join then brings it to the rows, however many share a time.
    """
    added = [c for c in measures.columns if c != at and c not in order]
    measured = measures.select(at, F.struct(*order).alias("__order"), F.struct(at, *added).alias("found"))
    kinds = measured.schema
    times = rows.select(at, *[F.lit(None).cast(kinds[c].dataType).alias(c) for c in ("__order", "found")])
    marks = times.union(measured).where(F.col(at).isNotNull()).groupBy(at).agg(F.max_by("found", "__order").alias("found"))
    known = rolling(marks.withColumn("__all", F.lit(0)), "__all", at, {"latest": Max("found")}, **kw)
    return rows.join(known.select(at, "latest"), at, "left").select(*[rows[c] for c in rows.columns], *[F.col("latest").getField(c).alias(c) for c in added])
