"""Type 2 history: versions with validity intervals, and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martline.operators.keys import with_dense_index

OPEN_END = "9999-12-31"


def scd2_versions(observations: DataFrame, id_col: str, attrs: Sequence[str], date_col: str,
                  key_name: str | None, key_order: Sequence[str] | None = None) -> DataFrame:
    """Versions of each id from dated observations of its attributes.

    A version is a distinct (id, attrs) tuple; ``valid_from`` is the earliest
    date it was observed. History A, B, A gives two versions with B current.
    Per id, in order of ``valid_from`` then the attributes, each version ends
    the day before the next one starts (which can precede its own start when
    both start the same day); the last has a null ``valid_to`` and
    ``is_current`` 1. With ``key_name`` None the versions are not numbered. Versions are grouped before the window, and the window
    runs per id over versions only, so a busy id costs no more than its
    version count.
    """
    versions = (observations.groupBy(id_col, *attrs)
                .agg(F.min(date_col).alias("valid_from")))
    w = Window.partitionBy(id_col).orderBy("valid_from", *attrs)
    nxt = F.lead("valid_from").over(w)
    versions = versions.select(
        id_col, *attrs, "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        F.when(nxt.isNull(), 1).otherwise(0).alias("is_current"))
    if key_name is None:
        return versions
    order = list(key_order or [id_col, "valid_from", *attrs])
    keyed = with_dense_index(versions, order, key_name, costly_input=True)
    return keyed.select(key_name, id_col, *attrs, "valid_from", "valid_to", "is_current")


def effective_intervals(versions: DataFrame, id_col: str, key_col: str,
                        tie_break: Sequence[str] | None = None,
                        carry: Sequence[str] = ()) -> DataFrame:
    """Non-overlapping intervals in which each version is the one a lookup returns.

    Where versions of an id overlap, a date belongs to the covering version
    with the earliest ``valid_from``, then the smallest key (or the
    ``tie_break`` columns). A version therefore starts to count the day after
    every earlier version has ended. Versions that never win are dropped.
    """
    end = F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("date"))
    w = (Window.partitionBy(id_col).orderBy("valid_from", *(tie_break or [key_col]))
         .rowsBetween(Window.unboundedPreceding, -1))
    prior_end = F.max(end).over(w)
    start = F.greatest(F.col("valid_from"), F.date_add(prior_end, 1))
    keep = [c for c in dict.fromkeys([key_col, *carry]) if c != id_col]
    out = versions.select(id_col, *keep, F.coalesce(start, F.col("valid_from")).alias("_from"),
                          end.alias("_to"))
    return out.filter(F.col("_from") <= F.col("_to"))


def point_in_time_key(df: DataFrame, versions: DataFrame, id_col: str, date_col: str,
                      key_col: str, as_name: str | None = None,
                      carry: Sequence[str] = (), tie_break: Sequence[str] | None = None
                      ) -> DataFrame:
    """Left join each row to the version of its id valid on ``date_col``.

    An equi-join on the id with a range condition; the intervals are made
    disjoint first, so each row matches at most one version and none is
    duplicated. A miss (no id, or a date outside every version) gives null.
    ``carry`` names version columns to bring along with the key.
    """
    spans = effective_intervals(versions, id_col, key_col, tie_break, carry)
    spans = spans.select(F.col(id_col).alias("_pit_id"), F.col(key_col).alias(as_name or key_col),
                         "_from", "_to", *[c for c in carry if c != key_col])
    cond = ((df[id_col] == spans["_pit_id"]) & (df[date_col] >= spans["_from"])
            & (df[date_col] <= spans["_to"]))
    return df.join(spans, cond, "left").drop("_pit_id", "_from", "_to")
