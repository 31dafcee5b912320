"""Change data capture, type 2 history and as-of lookups over versioned records.

A *version* row carries a key, a time, an ordering tail (kind, sequence, attributes), an
operation ('U' upsert or 'D' delete) and attribute columns.  Versions are totally
ordered per key by ``(time, kind, sequence, attributes)`` with NULL last.

* :func:`latest_versions` keeps the last version per key with one ``max(struct)``
  aggregate, deletes included (tombstones), so batches can be merged in any order and a
  repeated batch changes nothing.
* :func:`scd2_intervals` turns ordered versions into half-open validity intervals.  The
  open version after an upsert always carries that upsert's attributes, so whether a
  version opens, closes or changes nothing depends only on its predecessor: the previous
  and next version of each key (found by :func:`~orderlake.operators.sequence.annotate`,
  which never gathers a key in one task), with no per-key state machine.
* :func:`as_of` attaches the version valid at each event time by merging both streams
  into one per-key timeline and carrying the last version start forward, which is
  linear in the rows of a key rather than events x versions, and split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.dedup import Order, asc, keep_last
from orderlake.operators.sequence import annotate, largest_group


def version_order(attributes: list[str]) -> list[Order]:
    return [asc("version_time"), asc("kind"), asc("sequence"), *[asc(a) for a in attributes]]


def latest_versions(versions: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """The last version per key (deletes kept as tombstones)."""
    return keep_last(versions, [key], version_order(attributes))


def current_rows(latest: DataFrame, attributes: list[str], key: str) -> DataFrame:
    """Live rows of a latest-version snapshot: tombstones removed."""
    return latest.where(F.col("op") != F.lit("D")).select(
        key, *attributes, F.col("version_time").alias("updated_at"))


def _same(attributes: list[str], prefix: str) -> Column:
    cond = F.lit(True)
    for a in attributes:
        cond = cond & F.col(a).eqNullSafe(F.col(f"{prefix}{a}"))
    return cond


def scd2_intervals(versions: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Type 2 history: one row per opened version with ``valid_from``, ``valid_to``
    (NULL while open) and ``is_current``.

    Of versions with equal time for a key only the last counts.  An upsert equal
    (NULL equal to NULL) to the open version changes nothing; another upsert closes it
    and opens a new one; a delete closes it and opens none.
    """
    per_time = keep_last(versions, [key, "version_time"], version_order(attributes)[1:])
    bound = largest_group(versions, key)
    prev = annotate(per_time.select(key, "version_time", "op", *attributes), key, ["version_time"],
                    previous=["op", *attributes], largest=bound)
    prev = prev.select(key, "version_time", "op", *attributes, F.col("_prev.op").alias("_prev_op"),
                       *[F.col(f"_prev.{a}").alias(f"_prev_{a}") for a in attributes])
    after_upsert = F.coalesce(F.col("_prev_op"), F.lit("")) == F.lit("U")
    opens = (F.col("op") == F.lit("U")) & (~after_upsert | ~_same(attributes, "_prev_"))
    closes = (F.col("op") == F.lit("D")) & after_upsert
    effective = prev.where(opens | closes).select(key, "version_time", "op", *attributes)
    nxt = annotate(effective, key, ["version_time"], following=["version_time"], largest=bound) \
        .withColumn("valid_to", F.col("_next.version_time"))
    return nxt.where(F.col("op") == "U").select(
        key, *attributes, F.col("version_time").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def as_of(events: DataFrame, history: DataFrame, key: str, event_time: str,
          attributes: list[str], largest: int | None = None) -> DataFrame:
    """Each event with the attributes (and ``valid_from``) of the history row whose
    ``[valid_from, valid_to)`` holds ``event_time``; NULLs when none does.

    Events and version starts are merged into one timeline per key (a version starting
    at the event's time comes first) and the last version seen is carried forward.
    ``largest`` bounds the timeline rows of any key when the caller knows it.
    """
    ev_cols = events.columns
    version = F.struct(*[F.col(a) for a in attributes], F.col("valid_from"), F.col("valid_to"))
    starts = history.select(
        F.col(key), F.col("valid_from").alias("_t"), F.lit(0).alias("_side"),
        version.alias("_version"), *[F.lit(None).cast(events.schema[c].dataType).alias(c)
                                     for c in ev_cols if c != key])
    points = events.select(
        F.col(key), F.col(event_time).alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast(starts.schema["_version"].dataType).alias("_version"),
        *[F.col(c) for c in ev_cols if c != key])
    timeline = annotate(starts.unionByName(points), key, ["_t", "_side"], carry="_version", largest=largest) \
        .withColumnRenamed("_carried", "_seen")
    hits = timeline.where(F.col("_side") == 1)
    valid = F.col("_seen").isNotNull() & (F.col("_seen.valid_to").isNull()
                                          | (F.col(event_time) < F.col("_seen.valid_to")))
    return hits.select(*[F.col(c) for c in ev_cols],
                       *[F.when(valid, F.col(f"_seen.{a}")).alias(a) for a in attributes],
                       F.when(valid, F.col("_seen.valid_from")).alias("valid_from"))
