"""Change-data capture: collapse a change feed into type 1 or type 2 tables.

A change feed has business key columns, payload columns, an operation and a
sequence (integer or timestamp).  The sequence decides order, never arrival.

* Ties: events of one key with equal sequence collapse to one, chosen by the
  greatest ``prefer`` tuple (NULL lowest); the vendor feed prefers a delete,
  then the greatest payload.
* Type 1: the key's last surviving event decides; a delete removes the key.
  A truncate discards every event at or before it.
* Type 2: an upsert opens a version unless the previous surviving event is an
  upsert whose tracked columns are null-safe equal; a delete opens none and
  closes the open version.  ``__START_AT`` is the opening sequence and
  ``__END_AT`` the sequence of the next opening or delete event, NULL while
  open.  Untracked columns take their last value within the version.

Aggregations use partial (map-side) aggregation, and ordered steps go through
:func:`stratum.operators.sequence.with_neighbors`, so a key with a large share
of the events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.operators.sequence import with_neighbors
from stratum.session import checkpointed

START = "__START_AT"
END = "__END_AT"


def delete_flag(operation: str = "operation", delete_value: str = "DELETE") -> Column:
    return F.coalesce(F.col(operation) == F.lit(delete_value), F.lit(False))


def drop_truncated(
    events: DataFrame,
    sequence: str,
    operation: str = "operation",
    truncate_value: str = "TRUNCATE",
) -> DataFrame:
    """Remove truncate rows and every event at or before the last truncate.

    The last truncate sequence is one scalar, computed by a global aggregate.
    """
    is_trunc = F.col(operation) == F.lit(truncate_value)
    last = events.where(is_trunc).agg(F.max(sequence).alias("m")).first()["m"]
    kept = events.where(~is_trunc | F.col(operation).isNull())
    if last is None:
        return kept
    return kept.where(F.col(sequence) > F.lit(last))


def collapse_ties(
    events: DataFrame,
    keys: Sequence[str],
    sequence: str,
    prefer: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """One event per (key, sequence): the greatest ``prefer`` tuple wins (NULL lowest).

    ``columns`` are the columns kept from the winning event.  The group-by
    pre-aggregates on the map side, so repeated events never travel twice.
    """
    pref = [F.col(p) if isinstance(p, str) else p for p in prefer]
    pick = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(pref)], *[F.col(c) for c in columns])
    out = events.groupBy(*keys, sequence).agg(F.max(pick).alias("_w"))
    return out.select(*keys, sequence, *[F.col("_w").getField(c).alias(c) for c in columns])


def scd1(
    events: DataFrame,
    keys: Sequence[str],
    sequence: str,
    payload: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Type 1 state: each key's last event by sequence, deletes removing the key.

    Ties at the last sequence resolve as in :func:`collapse_ties` with a delete
    preferred, then the greatest payload.  One aggregation per key.
    """
    pick = F.struct(
        F.col(sequence).alias("_s"),
        is_delete.alias("_d"),
        *[F.col(c) for c in payload],
    )
    last = events.groupBy(*keys).agg(F.max(pick).alias("_w"))
    return last.where(~F.col("_w._d")).select(*keys, *[F.col("_w").getField(c).alias(c) for c in payload])


def scd1_ignore_nulls(
    events: DataFrame,
    keys: Sequence[str],
    sequence: str,
    payload: Sequence[str],
    is_delete: Column,
) -> DataFrame:
    """Type 1 state where a NULL in an upsert keeps the earlier value.

    Ties collapse first (delete preferred, then the greatest payload).  Per
    key, each payload column is the latest non-NULL value among upserts after
    the key's last delete; keys whose last event is a delete are absent.  One
    aggregation per key computes the last delete, the last event and, per
    column, the latest non-NULL upsert value with its sequence; a value older
    than the last delete is forgotten.
    """
    ev = collapse_ties(
        events.withColumn("_del", is_delete),
        keys,
        sequence,
        ["_del", *payload],
        ["_del", *payload],
    )
    seq = F.col(sequence)
    aggs = [
        F.max(F.when(F.col("_del"), seq)).alias("_last_del"),
        F.max(F.struct(seq.alias("s"), F.col("_del").alias("d"))).alias("_last"),
    ]
    aggs += [
        F.max(F.when(~F.col("_del") & F.col(c).isNotNull(), F.struct(seq.alias("s"), F.col(c).alias("v")))).alias(
            f"_v_{c}"
        )
        for c in payload
    ]
    g = ev.groupBy(*keys).agg(*aggs)
    outs = [
        F.when(F.col("_last_del").isNull() | (F.col(f"_v_{c}.s") > F.col("_last_del")), F.col(f"_v_{c}.v")).alias(c)
        for c in payload
    ]
    return g.where(~F.col("_last.d")).select(*keys, *outs)


def scd2(
    events: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    is_delete: Column | None = None,
    untracked: Sequence[str] = (),
    width: int | None = None,
    numeric_sequence: Column | None = None,
) -> DataFrame:
    """Type 2 history from events that are already one per (key, sequence).

    Returns ``keys``, ``tracked``, ``untracked``, ``__START_AT`` and
    ``__END_AT`` (both of the sequence's type).  ``width`` buckets the
    sequence for :func:`with_neighbors`; ``numeric_sequence`` maps a
    timestamp sequence to numbers for that bucketing.  Without ``width``
    each key is ordered by one task.
    """
    deleted = is_delete if is_delete is not None else F.lit(False)
    vals = [*tracked, *untracked]
    ev = events.withColumn("_del", deleted)
    ev = with_neighbors(ev, keys, sequence, ["_del", *vals], width, numeric_sequence)
    prev = F.col("_prev")
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(prev.getField(c))
    opens = ~F.col("_del") & (prev.isNull() | prev.getField("_del") | ~same)
    ev = ev.withColumns(
        {
            "_opens": opens,
            "_bound": opens | F.col("_del"),
            "_last": F.col("_next").isNull(),
        }
    )
    # Boundaries (openers and deletes) plus each key's last event: the row after
    # an opener in this set tells where its version ends and which event is its last.
    marks = ev.where(F.col("_bound") | F.col("_last")).select(
        *keys,
        sequence,
        "_opens",
        "_bound",
        *vals,
        *[prev.getField(c).alias(f"_pv_{c}") for c in untracked],
    )
    if width is not None:
        # The bucketed second pass reads the boundary rows twice (rows and
        # bucket summary); a reliable checkpoint in the shared checkpoint folder
        # keeps the first pass from being recomputed for each read.
        marks = checkpointed(marks)
    marks = with_neighbors(
        marks,
        keys,
        sequence,
        ["_bound", *untracked, *[f"_pv_{c}" for c in untracked]],
        width,
        numeric_sequence,
    )
    nxt = F.col("_next")
    end = F.when(nxt.isNotNull() & nxt.getField("_bound"), nxt.getField(sequence))
    outs = [F.col(c) for c in [*keys, *tracked]]
    for c in untracked:
        last_val = (
            F.when(nxt.isNull(), F.col(c))
            .when(nxt.getField("_bound"), nxt.getField(f"_pv_{c}"))
            .otherwise(nxt.getField(c))
        )
        outs.append(last_val.alias(c))
    return marks.where("_opens").select(*outs, F.col(sequence).alias(START), end.alias(END))


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a type 2 table (``__END_AT`` is NULL), validity columns kept."""
    return history.where(F.col(END).isNull())


def apply_changes(
    events: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    apply_as_deletes: str | None = "operation = 'DELETE'",
    apply_as_truncates: str | None = "operation = 'TRUNCATE'",
    except_column_list: Sequence[str] = ("operation", "sequenceNum"),
    track_history_except_column_list: Sequence[str] = (),
    ignore_null_updates: bool = False,
    stored_as_scd_type: int = 1,
    sequence_bucket: int | None = None,
    expectations=None,
    tie_break: Sequence[str] = (),
    require_valid: bool = False,
) -> DataFrame:
    """Apply a change feed to a type 1 or type 2 table in one call.

    Of several events of one key with equal sequence one survives: the
    greatest by ``tie_break`` columns (if any), then a delete over an upsert,
    then the greatest payload (NULL lowest).

    ``apply_as_deletes`` and ``apply_as_truncates`` are SQL predicates over the
    events.  Columns in ``except_column_list`` are left out of the target; the
    sequence column is always left out of a type 2 target, whose validity
    columns ``__START_AT`` and ``__END_AT`` carry it.  Type 2 ignores truncates;
    ``track_history_except_column_list`` names columns whose changes open no
    version.  ``ignore_null_updates`` (type 1) keeps earlier values for NULLs.
    ``expectations`` (a :class:`stratum.operators.quality.RulePolicy`) is
    applied to the events first: every rule counted, fail rules raising,
    drop rules removing events.  With ``require_valid`` a NULL sequence, or a
    NULL key outside a truncate, raises ``ValueError`` (one aggregation);
    otherwise NULL keys form one group, as in SQL windows.
    """
    if stored_as_scd_type not in (1, 2):
        raise ValueError("stored_as_scd_type must be 1 or 2")
    if expectations is not None:
        from stratum.operators.quality import apply_policy

        events, _ = apply_policy(events, expectations)
    is_del = F.coalesce(F.expr(apply_as_deletes), F.lit(False)) if apply_as_deletes else F.lit(False)
    is_trunc = F.coalesce(F.expr(apply_as_truncates), F.lit(False)) if apply_as_truncates else F.lit(False)
    skip = set(except_column_list) | set(keys) | {sequence_by}
    payload = [c for c in events.columns if c not in skip]
    ev = events.withColumns({"_del": is_del, "_trunc": is_trunc})
    if require_valid:
        key_null = F.lit(False)
        for k in keys:
            key_null = key_null | F.col(k).isNull()
        bad = ev.agg(
            F.count_if(F.col(sequence_by).isNull()).alias("seq"),
            F.count_if(key_null & ~F.col("_trunc")).alias("key"),
        ).first()
        if bad["seq"] or bad["key"]:
            raise ValueError(
                f"change feed has {bad['seq']} events without a sequence and "
                f"{bad['key']} events without a key outside a truncate"
            )
    if stored_as_scd_type == 1:
        if apply_as_truncates:
            last = ev.where("_trunc").agg(F.max(sequence_by).alias("m")).first()["m"]
            ev = ev.where(~F.col("_trunc"))
            if last is not None:
                ev = ev.where(F.col(sequence_by) > F.lit(last))
        if tie_break:
            ev = collapse_ties(ev, keys, sequence_by, [*tie_break, "_del", *payload], ["_del", *payload])
        if ignore_null_updates:
            out = scd1_ignore_nulls(ev, keys, sequence_by, payload, F.col("_del"))
        else:
            out = scd1(ev, keys, sequence_by, payload, F.col("_del"))
        return out.select(*keys, *payload)
    ev = ev.where(~F.col("_trunc"))
    ev = collapse_ties(ev, keys, sequence_by, [*tie_break, "_del", *payload], ["_del", *payload])
    untracked = [c for c in payload if c in set(track_history_except_column_list)]
    tracked = [c for c in payload if c not in set(untracked)]
    hist = scd2(
        ev,
        keys,
        sequence_by,
        tracked,
        is_delete=F.col("_del"),
        untracked=untracked,
        width=sequence_bucket,
    )
    return hist.select(*keys, *payload, START, END)
