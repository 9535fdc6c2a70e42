"""Skew-tolerant operators on per-key event histories.

For operators that take ``Slices``, its ``group`` is the key and its ``order`` is a timestamp
followed by tiebreaker columns that uniquely identify an event.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberwatch.functions.dates import to_micros
from emberwatch.operators.frames import inline_rows, union_all
from emberwatch.operators.joins import salted_join
from emberwatch.operators.slices import (
    Slices,
    next_non_null,
    previous_non_null,
    running_sum,
)
from emberwatch.sources.scratch import materialize

MAX_KINDS_SIDE_BY_SIDE = 8


def trailing_sums(
    events: DataFrame, slices: Slices, period: timedelta, **sums: Column
) -> DataFrame:
    """Add per-key rolling sums of integer values over the period ending at each event.

    The window includes events with the same timestamp and excludes those exactly one period
    earlier. Each sum is the difference of two running totals, so the cost does not grow with the
    number of events in the window.
    """
    event_micros = F.unix_micros(slices.order[0])
    window = Window.partitionBy(*slices.group).orderBy(event_micros)
    cumulative = window.rangeBetween(Window.unboundedPreceding, 0)
    expired = window.rangeBetween(Window.unboundedPreceding, -to_micros(period))
    unskewed_df = events.filter(~slices.is_cut).withColumns(
        {
            name: F.sum(value).over(cumulative)
            - F.coalesce(F.sum(value).over(expired), F.lit(0))
            for name, value in sums.items()
        }
    )
    if not slices.cuts:
        return unskewed_df
    skewed_df = _trailing_sums_by_deltas(
        events.filter(slices.is_cut), slices, period, sums
    )
    return unskewed_df.unionByName(skewed_df)


def _trailing_sums_by_deltas(
    events: DataFrame, slices: Slices, period: timedelta, sums: dict[str, Column]
) -> DataFrame:
    """Compute rolling sums as running totals of deltas.

    Each event emits an update when it enters the window, an opposite update when it expires, and
    a query row that reads the total. Updates sort before queries with the same timestamp.
    """
    update_step, query_step = 0, 1
    time_col, *tiebreakers = slices.order

    def build_delta(delay: int, step: int, sign: int) -> dict:
        changes = {f"_change_{name}": sign * value for name, value in sums.items()}
        return {"_at": F.unix_micros(time_col) + delay, "_step": step, **changes}

    deltas = [
        build_delta(0, update_step, 1),
        build_delta(to_micros(period), update_step, -1),
        build_delta(0, query_step, 0),
    ]
    deltas_df = events.select("*", inline_rows(deltas))
    boundaries = [
        (key, ts + delay, step, *rest)
        for key, ts, *rest in slices.cuts
        for delay, step in (
            (0, update_step),
            (to_micros(period), update_step),
            (0, query_step),
        )
    ]
    totals = Slices(
        slices.group, ["_at", "_step", *tiebreakers], sorted(set(boundaries))
    ).scan(deltas_df, **{name: running_sum(f"_change_{name}") for name in sums})
    return totals.filter(F.col("_step") == query_step).select(*events.columns, *sums)


def find_episodes(
    events: DataFrame, slices: Slices, condition: Column, **aggs: Column
) -> DataFrame:
    """Return one row per run of a key's consecutive events that meet a non-null ``condition``.

    The output has a 1-based ``episode_no``, ``started_at``, ``last_at``, the number of ``events``,
    ``ended_at`` (the time of the next event, null if there is none) and the given aggregates.
    """
    time_col = slices.order[0]
    # Gaps and islands: events in one run share the same running count of non-matching events.
    marked = slices.scan(
        events,
        _breaks=running_sum((~condition).cast("long")),
        _next_at=next_non_null(time_col),
    )
    episodes = materialize(
        marked.filter(condition)
        .groupBy(*slices.group, "_breaks")
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("events"),
            F.when(F.count("_next_at") == F.count("*"), F.max("_next_at")).alias(
                "ended_at"
            ),
            *(expr.alias(name) for name, expr in aggs.items()),
        )
    )
    episode_slices = Slices.plan(episodes, slices.group, ["_breaks"])
    return episode_slices.scan(episodes, episode_no=running_sum(F.lit(1))).drop(
        "_breaks"
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: tuple[str, str],
    state_order: tuple[str, str],
    per: str | None = None,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time.

    If ``per`` names a non-null column of ``states``, each event is joined to the latest state in
    each category of that column. Both orders name a timestamp and an integer tiebreaker. Events
    with no matching state are dropped. The inputs are unioned into one timeline, so an event is
    never joined to a superseded state.
    """
    state = F.col("_state")
    group_cols, state_exprs = [key], [state]
    if per:
        categories = (
            states.select(per).distinct().limit(MAX_KINDS_SIDE_BY_SIDE + 1).collect()
        )
        if len(categories) > MAX_KINDS_SIDE_BY_SIDE:
            # Too many categories for one column each, so replicate the key's events per category.
            group_cols = [key, per]
            events = salted_join(events, states.select(*group_cols).distinct(), [key])
        elif categories:
            state_exprs = [
                F.when(state[per] == category, state) for (category,) in categories
            ]

    def to_timeline(
        df: DataFrame, order: tuple[str, str], step: int, payload: str
    ) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in group_cols))
        ts = F.col(order[0]).alias("_at")
        tiebreaker = F.col(order[1]).alias("_tie")
        keyed = df.filter(F.isnotnull(key))
        return keyed.select(
            *group_cols,
            ts,
            F.lit(step).alias("_step"),
            tiebreaker,
            values.alias(payload),
        )

    state_rows = to_timeline(states, state_order, 0, "_state")
    timeline = materialize(
        union_all([state_rows, to_timeline(events, event_order, 1, "_event")])
    )
    latest = {
        f"_latest_{i}": previous_non_null(expr) for i, expr in enumerate(state_exprs)
    }
    return (
        Slices.plan(timeline, group_cols, ["_at", "_step", "_tie"])
        .scan(timeline, **latest)
        .filter(F.isnotnull("_event"))
        .select(*group_cols, "_event", F.explode(F.array(*latest)).alias("_latest"))
        .filter(F.isnotnull("_latest"))
        .select(*group_cols, "_event.*", "_latest.*")
    )


def lag_months(
    column: Column | str, month: str, keys: Sequence[str], months: int = 1
) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if there is no row.

    The DataFrame must have one row per key and month, which bounds each window partition's size.
    """
    window = Window.partitionBy(*keys).orderBy(F.year(month) * 12 + F.month(month))
    return F.max(column).over(window.rangeBetween(-months, -months))
