"""Aggregate append-only event logs into the latest state per key.

The latest event is the maximum of a struct of the event time and the tie-break columns. Unlike a ranking window,
this allows partial aggregation before the shuffle: a key with a billion events shuffles one row per task. Because
`max`, `min` and `sum` are associative and commutative, merging the states of separate batches gives exactly the
state of the full log. The incremental and streaming jobs rely on this.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnotnull, struct, when

from fareledger.operators.frames import union_all

# Maps each state column to the aggregate function used to merge it.
AggregationRules = Mapping[str, Callable[[str], Column]]


def fold(
    states_df: DataFrame, keys: Sequence[str], rules: AggregationRules
) -> DataFrame:
    """Merge partial states into one per key. The result can be merged again. Null keys form one group."""
    return states_df.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in rules.items()]
    )


def latest_state(
    events_df: DataFrame, keys: Sequence[str], time_col: str, **aggs: Column
) -> DataFrame:
    """Return the full latest event per key, plus any `aggs` computed over all of the key's events.

    Ties are broken by the highest values in the remaining columns, from left to right. Nulls always sort lowest.
    """
    latest_event = F.max(_event_ordering_struct(events_df, keys, time_col)).alias(
        "_winner"
    )
    states_df = events_df.groupBy(*keys).agg(
        latest_event, *[expr.alias(name) for name, expr in aggs.items()]
    )
    return states_df.select(*keys, "_winner.*", *aggs)


@dataclass(frozen=True)
class SourceStates:
    """A key's latest state in each of several logs with different schemas, stored as one wide row.

    A single shuffle aggregates all the logs and co-locates each key's records for comparison across sources.
    """

    sources: tuple[str, ...]
    time: str

    @property
    def rules(self) -> AggregationRules:
        """The aggregation rules that `fold` uses to merge these states."""
        return {
            **{f"latest_{source}": F.max for source in self.sources},
            **{f"first_{source}": F.min for source in self.sources},
        }

    def from_events(
        self, logs: Mapping[str, DataFrame], keys: Sequence[str]
    ) -> DataFrame:
        """Convert each event to a partial state for `fold`. Ties are broken as in `latest_state`."""
        return union_all(
            events_df.select(
                *keys,
                _event_ordering_struct(events_df, keys, self.time).alias(
                    f"latest_{source}"
                ),
                col(self.time).alias(f"first_{source}"),
            )
            for source, events_df in logs.items()
        )

    def has(self, source: str) -> Column:
        """Return whether a state contains an event from `source`."""
        return col(f"latest_{source}").isNotNull()

    def unstack(
        self, states_df: DataFrame, source_col: str, first_seen: str, copy_count: str
    ) -> DataFrame:
        """Unpivot each state to one row per source present, with the union of the sources' columns. No shuffle."""
        column_exprs = {
            first_seen: {source: f"first_{source}" for source in self.sources}
        }
        for source in self.sources:
            for name in states_df.schema[f"latest_{source}"].dataType.fieldNames():
                column_exprs.setdefault(name, {})[source] = f"latest_{source}.`{name}`"

        def build_case_expr(source_exprs: Mapping[str, str]) -> str:
            branches = " ".join(
                f"WHEN '{source}' THEN {expr}" for source, expr in source_exprs.items()
            )
            return f"CASE `{source_col}` {branches} END"

        present_sources = array(
            *[when(self.has(source), source) for source in self.sources]
        )
        exploded_df = states_df.withColumn(source_col, explode(present_sources)).filter(
            isnotnull(source_col)
        )
        return exploded_df.selectExpr(
            *[f"`{name}`" for name in exploded_df.columns if name not in self.rules],
            " + ".join(f"int(isnotnull(latest_{source}))" for source in self.sources)
            + f" AS `{copy_count}`",
            *[
                f"{build_case_expr(source_exprs)} AS `{name}`"
                for name, source_exprs in column_exprs.items()
            ],
        )


def _event_ordering_struct(
    events_df: DataFrame, keys: Sequence[str], time_col: str
) -> Column:
    return struct(
        time_col,
        *[name for name in events_df.columns if name != time_col and name not in keys],
    )
