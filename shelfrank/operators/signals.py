"""Behavioural signals: log counters summed per key, with rates and flags derived from the totals."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from shelfrank.functions.numeric import to_indicator, smoothed_ratio
from shelfrank.operators.joins import union_by_name
from shelfrank.sources.schemas import SchemaError, Table


@dataclass(frozen=True)
class Signal:
    """An aggregation spec for a log.

    ``totals`` maps each total to its source counter column, ``rates`` maps each rate to its
    numerator and denominator totals, and ``flags`` maps each flag to the total that sets it when
    positive. With ``session_pairs_only``, the signal table only keeps keys that occur in a session.
    """

    name: str
    log: Table
    keys: tuple[str, ...]
    totals: Mapping[str, str]
    rates: Mapping[str, tuple[str, str]]
    flags: Mapping[str, str] = field(default_factory=dict)
    session_pairs_only: bool = False

    @property
    def value_columns(self) -> list[str]:
        """The names of the signal's non-key columns."""
        return [*self.totals, *self.rates, *self.flags]

    def sums(self) -> list[Column]:
        """Return the aggregate expressions for the totals, treating null counters as 0."""
        return [
            zeroifnull(F.sum(counter)).alias(name)
            for name, counter in self.totals.items()
        ]

    def derived(self) -> dict[str, Column]:
        """Return the rate and flag expressions, which require the total columns."""
        rates = {
            name: smoothed_ratio(*map(col, operands))
            for name, operands in self.rates.items()
        }
        return rates | {
            name: to_indicator(col(total) > 0) for name, total in self.flags.items()
        }

    def roll_up(self, log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate a batch or streaming log into a signal table, retaining null keys.

        Map-side partial aggregation prevents skew from hot keys. Any ``extra_aggs`` are computed in
        the same shuffle.
        """
        return (
            log_df.groupBy(*self.keys)
            .agg(*self.sums(), *extra_aggs)
            .withColumns(self.derived())
        )

    def merge(self, partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge a union of partial signal tables into one row per key."""
        sums = [F.sum(name).alias(name) for name in self.totals]
        return (
            partials_df.groupBy(*self.keys)
            .agg(*sums, *extra_aggs)
            .withColumns(self.derived())
        )

    def with_counters(self, column_mapping: Mapping[str, str]) -> "Signal":
        """Return a copy that reads only the counters in ``column_mapping``, under their mapped names.

        Rates and flags that depend on missing counters are dropped.
        """
        totals = {
            name: column_mapping[c]
            for name, c in self.totals.items()
            if c in column_mapping
        }
        return replace(
            self,
            totals=totals,
            rates={
                name: operands
                for name, operands in self.rates.items()
                if set(operands) <= set(totals)
            },
            flags={
                name: total for name, total in self.flags.items() if total in totals
            },
        )


def roll_up_signals(
    signals: Sequence[Signal], log_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Aggregate signals with the same keys into one table using a single shuffle.

    A signal's columns are null for keys missing from its source log.
    """
    keys = signals[0].keys
    return sum_counters(stack_counters(signals, log_dfs, keys), signals, keys)


def stack_counters(
    signals: Sequence[Signal], log_dfs: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Union the logs, selecting ``keys`` and aliasing each counter to the name of its total."""
    return union_by_name(
        log_df.select(
            *keys, *[zeroifnull(c).alias(name) for name, c in signal.totals.items()]
        )
        for signal, log_df in zip(signals, log_dfs, strict=True)
    )


def sum_counters(
    counters_df: DataFrame, signals: Sequence[Signal], keys: Sequence[str]
) -> DataFrame:
    """Sum the output of ``stack_counters`` by ``keys`` and add each signal's rates and flags."""
    sums = [F.sum(name).alias(name) for signal in signals for name in signal.totals]
    derived_cols = {
        name: expr for signal in signals for name, expr in signal.derived().items()
    }
    return counters_df.groupBy(*keys).agg(*sums).withColumns(derived_cols)


def match_counter_columns(
    columns: Iterable[str], keywords: Sequence[str]
) -> dict[str, str]:
    """Map keywords to columns. Each column matches the first keyword its lowercased name contains."""
    matches: dict[str, str] = {}
    for column in columns:
        keyword = next((word for word in keywords if word in column.lower()), None)
        if keyword in matches:
            raise SchemaError(
                f"Counters {matches[keyword]} and {column} both count '{keyword}'"
            )
        if keyword:
            matches[keyword] = column
    return matches


def roll_up_export(
    export_df: DataFrame, signal: Signal, keywords: Sequence[str]
) -> DataFrame:
    """Aggregate a log with non-standard column names, identifying its counters by keyword."""
    expected_cols = match_counter_columns(signal.totals.values(), keywords)
    export_cols = match_counter_columns(
        (c for c in export_df.columns if c not in signal.keys), keywords
    )
    column_mapping = {
        expected_cols[word]: f"`{c}`"
        for word, c in export_cols.items()
        if word in expected_cols
    }
    if not column_mapping:
        raise SchemaError(
            f"No column of {export_df.columns} counts any of {list(expected_cols)}"
        )
    return signal.with_counters(column_mapping).roll_up(export_df)
