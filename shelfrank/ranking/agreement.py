"""Per-session rank correlation: exact Kendall tau-b for every pair of scorers.

The *net concordance* (``net``) of two scorers is the number of concordant row pairs minus the
number of discordant ones; for a scorer with itself, it is the number of untied pairs. Row pairs are
never materialized: tasks compute net concordance by sorting and counting inversions (Knight, 1966).

Long sessions are range-partitioned by score into slices, separately for each scorer. Pairs within a
slice are counted by that slice's task. All other pairs are ordered by slice index, so their counts
are derived from the contingency table of the two scorers' slices.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfrank.columns import PRODUCT, SESSION
from shelfrank.operators import ordering
from shelfrank.operators.joins import look_up
from shelfrank.ranking import blocks
from shelfrank.ranking.blocks import Batches, start_offsets
from shelfrank.shipping import ship_package
from shelfrank.sources.scratch import materialize

# Each row is sorted many times, so even a few thousand rows justify a separate task.
_MIN_SHARD_ROWS = 4_000

_SCORER_PAIR = ("one", "other")
_SUMS_SCHEMA = "one int, other int, sessions long, tau double, same_top long"
_PARTIALS_SCHEMA = "_session string, one int, other int, one_slice long, other_slice long, amount double"


def scorer_agreement(
    rows: DataFrame,
    score_cols: Sequence[str],
    session_col: str = SESSION,
    item_col: str = PRODUCT,
) -> DataFrame:
    """Compute rank agreement for each pair of score columns, indexed as ``one`` < ``other``.

    A session is included only if neither scorer is constant within it. Returns the
    ``session_count``, the ``mean_tau`` of those sessions, and ``same_top_sessions``, the number in
    which both rank the same item first, with ties broken by the smaller item. Scorer pairs with no
    such session are omitted. Scores must not be null. They are read once, but the session column
    should be cheap to rescan.
    """
    ship_package(rows.sparkSession)
    scores = array(*[col(name).cast("double") + 0.0 for name in score_cols]).cast(
        "array<double>"
    )
    keys = col(session_col).cast("string").alias("_session"), col(item_col).alias(
        "item"
    )
    scored = rows.select(*keys, scores.alias("scores")).filter(lit(len(score_cols) > 1))

    def compute_long_session_agreement(sessions: DataFrame) -> DataFrame:
        return _compute_sliced_agreement(materialize(sessions, "long-session-scores"))

    sums = ordering.transform_by_group_size(
        scored,
        ["_session"],
        _whole,
        compute_long_session_agreement,
        at_most=blocks.BLOCK_ROWS,
    )
    mean_tau = F.sum("tau") / F.sum("sessions")
    return (
        sums.filter("sessions > 0")
        .groupBy(*_SCORER_PAIR)
        .agg(
            F.sum("sessions").alias("session_count"),
            greatest(least(mean_tau, lit(1.0)), lit(-1.0)).alias("mean_tau"),
            F.sum("same_top").alias("same_top_sessions"),
        )
    )


class _RowGroups:
    """Vectorized rank statistics within contiguous row groups of the given ``sizes``."""

    def __init__(self, sizes: np.ndarray):
        self._starts = start_offsets(sizes)
        self._bits = int(sizes.max() - 1).bit_length()
        self._group = np.repeat(np.arange(len(sizes)), sizes)
        self._all_pairs = _count_preceding_ties(self._group)

    def ranks(self, values: np.ndarray) -> np.ndarray:
        """Return each row's rank: the number of rows in its group with a smaller value."""
        order = np.lexsort((values, self._group))
        ranks = np.empty(len(values), np.int64)
        ranks[order] = (self._all_pairs - _count_preceding_ties(values[order])).clip(
            min=0
        )
        return ranks

    def first(self, ranks: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return each group's top-ranked item, breaking ties by the smallest item."""
        return np.minimum.reduceat(-ranks << 32 | items, self._starts) & 0xFFFFFFFF

    def net(self, left_ranks: np.ndarray, right_ranks: np.ndarray) -> np.ndarray:
        """Return each group's concordant minus discordant pair count for two rankings.

        With rows sorted by ``left_ranks``, discordant pairs are the inversions in ``right_ranks``.
        Each inversion is counted at the most significant bit where its two ranks differ.
        """
        keys = np.sort(
            (self._group << self._bits | left_ranks) << self._bits | right_ranks
        )
        concordance = (
            self._all_pairs
            - _count_preceding_ties(keys >> self._bits)
            + _count_preceding_ties(keys)
        )
        ranks = self._group << self._bits | keys & (1 << self._bits) - 1
        for bit in reversed(range(self._bits)):
            order = np.argsort(ranks >> bit, kind="stable")
            # A stable sort on one more bit shifts both rows of each such inversion by one position.
            concordance -= np.abs(order - np.arange(len(order)))
            ranks = ranks[order]
        return np.add.reduceat(concordance - _count_preceding_ties(ranks), self._starts)


def _count_preceding_ties(values: np.ndarray) -> np.ndarray:
    """Return each value's offset in its run of ties. A run's offsets sum to its pair count."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        indices * np.append(True, values[1:] != values[:-1])
    )


def _lists_to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list index."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_column), -1)
        .T
    )


def _whole(rows: DataFrame) -> DataFrame:
    num_shards = blocks.shard_count(rows.sparkSession, rows.count(), _MIN_SHARD_ROWS)
    partitioned = rows.repartition(num_shards, "_session").sortWithinPartitions(
        "_session"
    )
    return partitioned.withColumn("_is_long", lit(False)).mapInArrow(
        _sum_session_agreement, _SUMS_SCHEMA
    )


def _sum_session_agreement(batches: Batches) -> Batches:
    """Sum agreement metrics, bucketing sessions by size because the longest determines the cost."""
    for rows, sizes, _ in blocks.iter_blocks(batches):
        scores, size_bucket = (
            _lists_to_matrix(rows["scores"]),
            np.log2(sizes).astype(int) // 2,
        )
        items = pc.rank(rows["item"], tiebreaker="dense").to_numpy().astype(np.int64)
        pairs = np.array(list(combinations(range(len(scores)), 2)), np.int32).T
        for session_mask in size_bucket == np.unique(size_bucket)[:, None]:
            sessions, row_mask = _RowGroups(sizes[session_mask]), np.repeat(
                session_mask, sizes
            )
            ranks = [sessions.ranks(values[row_mask]) for values in scores]
            untied_pairs = np.array(
                [sessions.net(ranking, ranking) for ranking in ranks], float
            )
            top_items = np.array(
                [sessions.first(ranking, items[row_mask]) for ranking in ranks]
            )
            concordance = np.array(
                [sessions.net(*rankings) for rankings in combinations(ranks, 2)]
            )
            scale = np.sqrt(untied_pairs[pairs].prod(axis=0))
            metrics = (
                scale > 0,
                concordance / scale.clip(min=1),
                np.equal(*top_items[pairs]) & (scale > 0),
            )
            columns = [*pairs, *(metric.sum(axis=1) for metric in metrics)]
            yield pa.record_batch(
                columns, [*_SCORER_PAIR, "sessions", "tau", "same_top"]
            )


def _compute_sliced_agreement(rows: DataFrame) -> DataFrame:
    by_slice = _assign_slices(rows).groupBy("_session", "scorer", "slice", "part")
    partials = materialize(
        by_slice.applyInArrow(_compute_slice_concordance, _PARTIALS_SCHEMA),
        "slice-nets",
    )
    within_slice = partials.filter(isnull("one_slice")).select(
        "_session", *_SCORER_PAIR, "amount"
    )
    by_scorer_pair = within_slice.union(
        _compute_cross_slice_concordance(partials.dropna())
    ).groupBy("_session", *_SCORER_PAIR)

    def count_untied_pairs(scorer_col: str) -> Column:
        self_concordance = when(col("one") == col("other"), col("net"))
        return F.max(self_concordance).over(Window.partitionBy("_session", scorer_col))

    top_items = (
        rows.select("_session", "item", posexplode("scores"))
        .groupBy("_session", "pos")
        .agg(F.min(struct(-col("col"), "item"))["item"].alias("item"))
        .groupBy("_session")
        .agg(map_from_entries(collect_list(struct("pos", "item"))).alias("firsts"))
    )
    return (
        by_scorer_pair.agg(F.sum("amount").alias("net"))
        .withColumn(
            "scale", sqrt(count_untied_pairs("one") * count_untied_pairs("other"))
        )
        .filter("one < other AND scale > 0")
        .join(top_items, "_session")
        .selectExpr(
            *_SCORER_PAIR, "1L", "net / scale", "bigint(firsts[one] <=> firsts[other])"
        )
        .toDF(*_SCORER_PAIR, "sessions", "tau", "same_top")
    )


def _assign_slices(rows: DataFrame) -> DataFrame:
    """Explode rows by ``scorer``, adding that scorer's ``slice`` and the ``slices`` of all scorers.

    Equal scores share a slice. A group of ties too large for one task gets a dedicated slice, which
    can be salted into parts because its pairs are all tied and contribute nothing.
    """
    max_rows = min(
        ordering.get_large_group_threshold(rows.sparkSession), blocks.BLOCK_ROWS
    )
    rows, _ = ordering.add_tiebreaker(rows.drop("item"), [])
    exploded = rows.select(
        "_row_id", "_session", posexplode("scores").alias("scorer", "score")
    )
    score_keys = ["_session", "scorer", "score"]
    slice_lookup = ordering.sliced_totals_before(
        exploded.groupBy(*score_keys).count(),
        score_keys[:2],
        [col("score")],
        {"before": col("count")},
    ).selectExpr(
        *score_keys,
        f"2 * (before div {max_rows}) + int(count >= {max_rows}) AS slice",
        f"ceil(count / {max_rows}) AS parts",
    )
    assignment = struct(
        "scorer", "slice", pmod(xxhash64("_row_id"), "parts").alias("part")
    )
    by_row = look_up(exploded, slice_lookup, score_keys).groupBy("_row_id")
    assigned = by_row.agg(sort_array(collect_list(assignment)).alias("places")).join(
        rows, "_row_id"
    )
    slices = col("places.slice").alias("slices")
    return assigned.select("_session", "scores", slices, inline("places"))


def _compute_slice_concordance(rows: pa.Table) -> pa.Table:
    """Compute a slice's net concordance with every scorer, and its contingency table cells.

    Cells are emitted for the slice's own scorer and later ones. Earlier scorers are compared by
    slice index only, because their own tasks already count the pairs within their slices.
    """
    session, scorer, slice_id = (
        rows[name][0].as_py() for name in ("_session", "scorer", "slice")
    )
    scores = _lists_to_matrix(rows["scores"])
    slices = _lists_to_matrix(rows["slices"])
    group = _RowGroups(np.array([len(rows)]))
    ranks, partials = group.ranks(scores[scorer]), []
    for other in range(len(scores)):
        (concordance,) = group.net(
            ranks, group.ranks((slices if other < scorer else scores)[other])
        )
        partials.append(
            (session, min(scorer, other), max(scorer, other), None, None, concordance)
        )
        cells = zip(*np.unique_counts(slices[other])) if other >= scorer else ()
        partials += [(session, scorer, other, slice_id, *cell) for cell in cells]
    names = [column.split()[0] for column in _PARTIALS_SCHEMA.split(",")]
    types = pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.float64()
    return pa.table(list(map(pa.array, zip(*partials), types)), names)


def _compute_cross_slice_concordance(cells: DataFrame) -> DataFrame:
    """Compute net concordance between cells, at the highest bit where ``one_slice`` differs."""
    num_bits = (cells.agg(F.max("one_slice")).first()[0] or 1).bit_length()
    is_upper = expr("shiftright(one_slice, bit) % 2")
    group_keys = ["_session", *_SCORER_PAIR, "bit", "prefix"]
    window = Window.partitionBy(*group_keys).orderBy("other_slice")
    lower, upper = col("lower"), col("upper")
    concordance = upper * F.sum(lower).over(window) - lower * F.sum(upper).over(window)
    return (
        cells.withColumn("bit", explode(sequence(lit(0), lit(num_bits - 1))))
        .withColumn("prefix", expr("shiftright(one_slice, bit + 1)"))
        .groupBy(*group_keys, "other_slice")
        .agg(
            F.sum(col("amount") * (1 - is_upper)).alias("lower"),
            F.sum(col("amount") * is_upper).alias("upper"),
        )
        .select("_session", *_SCORER_PAIR, concordance.alias("amount"))
    )
