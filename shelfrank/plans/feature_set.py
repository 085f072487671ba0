"""Build model features from a shop's raw tables. Most jobs start with this stage."""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from shelfrank import presets
from shelfrank.columns import (
    DAY,
    HOUR,
    LABELS,
    LAST_SEEN,
    PAIR,
    PRODUCT,
    ROW_ID,
    SESSION,
    SIDE,
    SIDES,
    TERM,
    TEST,
    TRAIN,
    USER,
)
from shelfrank.functions import features
from shelfrank.functions.hashing import key_hash
from shelfrank.functions.ids import pack_ids, unpack_ids
from shelfrank.functions.packing import BitField, with_words, unpack_all_columns
from shelfrank.functions.text import needs_automaton, term_match_features
from shelfrank.operators import zscores
from shelfrank.operators.hybrid_join import hybrid_left_join
from shelfrank.operators.imputation import Imputer
from shelfrank.operators.joins import look_up
from shelfrank.operators.ordering import get_partition_count
from shelfrank.operators.placement import ROUTE, Placement
from shelfrank.operators.profiling import Keys, Profile, Scan, profile_inputs
from shelfrank.operators.salting import find_skewed_keys, salted_left_join
from shelfrank.operators.signals import (
    Signal,
    roll_up_signals,
    stack_counters,
    sum_counters,
)
from shelfrank.plans.recipe import Recipe
from shelfrank.session import repartition_small_scan
from shelfrank.shipping import ship_package
from shelfrank.sources import schemas
from shelfrank.sources.scratch import materialize
from shelfrank.sources.shop import SESSION_TABLES, Shop

logger = logging.getLogger(__name__)

PRICE_KEYS = (PRODUCT, DAY)

# Maximum number of impressions whose keys may be broadcast to filter the logs.
SMALL_IMPRESSIONS_THRESHOLD = 500_000

# The session window gets at least one task per this many profiled rows.
SORTED_ROWS_PER_TASK = 2_000_000

_SESSION_KEYS = (SIDE, SESSION)
_SALT = "_salt"

_METADATA = {(PRODUCT,): schemas.CONTENT_METADATA, (USER,): schemas.USER_METADATA}
REQUIRED_LOOKUPS = (*_METADATA.values(), schemas.CONTENT_PRICE_REVIEWS)

# Bit-packing layout for lookup values in later shuffles. Rates are shuffled as their underlying
# sums. The widths fit most rows; an overflow adds a few bytes to its row but never affects results.
_FLAG_FIELD = BitField(2)
_PACKED_FIELDS = {
    "user": {
        "user_search_impr": BitField(14),
        "user_search_click": BitField(12),
        "user_total_click": BitField(12),
        "user_total_order": BitField(8, lowest=-8),
        "user_age": BitField(8, lowest=-64),
        **dict.fromkeys(["user_is_young", "user_new", "user_old"], _FLAG_FIELD),
        **dict.fromkeys(["user_is_female", "user_is_male"], _FLAG_FIELD),
    },
    "impression": {
        **dict.fromkeys(
            [*LABELS, "term_exact_word_match", "term_in_cv_tags"], _FLAG_FIELD
        ),
        "is_new_product": _FLAG_FIELD,
        "content_freshness_days": BitField(18, lowest=-1024),
    },
    "listing": {
        "multi_merchant": _FLAG_FIELD,
        "attribute_type_count": BitField(7),
        "merchant_count": BitField(7),
        "content_review_wth_media_count": BitField(16),
        "content_review_count": BitField(24),
    },
    "product": {
        "content_impr": BitField(19),
        "content_click": BitField(16),
        "content_total_click": BitField(16),
        "content_total_order": BitField(13, lowest=-8),
    },
    "history": {
        "term_content_impr": BitField(15),
        "term_content_click": BitField(12),
        "user_content_impr": BitField(10),
        "user_content_click": BitField(7),
        "user_content_total_click": BitField(8),
        "user_content_total_order": BitField(4, lowest=-2),
        "user_content_total_cart": BitField(4),
        "user_content_total_fav": BitField(4),
    },
}

_MEDIAN_INPUTS = {
    source
    for name in presets.MEDIAN_FILLED
    for signal in presets.SIGNALS
    for source in signal.rates.get(name, [name])
}


def daily_prices(shop: Shop) -> DataFrame:
    """Read the price updates with a date column. Impressions only join to same-day updates."""
    return shop.read(schemas.CONTENT_PRICE_REVIEWS).withColumn(
        DAY, to_date("update_date")
    )


def with_daily_prices(impressions: DataFrame, shop: Shop) -> DataFrame:
    """Left join impressions to same-day price updates, producing one row per matching update."""
    dated_df = impressions.withColumn(DAY, to_date(HOUR))
    prices = daily_prices(shop)
    return salted_left_join(
        dated_df, prices, PRICE_KEYS, find_skewed_keys(prices, PRICE_KEYS)
    )


def available_signals(
    shop: Shop, signals: Sequence[Signal] = presets.SIGNALS
) -> list[Signal]:
    """Return the ``signals`` whose log exists and is not empty."""
    logs = shop.with_rows([signal.log for signal in signals])
    return [signal for signal in signals if signal.log in logs]


def with_signals(
    impressions: DataFrame, shop: Shop, signals: Sequence[Signal]
) -> DataFrame:
    """Add all columns of ``signals``, with nulls where a log has no matching key."""
    shop.open(signal.log for signal in signals)
    lookups = Lookups.placed(impressions, logs=[(s, shop.read(s.log)) for s in signals])
    df = lookups.add_by_product(lookups.add_by_other_keys(pack_ids(impressions)))
    return unpack_ids(_unpack_signals(df, signals)).drop(_SALT)


@dataclass(frozen=True)
class Lookups:
    """The lookup tables used to enrich impressions, indexed by join key.

    Signals with the same key are combined into one table, which shares a shuffle of the impressions
    with that key's ``metadata``. Only prices can have multiple rows per key. Lookups built with
    ``placed`` have a ``profile``, a ``placement`` and packed ids. Other lookups are reshuffled for
    each join, so that adaptive query execution can split any skewed key.
    """

    tables: Mapping[Keys, DataFrame]
    crowded_prices: DataFrame | None
    metadata: Mapping[Keys, DataFrame] = field(default_factory=dict)
    profile: Profile | None = None
    placement: Placement | None = None

    @classmethod
    def from_tables(cls, tables: Mapping[Keys, DataFrame]) -> "Lookups":
        """Create lookups from ``tables``. The prices should be read directly from files."""
        return cls(tables, find_skewed_keys(tables[PRICE_KEYS], PRICE_KEYS))

    @classmethod
    def of(
        cls,
        shop: Shop,
        wanted: Sequence[str] = presets.FEATURES,
        impressions: DataFrame | None = None,
        are_few: bool = False,
    ) -> "Lookups":
        """Build the lookups for the ``wanted`` features, skipping missing or empty logs.

        If ``impressions`` is given, the lookups are co-partitioned with it using ``placed``.
        """
        required_signals = [
            s for s in presets.SIGNALS if not set(wanted).isdisjoint(s.value_columns)
        ]
        shop.open(REQUIRED_LOOKUPS)
        logs = [
            (signal, shop.read(signal.log))
            for signal in available_signals(shop, required_signals)
        ]
        prices = {PRICE_KEYS: daily_prices(shop)}
        metadata = {keys: shop.read(table) for keys, table in _METADATA.items()}
        if impressions is not None:
            return cls.placed(impressions, prices, metadata, logs, are_few)
        signals = {
            keys: roll_up_signals(*zip(*pairs))
            for keys, pairs in _group_logs_by_key(logs).items()
        }
        return cls(
            signals | prices, find_skewed_keys(prices[PRICE_KEYS], PRICE_KEYS), metadata
        )

    @classmethod
    def placed(
        cls,
        impressions: DataFrame,
        tables: Mapping[Keys, DataFrame] | None = None,
        metadata: Mapping[Keys, DataFrame] | None = None,
        logs: Iterable[tuple[Signal, DataFrame]] = (),
        are_few: bool = False,
    ) -> "Lookups":
        """Co-partition lookups so all product-keyed joins share one shuffle of ``impressions``.

        All inputs to that shuffle are profiled in one pass. ``logs`` are aggregated in the tasks
        that join them. If ``are_few`` is set, ``logs`` and ``tables`` are first filtered to the
        keys present in the impressions.
        """
        tables, metadata, logs = tables or {}, metadata or {}, list(logs)
        inputs = [
            *tables.items(),
            *metadata.items(),
            *((s.keys, log) for s, log in logs),
        ]
        non_product_keys = sorted({keys for keys, _ in inputs if PRODUCT not in keys})
        scans = [
            Scan(table, [(PRODUCT,), *{keys} & {PAIR, PRICE_KEYS}])
            for keys, table in inputs
            if PRODUCT in keys
        ]
        scans = [
            _build_profile_scan(impressions, [(PRODUCT,), PAIR, *non_product_keys]),
            *scans,
        ]
        profile = profile_inputs(*[scan._replace(encode=pack_ids) for scan in scans])

        impressions, logs = pack_ids(impressions), [
            (signal, pack_ids(log)) for signal, log in logs
        ]
        tables = {keys: pack_ids(table) for keys, table in tables.items()}
        metadata = {keys: pack_ids(table) for keys, table in metadata.items()}
        placement = Placement.of(impressions.sparkSession, profile, PRODUCT, PAIR)
        hot_price_keys = profile.hot.get(PRICE_KEYS)
        skewed_keys = (
            find_skewed_keys(tables[PRICE_KEYS], PRICE_KEYS) if hot_price_keys else None
        )

        def prefilter(table: DataFrame, keys: Keys) -> DataFrame:
            if not are_few:
                return table
            impression_keys = (
                impressions.withColumn(DAY, to_date(HOUR)).select(*keys).distinct()
            )
            return table.join(broadcast(impression_keys), [*keys], "left_semi")

        tables = {keys: prefilter(table, keys) for keys, table in tables.items()}
        for keys, pairs in _group_logs_by_key(logs).items():
            signals, signal_logs = zip(*pairs)
            log, group_keys = (
                prefilter(stack_counters(signals, signal_logs, keys), keys),
                keys,
            )
            if PRODUCT in keys:
                log, group_keys = placement.deal(placement.route_counters(log, keys)), [
                    *keys,
                    ROUTE,
                ]
            tables[keys] = sum_counters(log, signals, group_keys)
        return cls(tables, skewed_keys, metadata, profile, placement)

    def add_by_other_keys(self, impressions: DataFrame) -> DataFrame:
        """Add a small salt column and join the tables that are not keyed by product."""
        df = (
            impressions
            if self.placement
            else repartition_small_scan(impressions, SESSION, PRODUCT)
        )
        salt = _salt(impressions).bitwiseAND(0xFFFF)
        df = df.withColumn(_SALT, when(self._may_be_spread(), salt).otherwise(0))
        for keys in [keys for keys in self._join_order() if PRODUCT not in keys]:
            df = self.add_to(df, *keys)
        return df

    def _may_be_spread(self) -> Column:
        """Return whether an impression may need a salt. Salts do not compress in a shuffle."""
        if self.profile is None or self.crowded_prices is not None:
            return lit(True)
        # Rows of a hot product are distributed by user, so they need no salt.
        hot_keys = {
            keys: hashes
            for keys, hashes in self.profile.hot.items()
            if hashes and keys != (PRODUCT,)
        }
        is_hot = [
            key_hash(keys).isin(*hashes)
            for keys, hashes in hot_keys.items()
            if keys != PRICE_KEYS
        ]
        return reduce(lambda a, b: a | b, is_hot, lit(False))

    def add_by_product(self, rows: DataFrame) -> DataFrame:
        """Bit-pack the output of ``add_by_other_keys`` and join the product-keyed tables.

        The many product columns are joined after the few others, with the long tag strings last,
        to keep them out of the shuffles between joins.
        """
        rows = with_words(rows, {"user": _PACKED_FIELDS["user"]})
        if self.placement:
            rows = self.placement.deal(self.placement.route_facts(rows, col(_SALT)))
        for keys in [keys for keys in self._join_order() if PRODUCT in keys]:
            dated_df = rows.withColumn(DAY, to_date(HOUR)) if DAY in keys else rows
            rows = self.add_to(dated_df, *keys)
        return rows.drop(ROUTE)

    def _join_order(self) -> list[Keys]:
        join_keys = sorted({*self.tables, *self.metadata})
        return sorted(join_keys, key=lambda keys: (-len(keys), keys == PRICE_KEYS))

    def add_to(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Left join any lookup tables keyed by ``keys``."""
        tables = [
            source[keys] for source in (self.tables, self.metadata) if keys in source
        ]
        skewed_keys = self.crowded_prices if keys == PRICE_KEYS else None
        if self.placement and PRODUCT not in keys:
            return hybrid_left_join(
                rows, tables, keys, self.profile.hot[keys], col(_SALT)
            )
        for table in tables:
            if self.placement and skewed_keys is None:
                rows = rows.join(self._in_place(table, keys), [*keys, ROUTE], "left")
            else:
                rows = salted_left_join(rows, table, keys, skewed_keys)
        return rows

    def _in_place(self, table: DataFrame, keys: Keys) -> DataFrame:
        if ROUTE not in table.columns:
            table = self.placement.deal(self.placement.route_table(table, keys))
        # Partitions have a bounded row count, and without the tag strings a bounded byte size too.
        return table if "cv_tags" in table.columns else table.hint("shuffle_hash")

    def merged(self) -> dict[Keys, DataFrame]:
        """Merge the tables and metadata into one table per join key, for storage."""
        merged = dict(self.tables)
        for keys, metadata_df in self.metadata.items():
            merged[keys] = (
                metadata_df.join(merged[keys], [*keys], "full")
                if keys in merged
                else metadata_df
            )
        return merged

    def narrowed_to(self, impressions: DataFrame) -> "Lookups":
        """Filter the lookups to the keys present in a small set of ``impressions``.

        A left join cannot broadcast its left side, however small. These semi joins can broadcast
        the impression keys, which avoids shuffling the large tables.
        """
        dated_df = impressions.withColumn(DAY, to_date(HOUR))
        tables = {
            keys: table.join(dated_df.select(*keys).distinct(), [*keys], "left_semi")
            for keys, table in self.merged().items()
        }
        return Lookups(tables, self.crowded_prices)


def raw_features(
    impressions: DataFrame,
    lookups: Lookups,
    wanted: Sequence[str] = presets.FEATURES,
    literal_terms: bool = False,
    for_scoring: bool = False,
) -> DataFrame:
    """Compute features before imputation, with one row per impression and same-day price update.

    The result has the ``wanted`` features whose inputs exist, plus the side, session, product,
    term, the session's ``last_seen`` and any labels. ``impressions`` should be read directly from
    files. If ``for_scoring`` is set, training rows are only used to compute medians, so their ids
    and the features that are not median-imputed are null.
    """
    session_aggs = {LAST_SEEN: F.max(HOUR)} | zscores.moment_aggregates(
        presets.SESSION_ZSCORES.values()
    )
    impressions = pack_ids(impressions) if lookups.placement else impressions
    profile = lookups.profile or profile_inputs(_build_profile_scan(impressions))
    long_session_stats = _aggregate_long_sessions(
        impressions, profile, lookups, session_aggs
    )
    if use_python := profile.has_odd_rows and not literal_terms:
        ship_package(impressions.sparkSession)

    def null_if_unused(name: str, value: Column) -> Column:
        is_test_only = for_scoring and name not in presets.MEDIAN_FILLED
        return when(col(SIDE) == TEST, value) if is_test_only else value

    def prune_train_values(
        df: DataFrame, names: Iterable[str], timestamp: Column
    ) -> DataFrame:
        """When scoring, set ``timestamp`` on training rows and null ``names`` unused by medians."""
        if not for_scoring:
            return df
        test_only_columns = set(df.columns).intersection(names) - _MEDIAN_INPUTS
        values = {name: null_if_unused(name, col(name)) for name in test_only_columns}
        timestamp = null_if_unused(HOUR, col(HOUR)).otherwise(
            timestamp.cast(df.schema[HOUR].dataType)
        )
        return df.withColumns(values | {HOUR: timestamp})

    matches = term_match_features(col(TERM), col("cv_tags"), literal_terms, use_python)
    matches = {
        name: null_if_unused(name, expr)
        for name, expr in matches.items()
        if name in wanted
    }
    df = lookups.add_by_other_keys(impressions)
    df = df.withColumns(features.user_features(df.columns))
    df = lookups.add_by_product(
        prune_train_values(df, _PACKED_FIELDS["user"], to_date(HOUR))
    )
    df = df.withColumns(matches | features.product_features(col(DAY)))
    df = with_words(
        prune_train_values(df, chain(*_PACKED_FIELDS.values()), lit(None)),
        _PACKED_FIELDS,
    )
    df = df.withColumn(PRODUCT, null_if_unused(PRODUCT, col(PRODUCT)))

    salt = xxhash64(_SALT, "update_date", *presets.SESSION_ZSCORES.values())
    df = zscores.with_group_aggregates(
        df,
        _SESSION_KEYS,
        session_aggs,
        long_session_stats,
        salt,
        _estimate_sort_partitions(df, profile),
    )
    added_columns = set(df.columns) - set(impressions.columns)
    df = _unpack_signals(
        df, [s for s in presets.SIGNALS if added_columns.issuperset(s.totals)]
    )
    df = df.withColumns(
        features.time_features(col(HOUR))
        | features.price_features()
        | {
            name: zscores.zscore(column)
            for name, column in presets.SESSION_ZSCORES.items()
        }
    )
    names = [name for name in (*wanted, *LABELS) if name in df.columns]
    output_columns = [null_if_unused(name, col(name)).alias(name) for name in names]
    session = null_if_unused(SESSION, col(SESSION)).alias(SESSION)
    return unpack_ids(
        df.select(SIDE, session, PRODUCT, TERM, LAST_SEEN, *output_columns)
    )


def _unpack_signals(rows: DataFrame, signals: Sequence[Signal]) -> DataFrame:
    """Unpack columns after the final shuffle and derive the rates and flags of ``signals``."""
    derived = {
        name: value for signal in signals for name, value in signal.derived().items()
    }
    return unpack_all_columns(rows, _PACKED_FIELDS).withColumns(derived)


def _estimate_sort_partitions(rows: DataFrame, profile: Profile) -> int | None:
    """Return the partition count to sort sessions in memory, or None if the default is enough."""
    num_partitions = math.ceil(profile.rows / SORTED_ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > get_partition_count(rows.sparkSession)
        else None
    )


def _group_logs_by_key(
    logs: Iterable[tuple[Signal, DataFrame]],
) -> dict[Keys, list[tuple[Signal, DataFrame]]]:
    by_key = defaultdict(list)
    for signal, log in logs:
        by_key[signal.keys].append((signal, log))
    return by_key


def _build_profile_scan(impressions: DataFrame, join_keys: Sequence[Keys] = ()) -> Scan:
    """Build a scan that detects long sessions, hot join keys and terms that need Python."""
    session_keys = [_SESSION_KEYS] if SIDE in impressions.columns else []
    return Scan(impressions, [*session_keys, *join_keys], needs_automaton(col(TERM)))


def _salt(impressions: DataFrame) -> Column:
    """Return a deterministic salt. Exact duplicates need a row id to get different salts."""
    has_row_id = ROW_ID in impressions.columns
    return col(ROW_ID) if has_row_id else xxhash64(SESSION, *PAIR, TERM, HOUR)


def _aggregate_long_sessions(
    impressions: DataFrame,
    profile: Profile,
    lookups: Lookups,
    aggregates: Mapping[str, Column],
) -> DataFrame | None:
    """Pre-aggregate the sessions that have too many rows for one task after the price join."""
    if not profile.hot[_SESSION_KEYS] and lookups.crowded_prices is None:
        return None
    dated_df = impressions.withColumn(DAY, to_date(HOUR))
    long_sessions_df = dated_df.filter(
        key_hash(_SESSION_KEYS).isin(*profile.hot[_SESSION_KEYS])
    )
    if lookups.crowded_prices is not None:
        fanout_df = look_up(dated_df, lookups.crowded_prices, PRICE_KEYS, "left_semi")
        sessions = long_sessions_df.union(fanout_df).select(*_SESSION_KEYS).distinct()
        long_sessions_df = look_up(
            dated_df, materialize(sessions, "long-sessions"), _SESSION_KEYS, "left_semi"
        )
    prices = Lookups({PRICE_KEYS: lookups.tables[PRICE_KEYS]}, lookups.crowded_prices)
    priced_df = prices.narrowed_to(long_sessions_df).add_to(
        long_sessions_df, *PRICE_KEYS
    )
    moments = materialize(
        zscores.group_aggregates(priced_df, _SESSION_KEYS, aggregates), "moments"
    )
    # A profile lists a bounded number of sessions, so they are safe to broadcast. Skewed price
    # keys can fan out any number of sessions.
    return broadcast(moments) if lookups.crowded_prices is None else moments


def build_shop_features(
    shop: Shop,
    sides: Sequence[str] = SIDES,
    wanted: Sequence[str] = presets.FEATURES,
    literal_terms: bool = False,
    for_scoring: bool = False,
) -> DataFrame:
    """Compute ``raw_features`` for the shop's impressions."""
    shop.open([*map(SESSION_TABLES.get, sides), *REQUIRED_LOOKUPS])
    impressions = shop.impressions(sides, with_row_id=True)
    impressions = impressions.drop(*LABELS) if for_scoring else impressions
    is_small = TRAIN not in sides and impressions.count() <= SMALL_IMPRESSIONS_THRESHOLD
    lookups = Lookups.of(shop, wanted, impressions, is_small)
    return raw_features(impressions, lookups, wanted, literal_terms, for_scoring)


class FeatureSet:
    """A shop's features, materialized once, with the views that jobs need.

    Train and test share one plan, so each log is aggregated only once. Nulls are stored as is;
    imputation is a cheap expression applied on read. Search terms, which no model uses, are kept
    only if ``with_terms`` is set, and product ids only if ``with_products`` is set.

    If ``for_scoring`` is set, training rows keep only the values needed to impute the test rows.
    """

    def __init__(
        self,
        shop: Shop,
        sides: Sequence[str] = SIDES,
        wanted: Sequence[str] = presets.FEATURES,
        literal_terms: bool = False,
        with_terms: bool = False,
        for_scoring: bool = False,
        with_products: bool = True,
    ):
        df = build_shop_features(shop, sides, wanted, literal_terms, for_scoring)
        df = df if with_terms else df.drop(TERM)
        df = df if with_products else df.drop(PRODUCT)
        self.names = [name for name in wanted if name in df.columns]
        level = logging.INFO if len(self.names) == len(wanted) else logging.WARNING
        logger.log(level, "Using %d of %d features", len(self.names), len(wanted))
        self.raw = materialize(df, "features", [SIDE], compression="zstd")
        self.literal_terms = literal_terms
        self._for_scoring = for_scoring

    @property
    def recipe(self) -> Recipe:
        """The settings needed to reproduce these features at scoring time."""
        return Recipe(self.imputer, self.literal_terms)

    @cached_property
    def imputer(self) -> Imputer:
        """The imputer for both train and test, fitted on the training rows only."""
        return Imputer.fit(self._side(TRAIN), self.names, presets.MEDIAN_FILLED)

    @cached_property
    def train(self) -> DataFrame:
        """The imputed training rows, with null labels replaced by 0."""
        if self._for_scoring:
            raise ValueError("A feature set for scoring has no whole training rows")
        labels = {name: zeroifnull(name) for name in LABELS}
        return self.imputer.transform(self._side(TRAIN)).withColumns(labels)

    @cached_property
    def test(self) -> DataFrame:
        """The imputed test rows."""
        return self.imputer.transform(self._side(TEST)).drop(*LABELS)

    def _side(self, side: str) -> DataFrame:
        return self.raw.filter(col(SIDE) == side)
