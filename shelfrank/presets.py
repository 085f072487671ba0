"""Default pipeline configuration: signals, features, rankers and blend weights."""

from dataclasses import replace

from shelfrank.columns import OBJECTIVE_LABELS, OBJECTIVES, PAIR, PRODUCT, TERM, USER
from shelfrank.operators.signals import Signal
from shelfrank.ranking.spec import RankerSpec
from shelfrank.sources import schemas

SEED = 42


def _search_signal(
    name: str, log: schemas.Table, keys: tuple[str, ...], prefix: str
) -> Signal:
    impressions = f"{prefix}_impr"
    clicks = f"{prefix}_click"
    totals = {impressions: "total_search_impression", clicks: "total_search_click"}
    return Signal(
        name, log, keys, totals, rates={f"{prefix}_ctr": (clicks, impressions)}
    )


def _sitewide_signal(
    name: str, log: schemas.Table, keys: tuple[str, ...], prefix: str
) -> Signal:
    clicks = f"{prefix}_total_click"
    orders = f"{prefix}_total_order"
    totals = {clicks: "total_click", orders: "total_order"}
    return Signal(name, log, keys, totals, rates={f"{prefix}_cvr": (orders, clicks)})


CONTENT_SEARCH = _search_signal(
    "content_search_signals", schemas.CONTENT_SEARCH_LOG, (PRODUCT,), "content"
)
CONTENT_SITEWIDE = _sitewide_signal(
    "content_sitewide_signals", schemas.CONTENT_SITEWIDE_LOG, (PRODUCT,), "content"
)
TERM_CONTENT = _search_signal(
    "term_content_signals",
    schemas.CONTENT_TOP_TERMS_LOG,
    (PRODUCT, TERM),
    "term_content",
)
USER_SITEWIDE = _sitewide_signal(
    "user_sitewide_signals", schemas.USER_SITEWIDE_LOG, (USER,), "user"
)
USER_SEARCH = replace(
    _search_signal(
        "user_search_signals", schemas.USER_SEARCH_LOG, (USER,), "user_search"
    ),
    flags={"has_user_search_history": "user_search_impr"},
)
USER_TERM = _search_signal(
    "user_term_signals", schemas.USER_TOP_TERMS_LOG, (USER, TERM), "user_term"
)
TERM_SEARCH = _search_signal(
    "term_search_signals", schemas.TERM_SEARCH_LOG, (TERM,), "term"
)
USER_CONTENT_SEARCH = replace(
    _search_signal(
        "user_content_search_signals",
        schemas.USER_CONTENT_SEARCH_LOG,
        PAIR,
        "user_content",
    ),
    flags={"has_user_content_history": "user_content_impr"},
    session_pairs_only=True,
)
USER_CONTENT_SITEWIDE = Signal(
    "user_content_sitewide_signals",
    schemas.USER_CONTENT_SITEWIDE_LOG,
    PAIR,
    totals={f"user_content_total_{action}": f"total_{action}" for action in OBJECTIVES},
    rates={
        "user_content_cvr": ("user_content_total_order", "user_content_total_click"),
        "user_content_cart_ratio": (
            "user_content_total_cart",
            "user_content_total_click",
        ),
        "user_content_fav_ratio": (
            "user_content_total_fav",
            "user_content_total_click",
        ),
    },
    flags={"has_user_content_interaction": "user_content_total_click"},
)
SIGNALS = (
    CONTENT_SEARCH,
    CONTENT_SITEWIDE,
    TERM_CONTENT,
    USER_SITEWIDE,
    USER_SEARCH,
    USER_TERM,
    TERM_SEARCH,
    USER_CONTENT_SEARCH,
    USER_CONTENT_SITEWIDE,
)

# Model features that do not depend on a behaviour log, in feature table column order.
BASE_FEATURES = (
    "selling_price",
    "original_price",
    "content_review_count",
    "content_rate_avg",
    "attribute_type_count",
    "merchant_count",
    "price_to_rating",
    "has_reviews",
    "high_rating",
    "multi_merchant",
    "user_age",
    "hour_of_day",
    "day_of_week",
    "price_zscore",
    "rating_zscore",
    "content_freshness_days",
    "is_new_product",
    "term_exact_word_match",
    "term_in_cv_tags",
    "discount_pct",
    "media_review_ratio",
    "user_is_young",
    "user_new",
    "user_old",
    "user_is_female",
    "user_is_male",
)

# Model features available only when their source log exists, in column order after BASE_FEATURES.
LOG_FEATURES = (
    "content_ctr",
    "content_cvr",
    "user_cvr",
    "user_content_ctr",
    "user_content_cvr",
    "has_user_content_history",
    "has_user_content_interaction",
    "user_content_total_click",
    "user_content_cart_ratio",
    "user_content_fav_ratio",
    "term_content_ctr",
    "user_search_ctr",
)
FEATURES = BASE_FEATURES + LOG_FEATURES

_PAIR_LOG_COLUMNS = (
    USER_CONTENT_SEARCH.value_columns + USER_CONTENT_SITEWIDE.value_columns
)
FEATURES_BY_LOG_USE = {
    "no_logs": BASE_FEATURES,
    "no_pair_logs": tuple(name for name in FEATURES if name not in _PAIR_LOG_COLUMNS),
    "all_logs": FEATURES,
}

# Features whose nulls are imputed with the training median. All others are filled with 0.
MEDIAN_FILLED = (
    "selling_price",
    "original_price",
    "content_review_count",
    "content_rate_avg",
    "attribute_type_count",
    "merchant_count",
    "price_to_rating",
    "user_age",
    "content_freshness_days",
    "price_zscore",
    "rating_zscore",
    "discount_pct",
    "content_ctr",
    "content_cvr",
    "user_cvr",
    "user_content_ctr",
    "user_content_cvr",
    "term_content_ctr",
)

# Maps each per-session z-score feature to its source column.
SESSION_ZSCORES = {"price_zscore": "selling_price", "rating_zscore": "content_rate_avg"}


def _ranker_spec(
    objective: str, leaves: int, rate: float, rounds: int, fraction: float
) -> RankerSpec:
    return RankerSpec(
        objective,
        OBJECTIVE_LABELS[objective],
        leaves=leaves,
        learning_rate=rate,
        max_rounds=rounds,
        feature_fraction=fraction,
        row_fraction=fraction,
        seed=SEED,
    )


# Default ranker for each objective, used unless hyperparameter tuning finds a better one.
RANKERS = {
    "click": _ranker_spec("click", leaves=31, rate=0.05, rounds=100, fraction=0.8),
    "order": _ranker_spec("order", leaves=63, rate=0.03, rounds=150, fraction=0.7),
    "cart": _ranker_spec("cart", leaves=47, rate=0.04, rounds=125, fraction=0.75),
    "fav": _ranker_spec("fav", leaves=47, rate=0.04, rounds=125, fraction=0.75),
}
EARLY_STOPPED_ORDER_RANKER = replace(
    _ranker_spec("order", leaves=31, rate=0.03, rounds=300, fraction=0.8), l2=1.0
)

# Five members per objective, which differ only in their seed.
ENSEMBLE = tuple(
    replace(ranker, member_no=member_no, seed=seed)
    for ranker in RANKERS.values()
    for member_no, seed in enumerate(range(SEED, SEED + 5), 1)
)

# Weight of each objective's score in the final blended score.
BLEND_WEIGHTS = {"click": 0.25, "order": 0.45, "cart": 0.20, "fav": 0.10}

# Objectives included in tuning and reporting.
MAIN_OBJECTIVES = ("click", "order")
MAIN_LABELS = tuple(OBJECTIVE_LABELS[objective] for objective in MAIN_OBJECTIVES)
TUNED_RANKERS = tuple(RANKERS[objective] for objective in MAIN_OBJECTIVES)

# Hyperparameter search grid (64 combinations).
TUNING_GRID = {
    "leaves": (31, 63),
    "learning_rate": (0.01, 0.03),
    "max_rounds": (200, 300),
    "feature_fraction": (0.8, 0.9),
    "row_fraction": (0.7, 0.8),
    "min_leaf_rows": (20, 40),
    "l2": (1.0,),
}

# Hyperparameters the final rankers copy from the best trial. Leaf size and L2 keep their defaults.
ADOPTED_PARAMETERS = (
    "leaves",
    "learning_rate",
    "max_rounds",
    "feature_fraction",
    "row_fraction",
)
