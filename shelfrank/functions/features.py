"""Row-level time, product, price and user features."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    hour,
    lit,
    to_date,
    weekday,
    when,
)

from shelfrank.columns import DAY
from shelfrank.functions.numeric import to_indicator, smoothed_ratio

# Reference year for user ages, and thresholds for the age, tenure, new-product and rating flags.
AGE_YEAR = 2025
ADULT_AGES = (25, 45)
MID_TENURE_DAYS_RANGE = (180, 720)
NEW_PRODUCT_DAYS = 30
HIGH_RATING = 4.0


def time_features(ts: Column) -> dict[str, Column]:
    """Return the hour (0 to 23), day of week (Monday 1 to Sunday 7) and date of a timestamp."""
    return {"hour_of_day": hour(ts), "day_of_week": weekday(ts) + 1, DAY: to_date(ts)}


def product_features(as_of_date: Column) -> dict[str, Column]:
    """Derive the multi-merchant flag and product age on ``as_of_date`` from catalogue columns."""
    age_in_days = datediff(as_of_date, to_date("content_creation_date"))
    return {
        "multi_merchant": to_indicator(col("merchant_count") > 1),
        "content_freshness_days": age_in_days,
        "is_new_product": to_indicator(age_in_days <= NEW_PRODUCT_DAYS),
    }


def price_features() -> dict[str, Column]:
    """Derive price-to-rating, discount and review features from price update columns."""
    original_price = col("original_price")
    selling_price = col("selling_price")
    rating = col("content_rate_avg")
    review_count = col("content_review_count")
    return {
        "price_to_rating": smoothed_ratio(selling_price, rating),
        "discount_pct": smoothed_ratio(original_price - selling_price, original_price),
        "media_review_ratio": smoothed_ratio(
            col("content_review_wth_media_count"), review_count
        ),
        "has_reviews": to_indicator(review_count > 0),
        "high_rating": to_indicator(rating > HIGH_RATING),
    }


def user_age(year: int = AGE_YEAR) -> Column:
    """Return the age a user reaches in ``year``. Implausible values are not filtered out."""
    return lit(year) - col("user_birth_year")


def user_bands(
    columns: Collection[str], year: int = AGE_YEAR
) -> dict[str, dict[str, Column]]:
    """Return predicates for the age bands, plus tenure and gender bands if in ``columns``."""
    age = user_age(year)
    tenure = col("user_tenure_in_days")
    gender = col("user_gender")
    (adult_min, adult_max), (mid_tenure_start, mid_tenure_end) = (
        ADULT_AGES,
        MID_TENURE_DAYS_RANGE,
    )
    age_bands = {
        "young": age < adult_min,
        "adult": age.between(*ADULT_AGES),
        "senior": age > adult_max,
    }
    tenure_bands = {
        "new": tenure < mid_tenure_start,
        "mid": (tenure >= mid_tenure_start) & (tenure < mid_tenure_end),
        "old": tenure >= mid_tenure_end,
    }
    gender_bands = {name: gender == name for name in ("female", "male")}
    return {
        "age_band": age_bands,
        "tenure_band": tenure_bands if "user_tenure_in_days" in columns else {},
        "gender": gender_bands if "user_gender" in columns else {},
    }


def user_features(columns: Collection[str], year: int = AGE_YEAR) -> dict[str, Column]:
    """Return the user's age and an indicator for each band that can be derived from ``columns``."""
    prefixes = {"age_band": "user_is_", "tenure_band": "user_", "gender": "user_is_"}
    return {"user_age": user_age(year)} | {
        prefixes[dimension] + band: to_indicator(condition)
        for dimension, bands in user_bands(columns, year).items()
        for band, condition in bands.items()
    }


def get_band_name(bands: dict[str, Column]) -> Column:
    """Return the first matching band, 'other' if none match, or 'unknown' if all are null."""
    if not bands:
        return lit("unknown")
    band_name = when(coalesce(*bands.values()).isNull(), "unknown")
    for band, condition in bands.items():
        band_name = band_name.when(condition, band)
    return band_name.otherwise("other")
