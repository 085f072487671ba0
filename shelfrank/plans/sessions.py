"""Jobs that summarise the training sessions and select a validation holdout."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from shelfrank import presets
from shelfrank.columns import LAST_SEEN, SESSION
from shelfrank.operators import holdout
from shelfrank.operators.holdout import RANDOM_HOLDOUT_FRACTION, TIME_HOLDOUT_FRACTION
from shelfrank.plans.splits import materialize_session_summary
from shelfrank.sources.schemas import TRAIN_SESSIONS
from shelfrank.sources.shop import Shop


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression count and latest timestamp of each training session."""
    return holdout.summarize_sessions(Shop(spark, data_dir).read(TRAIN_SESSIONS))


def time_holdout(
    spark: SparkSession, data_dir: str, share: float = TIME_HOLDOUT_FRACTION
) -> DataFrame:
    """Select exactly the latest ``share`` of training sessions, breaking ties by descending ID."""
    sessions = materialize_session_summary(Shop(spark, data_dir))
    return sessions.filter(holdout.latest_sessions(sessions, share)).select(
        SESSION, LAST_SEEN
    )


def random_holdout(
    spark: SparkSession,
    data_dir: str,
    share: float = RANDOM_HOLDOUT_FRACTION,
    seed: int = presets.SEED,
) -> DataFrame:
    """Split training sessions by seeded random sampling, for when timestamps are unusable."""
    sessions = materialize_session_summary(Shop(spark, data_dir))
    split_col = holdout.split_label(holdout.random_sessions(sessions, share, seed))
    return sessions.select(SESSION, "impressions", split_col)


def approx_time_holdout(
    spark: SparkSession, data_dir: str, share: float = TIME_HOLDOUT_FRACTION
) -> DataFrame:
    """Split training sessions at a ``cutoff`` timestamp that holds out about ``share`` of them."""
    sessions = materialize_session_summary(Shop(spark, data_dir))
    cutoff = holdout.approximate_time_cutoff(sessions, share)
    split_col = holdout.split_label(col(LAST_SEEN) >= cutoff)
    return sessions.select(SESSION, LAST_SEEN, cutoff.alias("cutoff"), split_col)


def get_earliest_end_date(sessions: DataFrame) -> date:
    """Return the earliest session end date, or ``date.min`` if no session has a timestamp."""
    return sessions.agg(to_date(F.min(LAST_SEEN))).first()[0] or date.min


JOBS = (session_summary, time_holdout, random_holdout, approx_time_holdout)
