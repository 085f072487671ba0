"""Input table schemas and their paths within a data folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfrank.columns import DAY, HOUR, LABELS, PRODUCT, SESSION, TERM, USER

_INTEGRAL_TYPES = {"byte", "short", "integer", "long"}
_FRACTIONAL_TYPES = {"float", "double", "decimal"}
_DATETIME_TYPES = {"date", "timestamp", "timestamp_ntz"}

# The source types accepted for each expected type.
_COMPATIBLE_TYPES = {
    "string": {"string"} | _INTEGRAL_TYPES,
    "int": {"boolean"} | _INTEGRAL_TYPES,
    "bigint": _INTEGRAL_TYPES | _FRACTIONAL_TYPES,
    "double": _INTEGRAL_TYPES | _FRACTIONAL_TYPES,
    "date": _DATETIME_TYPES,
    "timestamp_ntz": _DATETIME_TYPES,
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """An input table definition. Columns listed in ``dispensable`` are optional."""

    name: str
    columns: Mapping[str, str]
    required: bool = False
    dispensable: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The expected schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {expected}" for name, expected in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate, select and cast the expected columns. Fractional counts become doubles."""
        actual_types = {column.name: column.dataType.typeName() for column in df.schema}
        cast_exprs = []
        for name, expected in self.columns.items():
            actual = actual_types.get(name)
            if actual is None:
                if name in self.dispensable:
                    continue
                raise SchemaError(f"Table {self.name} lacks the column {name}")
            if actual != "void" and actual not in _COMPATIBLE_TYPES[expected]:
                raise SchemaError(
                    f"Column {name} of table {self.name} is {actual}, not {expected}"
                )
            is_fractional_count = expected == "bigint" and actual in _FRACTIONAL_TYPES
            cast_exprs.append(
                f"CAST({name} AS {'double' if is_fractional_count else expected})"
            )
        return df.selectExpr(*cast_exprs)


def _strings(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _bigints(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


_HOURLY = {HOUR: "timestamp_ntz"}
_DAILY = {DAY: "date"}
_IMPRESSION = _strings(SESSION, USER, PRODUCT) | _HOURLY | _strings(TERM)
_SEARCH = _bigints("total_search_impression", "total_search_click")
_SITEWIDE = _bigints("total_click", "total_order", "total_cart", "total_fav")

TRAIN_SESSIONS = Table(
    "train_sessions", _IMPRESSION | dict.fromkeys(LABELS, "int"), required=True
)
TEST_SESSIONS = Table("test_sessions", _IMPRESSION, required=True)
CONTENT_METADATA = Table(
    "content_metadata",
    _strings(
        PRODUCT, "level1_category_name", "level2_category_name", "leaf_category_name"
    )
    | _bigints("attribute_type_count", "total_attribute_option_count")
    | _bigints("merchant_count", "filterable_label_count")
    | {"content_creation_date": "timestamp_ntz", "cv_tags": "string"},
    required=True,
)
CONTENT_PRICE_REVIEWS = Table(
    "content_price_reviews",
    {PRODUCT: "string", "update_date": "timestamp_ntz"}
    | {
        "original_price": "double",
        "selling_price": "double",
        "discounted_price": "double",
    }
    | _bigints(
        "content_review_count", "content_review_wth_media_count", "content_rate_count"
    )
    | {"content_rate_avg": "double"},
    required=True,
)
USER_METADATA = Table(
    "user_metadata",
    _strings(USER)
    | _bigints("user_birth_year", "user_tenure_in_days")
    | _strings("user_gender"),
    required=True,
    dispensable=("user_tenure_in_days", "user_gender"),
)

CONTENT_TOP_TERMS_LOG = Table(
    "content_top_terms_log",
    _strings(PRODUCT, TERM) | _DAILY | _SEARCH,
    dispensable=(DAY,),
)
CONTENT_SITEWIDE_LOG = Table(
    "content_sitewide_log",
    _strings(PRODUCT) | _DAILY | _SITEWIDE,
    dispensable=(DAY, "total_cart", "total_fav"),
)
USER_TOP_TERMS_LOG = Table(
    "user_top_terms_log", _strings(USER, TERM) | _HOURLY | _SEARCH, dispensable=(HOUR,)
)
USER_SITEWIDE_LOG = Table(
    "user_sitewide_log",
    _strings(USER) | _HOURLY | _SITEWIDE,
    dispensable=(HOUR, "total_cart", "total_fav"),
)
USER_CONTENT_SEARCH_LOG = Table(
    "user_content_search_log",
    _strings(USER, PRODUCT) | _HOURLY | _SEARCH,
    dispensable=(HOUR,),
)
USER_CONTENT_SITEWIDE_LOG = Table(
    "user_content_sitewide_log",
    _strings(USER, PRODUCT) | _HOURLY | _SITEWIDE,
    dispensable=(HOUR,),
)
CONTENT_SEARCH_LOG = Table("content_search_log", _strings(PRODUCT) | _SEARCH)
USER_SEARCH_LOG = Table("user_search_log", _strings(USER) | _SEARCH)
TERM_SEARCH_LOG = Table("term_search_log", _strings(TERM) | _SEARCH)


@dataclass(frozen=True)
class DatasetLayout:
    """Table paths within a data folder, plus fallbacks for tables the layout does not include."""

    paths: tuple[tuple[Table, str], ...]
    stand_ins: Mapping[str, Table] = field(default_factory=dict)

    @property
    def tables(self) -> list[Table]:
        """The tables in a complete data folder."""
        return [table for table, _ in self.paths]

    def source_of(self, table: Table) -> Table:
        """Return the physical table to read when a job requests ``table``."""
        return self.stand_ins.get(table.name, table)

    def path_of(self, table: Table) -> str:
        """Return the path of ``table`` relative to the data folder."""
        return next(
            path for source, path in self.paths if source == self.source_of(table)
        )


# Eleven tables in one folder. The two per-term logs also provide totals per product, user and term.
FLAT = DatasetLayout(
    paths=tuple(
        (table, f"{table.name}.parquet")
        for table in (
            TRAIN_SESSIONS,
            TEST_SESSIONS,
            CONTENT_METADATA,
            CONTENT_PRICE_REVIEWS,
            USER_METADATA,
            CONTENT_TOP_TERMS_LOG,
            CONTENT_SITEWIDE_LOG,
            USER_TOP_TERMS_LOG,
            USER_SITEWIDE_LOG,
            USER_CONTENT_SEARCH_LOG,
            USER_CONTENT_SITEWIDE_LOG,
        )
    ),
    stand_ins={
        CONTENT_SEARCH_LOG.name: CONTENT_TOP_TERMS_LOG,
        TERM_SEARCH_LOG.name: CONTENT_TOP_TERMS_LOG,
        USER_SEARCH_LOG.name: USER_TOP_TERMS_LOG,
    },
)

# Fourteen tables in subfolders by entity, with a separate log for each signal.
NESTED = DatasetLayout(
    paths=(
        (TRAIN_SESSIONS, "train_sessions.parquet"),
        (TEST_SESSIONS, "test_sessions.parquet"),
        (CONTENT_METADATA, "content/metadata.parquet"),
        (CONTENT_PRICE_REVIEWS, "content/price_rate_review_data.parquet"),
        (CONTENT_SEARCH_LOG, "content/search_log.parquet"),
        (CONTENT_SITEWIDE_LOG, "content/sitewide_log.parquet"),
        (CONTENT_TOP_TERMS_LOG, "content/top_terms_log.parquet"),
        (USER_METADATA, "user/metadata.parquet"),
        (USER_SITEWIDE_LOG, "user/sitewide_log.parquet"),
        (USER_SEARCH_LOG, "user/search_log.parquet"),
        (USER_TOP_TERMS_LOG, "user/top_terms_log.parquet"),
        (USER_CONTENT_SEARCH_LOG, "user/fashion_search_log.parquet"),
        (USER_CONTENT_SITEWIDE_LOG, "user/fashion_sitewide_log.parquet"),
        (TERM_SEARCH_LOG, "term/search_log.parquet"),
    )
)
