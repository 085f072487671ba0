"""Compact binary encoding of id columns to reduce shuffle size.

Hashed ids have high entropy, so shuffle compression does not shrink them. An id of 16 lowercase hex
digits is encoded as 8 bytes instead. Any other string is padded to more than 8 bytes, so the
encoding is lossless and packed ids are equal if and only if the original ids are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from shelfrank.columns import PRODUCT, SESSION, USER

_NO_UPPERCASE_HEX_SQL = " AND ".join(
    f"NOT contains({{0}}, '{digit}')" for digit in "ABCDEF"
)
_PACK_ID_SQL = (
    "coalesce(if(octet_length({0}) = 16 AND "
    + _NO_UPPERCASE_HEX_SQL
    + ", unhex({0}), NULL), "
    "binary(concat(space(9), {0})))"
)
_UNPACK_ID_SQL = "if(length({0}) = 8, lower(hex({0})), string(substring({0}, 10)))"


def pack_ids(rows: DataFrame) -> DataFrame:
    """Encode the session, user and product id columns as binary.

    A generator ensures each id is encoded only once. With a plain projection, Spark would inline
    the expression into every filter that references it and re-evaluate it for each use.
    """
    packed_cols = _convert_id_columns(rows, "string", _PACK_ID_SQL)
    if not packed_cols:
        return rows
    ids = inline(array(struct(*[col.alias(name) for name, col in packed_cols.items()])))
    return rows.select(
        *[name for name in rows.columns if name not in packed_cols], ids
    )[rows.columns]


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Decode packed id columns back to strings."""
    return rows.withColumns(_convert_id_columns(rows, "binary", _UNPACK_ID_SQL))


def _convert_id_columns(
    rows: DataFrame, from_type: str, template: str
) -> dict[str, Column]:
    id_cols = [
        name for name in (SESSION, USER, PRODUCT) if (name, from_type) in rows.dtypes
    ]
    return {name: expr(template.format(name)) for name in id_cols}
