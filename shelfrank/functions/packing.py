"""Bit packing of small integer columns to reduce shuffle size.

A shuffled row uses eight bytes per column regardless of its value, so several counts and flags are
packed into one 64-bit word. If a value overflows its bit field, that row's word is null and the
original values are stored in a fallback struct column, which keeps the encoding lossless.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 64
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")


class BitField(NamedTuple):
    """A bit field that encodes null or one of ``2**bits - 1`` integers starting at ``lowest``."""

    bits: int
    lowest: int = 0


# Maps each packed word to the columns it contains.
PackedLayout = Mapping[str, Mapping[str, BitField]]


def with_words(rows: DataFrame, words: PackedLayout) -> DataFrame:
    """Add any packed ``words`` not already present, packing only columns of integral type.

    The source columns are kept. Spark prunes them from a shuffle if ``unpack_all_columns``
    replaces them downstream.
    """
    dtypes, new_cols = dict(rows.dtypes), {}
    for word, fields in words.items():
        names, shifts = [
            n for n in fields if dtypes.get(n) in _INTEGRAL_TYPES
        ], _bit_offsets(fields)
        if names and f"_word_{word}" not in dtypes:
            packed_sql = " | ".join(
                f"shiftleft({_encode_field_sql(n, fields[n])}, {shifts[n]})"
                for n in names
            )
            fallback_sql = _force_codegen_split(
                f"struct({', '.join(f'`{name}`' for name in names)})"
            )
            new_cols[f"_word_{word}"] = F.expr(packed_sql)
            new_cols[f"_spare_{word}"] = F.expr(
                f"if(isnull({packed_sql}), {fallback_sql}, NULL)"
            )
    return rows.withColumns({name: new_cols[name] for name in sorted(new_cols)})


def unpack_all_columns(rows: DataFrame, words: PackedLayout) -> DataFrame:
    """Restore all packed columns and drop the word and fallback columns."""
    schema, unpacked_cols = rows.schema, {}
    for word, fields in words.items():
        fallback_col = f"_spare_{word}"
        shifts = _bit_offsets(fields)
        for struct_field in (
            schema[fallback_col].dataType if fallback_col in schema.names else ()
        ):
            name = struct_field.name
            dtype = struct_field.dataType.simpleString()
            code_sql = f"(shiftright(_word_{word}, {shifts[name]}) & {2 ** fields[name].bits - 1}L)"
            value_sql = f"if({code_sql} = 0, NULL, {dtype}({code_sql} + {fields[name].lowest - 1}))"
            unpacked_cols[name] = F.expr(
                f"if(isnull(_word_{word}), {_force_codegen_split(fallback_col)}.`{name}`, {value_sql})"
            )
    helper_cols = [
        f"_{prefix}_{word}" for word in words for prefix in ("word", "spare")
    ]
    return rows.withColumns(unpacked_cols).drop(*helper_cols)


def _bit_offsets(fields: Mapping[str, BitField]) -> dict[str, int]:
    *offsets, total_bits = accumulate(
        (field.bits for field in fields.values()), initial=0
    )
    if total_bits > _WORD_BITS:
        raise ValueError(
            f"{list(fields)} take {total_bits} bits, but a word has {_WORD_BITS}"
        )
    return dict(zip(fields, offsets))


def _encode_field_sql(name: str, field: BitField) -> str:
    """Return SQL that encodes null as 0, in-range values from 1 up, and other values as null."""
    in_range = (
        f"`{name}` >= {field.lowest} AND `{name}` <= {field.lowest + 2**field.bits - 2}"
    )
    return f"if(isnull(`{name}`), 0L, if({in_range}, bigint(`{name}`) + {1 - field.lowest}, NULL))"


def _force_codegen_split(expr: str) -> str:
    """Wrap a rarely evaluated SQL expression in an identity transform.

    The lambda makes Spark split the enclosing projection's generated code into small methods. A
    single method would be too large to JIT-compile, roughly doubling the time for every row.
    """
    return f"transform(array({expr}), same -> same)[0]"
