"""Row hashes and order-independent aggregate digests."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat_ws,
    count,
    lit,
    map_entries,
    md5,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from footfall.functions.columns import column

_NUM_HASHES = 2

# Each hash is summed in three parts of this width, so a 64-bit sum can hold eight trillion
# identical rows without overflow. Decimal sums have more headroom but are several times slower.
_PART_BITS = 21


def row_hash(fields: Iterable[StructField], seed: int = 0) -> Column:
    """Compute a 64-bit hash over fields of any type, ignoring map entry order."""
    inputs = [
        expr
        for field in fields
        for expr in _hash_inputs(column(field.name), field.dataType)
    ]
    return xxhash64(lit(seed), *inputs)


def digest(fields: Iterable[StructField]) -> Column:
    """Aggregate a group into a 32-character hex digest that depends only on its multiset of rows.

    Sums two independent hashes per row, 126 bits in total. Addition is order-independent and,
    unlike XOR, does not let duplicate rows cancel out. The digest detects accidental changes but
    is not cryptographically secure.
    """
    hashes = [row_hash(list(fields), seed) for seed in range(_NUM_HASHES)]
    sums = [
        F.sum(shiftright(shiftleft(hash_col, part * _PART_BITS), 64 - _PART_BITS))
        for hash_col in hashes
        for part in range(64 // _PART_BITS)
    ]
    return md5(concat_ws(":", count("*"), *sums))


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Return the expressions to hash for one value.

    Spark's hash ignores nulls and array boundaries, so both are encoded explicitly.
    """
    if isinstance(data_type, StructType):
        field_inputs = [
            expr
            for field in data_type
            for expr in _hash_inputs(value[field.name], field.dataType)
        ]
        return [value.isNull(), *field_inputs]
    if isinstance(data_type, ArrayType):
        item_hashes = transform(
            value, lambda item: xxhash64(*_hash_inputs(item, data_type.elementType))
        )
        return [value.isNull(), array_size(item_hashes), item_hashes]
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        *null_and_size, entry_hashes = _hash_inputs(
            map_entries(value), ArrayType(entry_type)
        )
        return [*null_and_size, sort_array(entry_hashes)]
    return [value.isNull(), value]
