"""Hash partitioning by card ID, compatible with JVM producers of the staging topic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_remove, lit, shiftright, split, when

_INT32_MODULUS = 1 << 32
_INT32_SIGN_BIT = 1 << 31


def _update_hash(state: Column, character: Column) -> Column:
    code_point = F.ascii(character)
    supplementary_offset = code_point - 0x10000
    high_surrogate = 0xD800 + shiftright(supplementary_offset, 10)
    low_surrogate = 0xDC00 + supplementary_offset % 0x400
    return (
        when(supplementary_offset < 0, state * 31 + code_point).otherwise(
            (state * 31 + high_surrogate) * 31 + low_surrogate
        )
        % _INT32_MODULUS
    )


def jvm_string_hash(text: Column | str) -> Column:
    """Compute Java's `String.hashCode`: 31 * h + unit over the UTF-16 code units, wrapped to 32 bits.

    The accumulator is 64-bit because integer overflow raises an error in ANSI mode.
    """
    characters = array_remove(split(text, ""), "")
    return aggregate(
        characters,
        lit(0).cast("long"),
        _update_hash,
        lambda unsigned: (
            (unsigned + _INT32_SIGN_BIT) % _INT32_MODULUS - _INT32_SIGN_BIT
        ).cast("int"),
    )


def shard_for_hash(card_hash: Column, num_shards: Column | int) -> Column:
    """Map a hash to a shard. The absolute value is taken in 64 bits so that it cannot overflow to a negative."""
    return (F.abs(card_hash.cast("long")) % num_shards).cast("int")


def shard_for_card(card_id: Column | str, num_shards: int) -> Column:
    """Return the shard for all of a card's transactions, from 0 to `num_shards` - 1."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    return shard_for_hash(jvm_string_hash(card_id), num_shards)
