"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only SQL expressions.

A key's shard depends only on the key and the shard count, so there is no hash ring to store. Going
from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    floor,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wagewheel.llm.tables import (
    materialize_with_row_id,
    materialize,
    unnest_columns,
    nest_columns,
)
from wagewheel.llm.words import let
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.ordering import number_rows

# The multiplier of the paper's linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
MAX_JUMPS = 128
LOW_32_BITS_MASK = (1 << 32) - 1


def _next_random(state: Column) -> Column:
    """Compute ``state * LCG_MULTIPLIER + 1`` mod 2 ** 64 in 32-bit halves to avoid ANSI overflow errors."""
    multiplier_high, multiplier_low = divmod(LCG_MULTIPLIER + (1 << 31), 1 << 32)
    multiplier_low -= 1 << 31
    high = shiftright(state, 32)
    low = state.bitwiseAND(LOW_32_BITS_MASK)
    result_low = low * multiplier_low + 1
    result_high = (
        shiftright(result_low, 32) + high * multiplier_low + low * multiplier_high
    )
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(LOW_32_BITS_MASK))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the paper's reference implementation."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError("shards must be a positive 32-bit number")

    def make_state(rng_state: Column, shard: Column, next_shard: Column) -> Column:
        return struct(
            rng_state.alias("random"), shard.alias("shard"), next_shard.alias("ahead")
        )

    def jump(acc: Column, _: Column) -> Column:
        def advance_state(rng_state: Column) -> Column:
            jump_factor = float(1 << 31) / (shiftrightunsigned(rng_state, 33) + 1)
            return make_state(
                rng_state, acc["ahead"], floor((acc["ahead"] + 1) * jump_factor)
            )

        return when(
            acc["ahead"] < num_shards, let(_next_random(acc["random"]), advance_state)
        ).otherwise(acc)

    def extract_shard(acc: Column) -> Column:
        max_jumps_error = raise_error(lit(f"a key needs more than {MAX_JUMPS} jumps"))
        return when(acc["ahead"] < num_shards, max_jumps_error).otherwise(
            acc["shard"].cast("int")
        )

    zero = lit(0).cast("long")
    steps = array_repeat(zero, min(num_shards, MAX_JUMPS))
    return aggregate(
        steps, make_state(key.cast("long"), zero, zero), jump, extract_shard
    )


def shard_for_key(key: Column | str, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is treated as a regular key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based position within the shard.

    Slots are ordered by key hash, so row order is pseudorandom and stable when shards are added.
    Numbering is range-partitioned, so no task has to hold an entire shard or hot key. Rows with
    equal keys, including null, get adjacent slots in one shard. All columns are preserved, except
    that existing ``shard`` and ``slot`` columns are replaced. Empty input returns no rows.
    """
    keyed = materialize_with_row_id(
        nest_columns(df, shard=shard_for_key(key, num_shards), turn=xxhash64(key))
    )
    numbered = number_rows(keyed, ["shard", "turn", "row_id"], "place")
    shard_offsets = materialize(
        summarize(numbered, ["shard"], "min(place) AS first_place")
    )
    with_slots = lookup_join(numbered, shard_offsets, "shard").selectExpr(
        "*", "place - first_place AS slot"
    )
    return unnest_columns(with_slots, "shard", "slot")


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with their ``shard`` and ``new_shard``."""
    shard_columns = {
        "shard": shard_for_key(key, num_shards),
        "new_shard": shard_for_key(key, new_num_shards),
    }
    return df.withColumns(shard_columns).filter("shard != new_shard")


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by shard, splitting large shards into multiple files."""
    sharded = df.withColumn("shard", shard_for_key(key, num_shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
