"""Many-to-one joins that tolerate skewed keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wagewheel.operators.grouping import summarize
from wagewheel.session import checkpoint, checkpoint_with_metrics, save
from wagewheel.sources.files import estimate_size_bytes

BROADCAST_BYTES = 64 << 20
BYTES_PER_ENTRY = 48


def lookup_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per join key.

    Spark broadcasts a small table, and otherwise splits skewed partitions of ``rows`` across
    tasks. However, AQE skew join optimization doesn't apply when the join shares its partitioning
    with an upstream or downstream aggregation. Adding the key hash to the condition gives the
    join its own shuffles, so skewed partitions can always be split.
    """
    _require_same_types(rows, table, keys)
    aliases = {key: f"_found_{key}" for key in keys}
    same_hash = (
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    )
    condition = " AND ".join(
        [same_hash, *(f"{key} = {alias}" for key, alias in aliases.items())]
    )
    joined = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def anti_join(
    unique_rows: DataFrame, existing: DataFrame, key: str, few: bool = False
) -> DataFrame:
    """Return the ``unique_rows`` whose key is not in ``existing``, which may have duplicate keys.

    Set ``few`` when ``unique_rows`` is relatively small, to prefilter ``existing`` with a scan
    instead of shuffling all of it.
    """
    existing = prefilter_by_keys(existing, unique_rows, key) if few else existing
    return unique_rows.join(existing.select(key).distinct(), key, "left_anti")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter on the join keys of a small set of ``rows``.

    The table is never shuffled, regardless of key count, and false positives may remain. A
    broadcastable table isn't worth the extra job and is returned unchanged.
    """
    return table if is_broadcastable(table) else KeyBloomFilter(rows, *keys).sift(table)


def semi_join(table: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Return exactly the rows of ``table`` whose keys appear in a small set of ``rows``."""
    if is_broadcastable(table):
        return lookup_join(table, rows.select(*keys), *keys, how="left_semi")
    return KeySet(rows, *keys).pick(table)


def flag_existing_ids(
    rows: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the row's surrogate ``key`` exists in ``table``, otherwise null.

    Ids are packed into a bitmap of 64-bit words so they can be broadcast even for a large table.
    """
    word = f"shiftright({key}, 6) AS _word"
    bit = f"shiftleft(1L, int({key} & 63))"
    bitmap = summarize(table, [word], f"bit_or({bit}) AS _bits")
    joined = lookup_join(
        rows.selectExpr("*", word),
        bitmap if is_broadcastable(bitmap) else save(bitmap),
        "_word",
    )
    return joined.selectExpr(
        *rows.columns, f"IF((_bits & {bit}) != 0, true, NULL) AS {flag_col}"
    )


def split_possible_duplicates(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a guaranteed unique key and possible duplicates.

    Only the key hashes are shuffled, but ``rows`` is scanned three times.
    """
    hashed = rows.selectExpr("*", f"xxhash64({key}) AS _hash")
    duplicate_hashes = summarize(hashed, ["_hash"], "count(*) AS copies").filter(
        "copies > 1"
    )
    unique, candidates = KeyBloomFilter(duplicate_hashes, "_hash").split(hashed)
    return unique.drop("_hash"), candidates.drop("_hash")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the auto-broadcast threshold."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on one side, {right_types[key]} opposite"
            )


class KeyBloomFilter:
    """A Bloom filter on join keys, used to prefilter large tables without shuffling them.

    Each key sets four bits in one word of a bitmap capped at the broadcast size. There are no
    false negatives, but false positives increase as the filter fills, so an exact match must
    follow. Rows with equal keys always get the same result.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        key_hash = f"xxhash64({', '.join(keys)})"
        bits = (
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52, 58)
        )
        self._rows, self._keys = rows, keys
        self._word = f"pmod({key_hash}, {BROADCAST_BYTES // BYTES_PER_ENTRY})"
        self._mask = f"({' | '.join(f'shiftleft(1L, {bit})' for bit in bits)})"
        bitmap = summarize(
            rows, [f"{self._word} AS _word"], f"bit_or({self._mask}) AS _bits"
        )
        self._words = broadcast(checkpoint(bitmap))

    def sift(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(rows, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into definite non-matches and possible matches."""
        return self._join(rows, "left_anti"), self.sift(rows)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        _require_same_types(rows, self._rows, self._keys)
        might_contain = f"{self._word} = _word AND ({self._mask} & ~_bits) = 0"
        return rows.join(self._words, expr(might_contain), how)


class KeySet:
    """A checkpointed set of distinct keys, used for exact lookups in large tables.

    A set with an estimated size of at most ``broadcast_bytes`` is broadcast, so the large table is
    only scanned. A larger set uses a shuffle join on the rows that pass its Bloom filter.
    """

    def __init__(
        self, rows: DataFrame, *keys: str, broadcast_bytes: int = BROADCAST_BYTES
    ):
        entry_bytes = (
            f"octet_length(concat_ws('', {', '.join(keys)})) + {BYTES_PER_ENTRY}"
        )
        self._keys = keys
        self._values, metrics = checkpoint_with_metrics(
            rows.select(*keys).distinct(), f"coalesce(sum({entry_bytes}), 0) AS bytes"
        )
        self._is_small = metrics["bytes"] <= broadcast_bytes

    def pick(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        if self._is_small:
            return lookup_join(
                rows, broadcast(self._values), *self._keys, how="left_semi"
            )
        return lookup_join(
            self._filter.sift(rows), self._values, *self._keys, how="left_semi"
        )

    def missing_from(self, unique_rows: DataFrame) -> DataFrame:
        """Return the keys in the set that do not appear in ``unique_rows``."""
        return lookup_join(
            self._values, self.pick(unique_rows), *self._keys, how="left_anti"
        )

    @cached_property
    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self._values, *self._keys)
