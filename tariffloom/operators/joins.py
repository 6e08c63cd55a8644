"""Salted joins for skewed keys, and Bloom filter lookups that avoid shuffling a large table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hot key gets one salt bucket per this many rows. The cap exceeds the shuffle partition count.
ROWS_PER_SALT_BUCKET = 5_000
MAX_SALT_BUCKETS = 250_000

# Row limits for the two broadcast tables. Each row holds two 64-bit integers, never a raw key.
MAX_SALTED_KEYS = 100_000
BLOOM_FILTER_WORDS = 2**21

# Offsets in a key's hash of its four Bloom filter bit positions. The low bits select the word.
_BLOOM_FILTER_BIT_OFFSETS = (32, 40, 48, 56)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "left",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Run a many-to-one left or inner join of ``facts`` to ``dimension``, salting hot keys.

    A key with more than ``rows_per_lane`` fact rows is split into salt buckets by the hash of
    ``spread_by``, and only its dimension row is replicated. Adaptive query execution cannot handle
    this skew, because it does not split a join whose other side is an aggregate. Keys beyond the
    ``MAX_SALTED_KEYS`` largest keep a single bucket; the result is always exact.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A salted join is 'left' or 'inner', not {how!r}.")
    required_buckets = F.least(
        F.ceil(F.count("*") / rows_per_lane), F.lit(MAX_SALT_BUCKETS)
    )
    hot_keys = F.broadcast(
        facts.groupBy(F.xxhash64(join_key).alias("_hash"))
        .agg(required_buckets.alias("_lanes"))
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"), "_hash")
        .limit(MAX_SALTED_KEYS)
    )
    num_buckets = F.coalesce("_lanes", F.lit(1))

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined = df.withColumn("_hash", F.xxhash64(join_key)).join(
            hot_keys, "_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_lane"))

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_facts.join(replicated_dimension, [join_key, "_lane"], how).drop(
        "_lane"
    )


def prefilter_by_keys(
    table: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Pre-filter ``table`` to rows whose keys may be in ``lookup``, without shuffling ``table``.

    Follow this with an exact join: it keeps every match but may also keep false positives. The
    broadcast Bloom filter has at most ``num_words`` rows regardless of the key count. More keys
    only raise the false positive rate: about 1% at ten million keys and a third at fifty million.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(num_words))
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63)
        for offset in _BLOOM_FILTER_BIT_OFFSETS
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return table.join(F.broadcast(bloom_filter), may_match, "left_semi")
