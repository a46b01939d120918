"""MurmurHash2 (32-bit) of binary keys as a native Spark expression.

Spark's built-in ``hash`` is Murmur3, so the producer's partitioning rule
(MurmurHash2 of the key bytes, seed 123, read as unsigned) is composed here
from SQL functions: the key is cut into little-endian 4-byte words with
``hex``/``conv``, folded with ``aggregate``, and finished with shifts and
XORs.  Everything stays in the JVM; no Python runs per row.

All intermediate values are kept in BIGINT as unsigned 32-bit numbers.  The
multiplier is below 2^31, so a 32-bit value times the multiplier stays below
2^63 and never overflows, even in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MurmurHash2 constants: the multiplier m and the shift r = 24 of the word mix.
MURMUR2_M = 0x5BD1E995
MASK32 = 0xFFFFFFFF

# Seed used by the project's producer for its partition rule.
PROJECT_SEED = 123
# Seed and sign mask of the broker client's default partitioner.
DEFAULT_CLIENT_SEED = 0x9747B28C
SIGN_MASK = 0x7FFFFFFF


def _mul(a: Column) -> Column:
    """a * m modulo 2^32, for an unsigned 32-bit a."""
    return (a * F.lit(MURMUR2_M)).bitwiseAND(F.lit(MASK32))


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _swap4(be: Column) -> Column:
    """Reverse the byte order of a 4-byte big-endian value."""
    return (
        F.shiftleft(be.bitwiseAND(F.lit(0xFF)), 24)
        .bitwiseOR(F.shiftleft(F.shiftright(be, 8).bitwiseAND(F.lit(0xFF)), 16))
        .bitwiseOR(F.shiftleft(F.shiftright(be, 16).bitwiseAND(F.lit(0xFF)), 8))
        .bitwiseOR(F.shiftright(be, 24).bitwiseAND(F.lit(0xFF)))
    )


def _hex_to_long(h: Column) -> Column:
    return F.conv(h, 16, 10).cast("bigint")


def murmur2(key: Column | str, seed: int = PROJECT_SEED) -> Column:
    """Unsigned 32-bit MurmurHash2 of a BINARY column (null stays null).

    ``seed`` is taken as an unsigned 32-bit value, so both 123 and
    0x9747b28c work.  A STRING column is hashed as its UTF-8 bytes.

    Intermediate values are bound as lambda variables of ``transform`` and
    ``aggregate``, so each heavy step (``hex``, ``conv``, the fold) runs
    once per row although the mixing formulas use their inputs twice.
    """
    k = F.col(key) if isinstance(key, str) else key
    b = k.cast("binary")
    hx = F.hex(b)
    n_bytes = F.octet_length(b).cast("bigint")
    n_words = F.floor(n_bytes / 4).cast("int")
    tail_len = (n_bytes % 4).cast("int")

    # Word indexes 0..n_words-1; array_repeat gives an empty array for 0 words.
    idx = F.transform(F.array_repeat(F.lit(0), n_words), lambda _x, i: i)
    big_endian = F.transform(idx, lambda i: _hex_to_long(F.substring(hx, i * 8 + 1, 8)))
    words = F.transform(big_endian, _swap4)

    def mix_word(h: Column, w: Column) -> Column:
        w1 = _mul(w)
        w2 = _xor(w1, F.shiftright(w1, 24))
        return _xor(_mul(h), _mul(w2))

    h0 = _xor(F.lit(seed & MASK32).cast("bigint"), n_bytes)
    h_body = F.aggregate(words, h0, mix_word)

    # The remaining 1-3 bytes, read as a little-endian word.
    tail_be = _hex_to_long(F.substring(hx, n_words * 8 + 1, tail_len * 2))

    def mix_tail(h: Column, t: Column) -> Column:
        le = (
            F.when(tail_len == 1, t)
            .when(tail_len == 2,
                  F.shiftleft(t.bitwiseAND(F.lit(0xFF)), 8).bitwiseOR(F.shiftright(t, 8)))
            .otherwise(
                F.shiftleft(t.bitwiseAND(F.lit(0xFF)), 16)
                .bitwiseOR(t.bitwiseAND(F.lit(0xFF00)))
                .bitwiseOR(F.shiftright(t, 16)))
        )
        return F.when(tail_len > 0, _mul(_xor(h, le))).otherwise(h)

    def finish(h: Column) -> Column:
        return F.aggregate(
            F.array(_mul(_xor(h, F.shiftright(h, 13)))), F.lit(0).cast("bigint"),
            lambda _acc, g: _xor(g, F.shiftright(g, 15)))

    return F.aggregate(F.array(tail_be), h_body, mix_tail, finish)


def hash_partition(key: Column | str, n: int = 10, seed: int = PROJECT_SEED) -> Column:
    """Partition under the project's rule: unsigned MurmurHash2 modulo n."""
    if n <= 0:
        raise ValueError(f"partition count must be positive, got {n}")
    return (murmur2(key, seed) % F.lit(n)).cast("int")


def default_client_partition(key: Column | str, n: int = 10) -> Column:
    """Partition under the broker client's default rule.

    MurmurHash2 with seed 0x9747b28c, sign bit cleared, modulo n.
    """
    if n <= 0:
        raise ValueError(f"partition count must be positive, got {n}")
    h = murmur2(key, DEFAULT_CLIENT_SEED)
    return (h.bitwiseAND(F.lit(SIGN_MASK)) % F.lit(n)).cast("int")
