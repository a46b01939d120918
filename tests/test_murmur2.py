"""MurmurHash2 vectors: the producer's rule (seed 123, unsigned) and the client default."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertide.functions.murmur2 import default_client_partition, hash_partition, murmur2

# (key, unsigned hash with seed 123, partition of 10, partition under the client default rule)
VECTORS = [
    ("CUS_50", 3829514317, 7, 2), ("CUS_51", 3220766295, 5, 4), ("CUS_52", 1967773938, 8, 8),
    ("CUS_53", 191841265, 5, 8), ("CUS_54", 965590077, 7, 8), ("CUS_55", 1899331465, 5, 8),
    ("CUS_56", 2514270978, 8, 3), ("CUS_57", 1436176597, 7, 6), ("CUS_58", 2990750824, 4, 6),
    ("CUS_59", 1273112062, 2, 8), ("CUS_JMUUMX57", 2949581520, 0, 2),
    ("CUS_Q6Z8GZNH", 1147144811, 1, 8), ("CUS_FCPCPQOK", 3633513742, 2, 7),
    ("CUS_HB6C22TP", 3948095913, 3, 6), ("CUS_RCTQC56L", 1766472144, 4, 5),
    ("CUS_O2LV2E0Q", 2416111075, 5, 4), ("CUS_98LKLSKX", 1207253426, 6, 3),
    ("CUS_IFNDUZGA", 1556739107, 7, 4), ("CUS_5W0GO8GP", 809320148, 8, 8),
    ("CUS_1XE8U8UW", 3361067609, 9, 2), ("", 500891937, 7, 1), ("a", 324384089, 9, 4),
    ("ab", 4212451457, 7, 4), ("abc", 2807200729, 9, 7), ("abcd", 3689937090, 0, 0),
    ("é€", 3161044780, 0, 9),
]


def plain_murmur2(data: bytes, seed: int) -> int:
    """Plain-Python MurmurHash2, written from the published algorithm."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (seed ^ len(data)) & mask
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    tail = data[4 * n4:]
    if tail:
        h ^= int.from_bytes(tail, "little")
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h


@pytest.fixture(scope="module")
def hashed(spark):
    df = spark.createDataFrame([(k,) for k, *_ in VECTORS] + [(None,)], "k string")
    return {r.k: r for r in df.select(
        "k", murmur2("k").alias("h"), hash_partition("k").alias("p"),
        default_client_partition("k").alias("d")).collect()}


@pytest.mark.parametrize("key,h,p,d", VECTORS)
def test_vectors(hashed, key, h, p, d):
    r = hashed[key]
    assert (r.h, r.p, r.d) == (h, p, d)


def test_null_key_has_no_hash(hashed):
    assert hashed[None].h is None and hashed[None].p is None


def test_plain_python_version_agrees_with_vectors():
    for key, h, *_ in VECTORS:
        assert plain_murmur2(key.encode("utf-8"), 123) == h


def test_long_and_odd_keys_match_python(spark):
    # Made-up keys of many lengths, including multi-byte text and long ids.
    keys = ["x" * n for n in range(0, 40)] + ["CUS_" + "Z9" * 150, "ключ", "キー", " CUS_1 ", "a\tb"]
    got = {r.k: r.h for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select("k", murmur2("k").alias("h")).collect()}
    for k in keys:
        assert got[k] == plain_murmur2(k.encode("utf-8"), 123), k


def test_binary_input_hashes_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"\xff\x00\x80abc"),)], "b binary")
    assert df.select(murmur2(F.col("b")).alias("h")).first().h == plain_murmur2(b"\xff\x00\x80abc", 123)


def test_seed_is_a_parameter(spark):
    df = spark.createDataFrame([("CUS_50",)], "k string")
    got = df.select(murmur2("k", 0x9747B28C).alias("h")).first().h
    assert got == plain_murmur2(b"CUS_50", 0x9747B28C)
