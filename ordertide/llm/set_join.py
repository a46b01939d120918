"""Near-duplicate documents by an exact set-similarity join with partition signatures.

A document is the set of its word shingles.  Two sets of similar size that are similar enough
differ in at most d shingles.  Shingles are dealt by hash to more than d parts; then at least
one part is the same in both sets, and its hash is a signature that they share.  Sets are
compared only if they share a signature.

Most sets fill more parts than that takes, so similar ones share several signatures.  Each set
then does without its most common ones, as far as one that similar sets share is sure to be left.
Otherwise all texts that hold some common phrase would be compared with each other.

Groups of near copies are joined through their best connected member, not in all pairs.  Only
sets that stay apart although they share a signature are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import (
    LOWER_WORDS,
    PACKED,
    PrefixHash,
    Words,
    bucket_count,
    by_bucket,
    deal,
    documents,
    expand,
    mix,
    packed_batches,
    payloads_of,
    starts_of,
    stored,
    text_pieces,
    tidy,
    unpack,
)
from ordertide.llm.components import components
from ordertide.operators.joins import size_in_bytes
from ordertide.session import run_folder

SHINGLE_WORDS = 5
PERCENT = 80
_SPARE = 4
_PARITIES = 2048
_FIRST_WORDS = 8
_CHUNK = 500
_LIST_BYTES = 16 << 20
_SIGNATURE = ["<u4", "<i8", "u1"]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, sorted, and their bounds.

    A document of fewer than ``width`` words has one shingle, its whole sequence.
    """
    words = Words(data, bounds, LOWER_WORDS)
    size = np.diff(words.bounds)
    count = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
    doc = np.repeat(np.arange(len(size)), count)
    start = expand(words.bounds[:-1], count)
    hashed = PrefixHash(words.hash).stretch(start, start + np.minimum(size, width)[doc])
    order = np.lexsort((hashed, doc))
    doc, hashed = doc[order], hashed[order]
    first = starts_of(doc, hashed)
    return hashed[first], np.searchsorted(doc[first], np.arange(len(size) + 1))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set's content."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def size_bands(most: int, percent: int) -> np.ndarray:
    """Lower limits of size bands: sets that are similar enough lie in one band or in neighbours."""
    limits = [1]
    while limits[-1] <= most:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def part_count(low: np.ndarray, differ: np.ndarray) -> np.ndarray:
    """How many parts sets of at least ``low`` shingles need, so that few of them fill only ``differ`` parts or less.

    The share of empty parts is bounded by basic arithmetic, which gives the same count on every machine.
    """
    parts = differ + 1 + _SPARE + differ // 32
    for _ in range(24):
        filled = 1 + low / parts / 16
        for _ in range(4):
            filled = filled * filled
        empty = parts / filled
        parts = np.where((low > differ) & (parts - empty - 3 * np.sqrt(empty) <= differ), parts + parts // 16 + 1, parts)
    return parts


def signatures(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) for the sets of a piece."""
    return signatures_to_spare(shingles, bounds, percent)[:2]


def signatures_to_spare(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(set, signature) for the sets of a piece, and how many signatures each set can spare.

    A set takes part in its own band and the next, so it meets the sets of both neighbours.  A
    part that is empty in both sets says nothing, hence more parts than the number of
    differences.  Sets with too many empty parts for that share one further signature.  A set that
    fills more parts than there are differences has the surplus in common with every similar set,
    so it can spare all but one of these.
    """
    size = np.diff(bounds)
    limits = size_bands(int(size.max(initial=0)), percent)
    own = np.searchsorted(limits, size, "right") - 1
    mixed = mix(shingles)
    sets, found = [], []
    spare = np.full(len(size), 255)
    for band in (own, own + 1):
        top = np.append(limits, limits[-1] * 100 // percent + 1)[np.minimum(band + 1, len(limits))] - 1
        differ = 2 * top * (100 - percent) // (100 + percent)
        parts = np.where((size > 0) & (differ > 0), part_count(limits[np.maximum(band - 1, 0)], differ), 0)
        base = np.cumsum(parts) - parts
        of = np.repeat(np.arange(len(size)), size)
        live = parts[of] > 0
        place = (mixed[live] >> np.uint64(20)) % np.maximum(parts, 1)[of[live]].astype(np.uint64)
        total = np.zeros(int(parts.sum()), np.uint64)
        np.add.at(total, base[of[live]] + place.astype(np.int64), mixed[live])
        owner = np.repeat(np.arange(len(size)), parts)
        number = np.arange(len(total)) - base[owner]
        full = total != 0
        surplus = np.bincount(owner[full], minlength=len(size)) - differ
        spare = np.where(parts > 0, np.minimum(spare, np.maximum(surplus - 1, 0)), spare)
        sparse = np.flatnonzero((parts > 0) & (surplus <= 0))
        salt = mix((band[owner] * (1 << 40) + number + 1).astype(np.uint64))
        sets += [owner[full], sparse]
        found += [mix(total[full] ^ salt[full]), mix((band[sparse] + 1).astype(np.uint64))]
    return np.concatenate(sets), np.concatenate(found), spare.astype(np.uint8)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set, odd): the key of each document's set, and bits that tell whether an odd number of its shingles fall on each.

    ``text_key`` stands for a missing id.
    """

    @tidy
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, data in text_pieces(batches):
            shingles, edges = shingle_sets(data, bounds, width)
            size = np.diff(edges)
            bit = np.repeat(np.arange(len(size)), size) * _PARITIES + (shingles % np.uint64(_PARITIES)).astype(np.int64)
            odd = np.packbits((np.bincount(bit, minlength=len(size) * _PARITIES) & 1).astype(bool)).view(np.int64)
            yield pa.record_batch({"doc_id": rows.column("doc_id").cast(pa.int64()), "text_key": rows.column("text_key"), "n_shingles": pa.array(size.astype(np.int64)),
                                   "set": pa.array(set_keys(shingles, edges)),
                                   "odd": pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1, dtype=np.int32) * (_PARITIES // 64)), pa.array(odd))})

    return docs.select("doc_id", _text_key(), "text").mapInArrow(describe, "doc_id long, text_key long, n_shingles long, set long, odd array<long>")


def _text_key() -> Column:
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text_key")


def sharing_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(group, set): sets that share a signature.  Signatures with the same sets make one group.

    A set leaves its largest groups, as far as it can spare their signatures.  All sets rank groups
    alike, so two similar sets both stay in the last one that they share.
    """
    n = bucket_count(docs.sparkSession)

    @tidy
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for _, bounds, data in text_pieces(batches, 1 << 19):
            shingles, edges = shingle_sets(data, bounds, width)
            key = set_keys(shingles, edges)
            new = np.zeros(len(key), bool)  # copies within a task send their set once
            new[np.unique(key, return_index=True)[1]] = True
            new &= ~np.isin(key, seen)
            seen = np.concatenate([seen, key[new]])
            size = np.diff(edges) * new
            shingles = shingles[np.repeat(new, np.diff(edges))]
            owner, found, spare = signatures_to_spare(shingles, np.concatenate([[0], np.cumsum(size)]), percent)
            order = np.argsort(owner, kind="stable")
            owner, found = owner[order], found[order]
            yield from packed_batches(by_bucket((found >> np.uint64(32)).astype(np.int64) % n, [found.astype("<u4"), key[owner], spare[owner]], n))

    @tidy
    def group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, key, spare = unpack(payloads_of(batches), _SIGNATURE)
        order = np.lexsort((key, found))
        found, key, spare = found[order], key[order], spare[order]
        one = starts_of(found, key)
        found, key, spare = found[one], key[one], spare[one]
        first = starts_of(found)
        size = np.diff(np.append(first, len(found)))
        first, size = first[size > 1], size[size > 1]
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(key.view(np.uint64)))])
        name, one, times = np.unique(mix(total[first + size] - total[first] + size.astype(np.uint64)), return_index=True, return_counts=True)
        first, size = first[one], size[one]
        for i in range(0, len(first), 100_000):
            part = slice(i, i + 100_000)
            rows = expand(first[part], size[part])
            yield pa.record_batch({"group": pa.array(np.repeat(name[part].view(np.int64), size[part])), "set": pa.array(key[rows]),
                                   "members": pa.array(np.repeat(size[part], size[part])), "signatures": pa.array(np.repeat(times[part], size[part])),
                                   "spare": pa.array(spare[rows].astype(np.int64))})

    sent = docs.select("text").mapInArrow(send, PACKED)
    groups = (deal(sent, n).mapInArrow(group, "group long, set long, members long, signatures long, spare long")
              .groupBy("group", "set").agg(F.max("members").alias("members"), F.sum("signatures").alias("signatures"), F.max("spare").alias("spare")))
    largest_first = Window.partitionBy("set").orderBy(F.desc("members"), "group").rowsBetween(Window.unboundedPreceding, 0)
    return groups.withColumn("left_out", F.sum("signatures").over(largest_first)).where("left_out > spare").select("group", "set")


def compared(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """(a, b, both, either): ``pairs`` (hub, set) of set keys, the lesser first, with the sizes of their intersection and union.

    A hub's sets are sent to it, in chunks of about ``_CHUNK`` so that no task gets all of a large
    group; the hub's own shingles lead each chunk.  If the list of needed sets is short enough to
    broadcast, the texts stay where they are; otherwise they are joined by shuffle.
    """
    sizes = pairs.groupBy("hub").agg(F.ceil(F.count("*") / _CHUNK).alias("chunks"))
    dealt = pairs.join(sizes, "hub").select("hub", "set", F.expr("pmod(xxhash64(set), chunks)").alias("chunk"))
    hubs = sizes.select("hub", F.col("hub").alias("set"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"))
    holders = sets.groupBy("set").agg(F.max(F.struct("doc_id", "text_key")).alias("_doc"))
    uses = dealt.select("hub", "set", "chunk").union(hubs)
    needed = uses.groupBy("set").agg(F.collect_list(F.struct("hub", "chunk")).alias("uses")).join(holders, "set")
    if size_in_bytes(uses) <= _LIST_BYTES:
        needed = F.broadcast(needed)

    @tidy
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds, data in text_pieces(batches):
            shingles, edges = shingle_sets(data, bounds, width)
            yield pa.record_batch({"set": pa.array(set_keys(shingles, edges)), "wanted": rows.column("set"), "uses": rows.column("uses"),
                                   "shingles": pa.array([shingles[i:j].tobytes() for i, j in zip(edges[:-1], edges[1:])], pa.binary())})

    @tidy
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for of, key, payload in zip(batch.column("hub").to_pylist(), batch.column("set").to_pylist(), payloads_of([batch], "shingles")):
                shingles = np.frombuffer(payload, np.uint64)
                if of == key:
                    hub, own = of, shingles
                elif of == hub:
                    both = len(np.intersect1d(own, shingles, assume_unique=True))
                    found.append((min(of, key), max(of, key), both, len(own) + len(shingles) - both))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.record_batch(dict(zip(("a", "b", "both", "either"), map(pa.array, columns))))

    texts = docs.select("doc_id", _text_key(), "text")
    held = texts["doc_id"].eqNullSafe(needed["_doc.doc_id"]) & texts["text_key"].eqNullSafe(needed["_doc.text_key"])
    contents = (texts.join(needed, held).select("set", "uses", "text")
                .mapInArrow(read, "set long, wanted long, uses array<struct<hub: long, chunk: long>>, shingles binary").where("set = wanted")
                .select("set", F.explode("uses").alias("use"), "shingles").select("use.*", "set", "shingles"))
    return (contents.repartition(bucket_count(docs.sparkSession), "hub", "chunk").sortWithinPartitions("hub", "chunk", F.col("set") != F.col("hub"))
            .mapInArrow(match, "a long, b long, both long, either long").distinct())


def may_link(n: tuple[str, str], odd: tuple[str, str], percent: int) -> Column:
    """Whether two sets' sizes and parities leave room for enough in common: they differ in at least as many shingles as bits.

    Spark compiles the count over the first words of parities, but not the one over all of them,
    which takes many times as long.  So that one is left to pairs that the first words don't rule out.
    """
    total = F.col(n[0]) + F.col(n[1])
    near = lambda unlike: (100 + percent) * unlike <= (100 - percent) * total
    first = sum((F.bit_count(F.col(odd[0])[i].bitwiseXOR(F.col(odd[1])[i])) for i in range(_FIRST_WORDS)), F.lit(0))
    unlike = F.aggregate(F.zip_with(*odd, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda t, x: t + x)
    return (100 * F.least(*n) >= percent * F.greatest(*n)) & near(first) & near(unlike)


def near_duplicates(docs: DataFrame, folder: str, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates.

    Words are separated by ASCII white space, with A-Z in lower case.  Documents link if their
    sets' Jaccard similarity is at least ``percent`` in a hundred; ``component_id`` is the
    smallest id that links lead to.  A document without words, or a null text, links with
    nothing.  Documents with equal sets always link.  Rows without an id are kept, each with a
    null component unless it links to a document that has one.  ``folder`` is a new shared folder.
    """
    sets = stored(document_sets(docs, width), f"{folder}/sets")
    groups = stored(sharing_groups(docs, width, percent), f"{folder}/groups")
    # The member that most groups hold is tried first: an original is nearer to its copies than they are to each other.
    weight = groups.groupBy("set").agg(F.count("*").alias("weight"))
    weighed = groups.join(weight, "set")
    hubs = weighed.groupBy("group").agg(F.max(F.struct("weight", "set"))["set"].alias("hub"))
    groups = groups.join(hubs, "group").withColumns({"a": F.least("hub", "set"), "b": F.greatest("hub", "set")})
    about = sets.groupBy("set").agg(F.first("n_shingles").alias("n"), F.first("odd").alias("odd"))
    hub_pairs = (groups.where("hub != set").groupBy("a", "b").agg(F.max("hub").alias("hub"))
                 .join(about.toDF("a", "n_a", "odd_a"), "a").join(about.toDF("b", "n_b", "odd_b"), "b")
                 .where(may_link(("n_a", "n_b"), ("odd_a", "odd_b"), percent))
                 .select("hub", F.when(F.col("hub") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("set")))
    tried = stored(compared(stored(hub_pairs, f"{folder}/hub_pairs"), docs, sets, width), f"{folder}/tried")
    alike = F.col("both") * 100 >= F.col("either") * percent
    links = tried.where(alike).select("a", "b")
    joined = components(links, f"{folder}/first_components")
    # What still lies apart within a group is compared, unless it is ruled out: by sizes, by the
    # distances to the group's best connected member (the Jaccard distance is a metric), or by parities.
    apart = (groups.join(joined, F.col("set") == F.col("vertex"), "left")
             .select("group", "set", "hub", "a", "b", F.coalesce("component", "set").alias("component")))
    open_ = apart.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("group")
    far = tried.select("a", "b", (1 - F.col("both") / F.col("either")).alias("far"))
    apart = apart.where("hub != set").join(open_, "group").join(far, ["a", "b"], "left").join(about, "set").select("group", "set", "component", "far", "n", "odd")
    one, two = apart.alias("one"), apart.alias("two")
    rest = (one.join(two, (F.col("one.group") == F.col("two.group")) & (F.col("one.set") < F.col("two.set"))
                     & (F.col("one.component") != F.col("two.component"))
                     & F.coalesce(F.abs(F.col("one.far") - F.col("two.far")) <= 1 - percent / 100 + 1e-9, F.lit(True))
                     & may_link(("one.n", "two.n"), ("one.odd", "two.odd"), percent))
            .select(F.col("one.set").alias("a"), F.col("two.set").alias("b")).distinct().join(tried, ["a", "b"], "left_anti"))
    rest = stored(rest, f"{folder}/rest")
    if not rest.isEmpty():
        links = links.union(stored(compared(rest.toDF("hub", "set"), docs, sets, width), f"{folder}/tried_rest").where(alike).select("a", "b"))
        joined = components(links, f"{folder}/components")
    named = (sets.where("n_shingles > 0").join(joined, F.col("set") == F.col("vertex"), "left")
             .select("doc_id", "set", F.coalesce("component", "set").alias("component")))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.select("set", "component").distinct().join(least, "component").select("set", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(of_set, "set", "left").select("doc_id", "n_shingles", linked.alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates over all documents: shingles of four words, similarity 0.85."""
    return near_duplicates(documents(spark, tables_dir), run_folder(spark, "set_join"), width=4, percent=85)
