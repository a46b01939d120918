"""A Merkle manifest of a table: one root hash, and for every row a proof that it belongs to it.

Rows are leaves of one tree per source, and the sources' roots are leaves of a last tree.  Only
every second level is stored.  To get proofs, each stored node's subtree of at most 256 leaves
is rebuilt from the stored nodes below it, gives its siblings, and is dropped again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.llm.arrays import bucket_count, stored
from ordertide.session import run_folder

FANOUT = 16
_SPAN = FANOUT * FANOUT
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and itself, or ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]).cast("binary"), 256)


def _joined(digests: Column, start: Column, n: Column) -> Column:
    return F.concat_ws("", F.slice(digests, start, n))


def _parents(digests: Column) -> Column:
    """The level above: a digest for every 16 in a row."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(digests, i * FANOUT + 1, F.lit(FANOUT)).cast("binary"), 256))


def _same_tree(a: DataFrame, b: DataFrame) -> Column:
    return a["tree"].eqNullSafe(b["tree"])


def _numbered(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """``leaves`` with their place ``at`` within their tree and the tree's ``size``, stored.

    Leaves are sorted in ranges, so a large tree lies in many tasks; each range then adds the
    number of leaves before it.
    """
    keys = ["tree", *order, "digest"]
    sorted_ = stored(leaves.repartitionByRange(bucket_count(leaves.sparkSession), *keys).sortWithinPartitions(*keys)
                     .withColumn("_at", F.monotonically_increasing_id()), f"{path}/sorted")
    part = F.shiftright("_at", 33)
    every = Window.partitionBy("tree")
    parts = (sorted_.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
             .select("tree", "_part", (F.sum("_n").over(every.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("size")))
    joined = sorted_.withColumn("_part", part).alias("a").join(parts.alias("b"), F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a._part") == F.col("b._part")))
    return stored(joined.select(*[f"a.{c}" for c in leaves.columns], (F.col("_at") + F.col("_shift")).alias("at"), "size"), f"{path}/level=0")


def _subtrees(nodes: DataFrame, *columns: str) -> DataFrame:
    """Stored nodes gathered under the stored node above them, at most 256 to each."""
    return (nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("at") / _SPAN).alias("up"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "digest", *columns))).alias("nodes")))


def _levels(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Store every second level above ``nodes`` and return all stored levels, lowest first."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        below = _subtrees(levels[-1]).withColumn("digests", F.col("nodes.digest"))
        once = _parents(F.col("digests"))
        up = below.select("tree", F.col("up").alias("at"), F.ceil(F.col("size") / _SPAN).alias("size"),
                          F.get(F.when(F.col("size") > FANOUT, _parents(once)).otherwise(once), 0).alias("digest"))
        levels.append(stored(up, f"{path}/level={len(levels)}"))
        size = -(-size // _SPAN)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest): the root of every tree."""
    tops = [n.where("size = 1").select("tree", "digest") for n in levels]
    out = tops[0]
    for t in tops[1:]:
        out = out.unionByName(t)
    return out


def _with_siblings(groups: DataFrame, columns: list[str]) -> DataFrame:
    """The nodes of each subtree, with the siblings on their way up put before the subtree's own proof."""
    digests, size, above = F.col("nodes.digest"), F.col("size"), F.col("proof")

    def of_all(parents: Column) -> Column:
        def of_one(node: Column, i: Column) -> Column:
            run, place = F.floor(i / FANOUT).cast("int"), i % FANOUT
            own = F.struct(_joined(digests, run * FANOUT + 1, place).alias("left"), _joined(digests, i + 2, FANOUT - 1 - place).alias("right"))
            next_ = F.struct(_joined(parents, F.lit(1), run).alias("left"), _joined(parents, run + 2, F.lit(FANOUT)).alias("right"))
            return F.struct(*[node[c].alias(c) for c in columns], F.concat(F.when(size > FANOUT, F.array(own, next_)).otherwise(F.array(own)), above).alias("proof"))
        return F.transform(F.col("nodes"), of_one)

    # The parents are bound to a name, so they are worked out once for each subtree.
    return groups.select("tree", "top", F.inline(F.get(F.transform(F.array(_parents(digests)), of_all), 0)))


def _proofs(levels: list[DataFrame], above: DataFrame | None, columns: list[str]) -> DataFrame:
    """(tree, top, at, digest, proof) and ``columns`` for every leaf, from the highest stored level down.

    ``above`` has the proof (tree, proof) that each tree's root has further up, if any.
    """
    found = None
    for k in reversed(range(len(levels))):
        nodes, own = levels[k], ["at", "digest", *(columns if k == 0 else [])]
        roots = nodes.where("size = 1")
        joined = roots.join(above, _same_tree(roots, above)) if above else roots.withColumn("proof", F.array().cast(_PROOF))
        here = joined.select(roots["tree"], F.col("digest").alias("top"), *own, "proof")
        if found is not None:
            groups = _subtrees(nodes, *own[2:])
            up = found.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "top", "proof")
            groups = groups.join(up, groups["tree"].eqNullSafe(up["_tree"]) & (groups["up"] == up["_at"]))
            here = here.unionByName(_with_siblings(groups, own))
        found = here
    return found


def write_manifest(docs: DataFrame, folder: str, columns: tuple[str, ...] = COLUMNS) -> str | None:
    """Store the manifest of ``docs`` in a new shared folder and return its root, null for an empty table.

    ``columns`` are hashed; others may change.  Leaves are ordered by ``doc_id`` within their
    ``source``; null comes first and is a source of its own.  Rows that repeat an id are ordered
    by their digest.
    """
    leaves = stored(docs.select(F.col("source").alias("tree"), "doc_id", row_digest(columns).alias("digest")), f"{folder}/leaves")
    sources = _levels(_numbered(leaves, ["doc_id"], f"{folder}/sources"), f"{folder}/sources")
    roots = _tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top = _tops(_levels(_numbered(roots, ["source"], f"{folder}/root"), f"{folder}/root")).first()
    return top and top.digest


def _stored_levels(spark: SparkSession, path: str) -> list[DataFrame]:
    levels = [spark.read.parquet(f"{path}/level=0")]
    size = levels[0].agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(spark.read.parquet(f"{path}/level={len(levels)}"))
        size = -(-size // _SPAN)
    return levels


def check_rows(received: DataFrame, folder: str, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """Check a copy of a table against the manifest in ``folder``: one row per row of the manifest.

    ``leaf``, ``subroot``, ``root`` and ``proof`` come from the manifest.  ``proof`` holds, for
    each level, the digests left and right of the row's own, in hexadecimal.  ``folded_root`` is
    the root that the received row and the proof give, null if no such row was received;
    ``verified`` says whether it is the manifest's.  Rows are found by ``source`` and ``doc_id``;
    rows that share both are taken in the order of their digests.  Rows that the manifest
    doesn't know are left out.
    """
    spark = received.sparkSession
    roots, sources = _stored_levels(spark, f"{folder}/root"), _stored_levels(spark, f"{folder}/sources")
    top = _tops(roots).first()
    copy = F.row_number().over(Window.partitionBy("tree", "doc_id").orderBy("digest"))
    got = (stored(received.select(F.col("source").alias("tree"), "doc_id", row_digest(columns).alias("digest")), run_folder(spark, "received_rows"))
           .withColumn("copy", copy).alias("got"))
    own = sources[0].withColumn("copy", copy).alias("own")
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"got.{c}")) for c in ("tree", "doc_id", "copy")]
    sources[0] = own.join(got, same, "left").select("own.tree", "own.doc_id", "own.at", "own.size", "own.digest", F.col("got.digest").alias("received"))
    above = _proofs(roots, None, ["source"]).select(F.col("source").alias("tree"), "proof")
    rows = _proofs(sources, above, ["doc_id", "received"])
    folded = F.aggregate("proof", F.col("received"), lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]).cast("binary"), 256))
    return (rows.select("doc_id", F.col("tree").alias("source"), F.col("digest").alias("leaf"), F.col("top").alias("subroot"),
                        F.lit(top and top.digest).cast("string").alias("root"), "proof", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the row up and from left to right."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(proof, lambda p: F.array(p["left"], p["right"])))).cast("binary"), 256)
