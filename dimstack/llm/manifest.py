"""A Merkle manifest of a document table, and proofs against it.

Each row is hashed to a leaf.  The leaves of a source, in order of ``doc_id``,
are the bottom of a tree in which every three neighbours have one parent; the
roots of the sources are the bottom of one more tree.  Its root stands for the
whole table: a row can be proved to belong to it with the hashes beside its way
up, and without any other row.

The tree is stored once as rows that name their parent.  Copies of documents are
checked by one recursive query that takes every row up the tree at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstack.llm.tables import session_settings, stored
from dimstack.operators.joins import side_by_side

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
WIDTH = 3
#: Level of the sources' roots as leaves of the upper tree; below it are the
#: levels of the sources' own trees.
UPPER = 64


def digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def as_hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def hash_row(fields: tuple[str, ...] = FIELDS) -> Column:
    """Hash of the fields, each written with its size, so that no two rows
    look alike."""

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(written, fields)))


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Store ``rows`` with their ``place`` from 0 in the order of columns, null
    first.  Only one number for each task passes through a single one."""
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    in_order = stored(in_order, name)
    task = F.shiftright("row", 33)
    sizes = in_order.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    place = F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)
    return in_order.withColumn("task", task).join(F.broadcast(before), "task").withColumn("place", place).drop("task", "row", "before")


def linked(rows: DataFrame, level: int, sources: int) -> DataFrame:
    """Rows of one level with their parent ``up`` and their ``slot`` there.

    A node is named by the first leaf under it and its level, in one number.
    ``rows`` have the ``tree`` they are in, the number of its ``first`` leaf, and
    their ``place`` among the ``size`` nodes of their level."""
    leaf = F.col("first") + F.expr(f"place div {WIDTH}") * WIDTH ** (level % UPPER + 1)
    inside, above = leaf * 2 * UPPER + level + 1, F.expr(f"tree div {WIDTH}") * WIDTH * 2 * UPPER + UPPER + 1
    above = above if level < UPPER and sources > 1 else F.lit(None)
    slot = F.when(F.col("size") > 1, F.col("place")).otherwise(F.col("tree")) % WIDTH
    return rows.withColumn("up", F.when(F.col("size") > 1, inside).otherwise(above).cast("long")).withColumn("slot", slot.cast("int"))


NODES = "node long, up long, slot int, tree long, first long, place long, size long, children array<binary>, digest binary"


def build_trees(leaves: DataFrame, largest: int, level: int, sources: int, path: str) -> DataFrame:
    """Build one tree for each ``tree`` of ``leaves`` (of ``largest`` leaves at
    most) and store its nodes level by level under ``path``.  Returns the roots."""
    below, roots = leaves, leaves.where("size = 1").select("tree", "first", "digest")
    while largest > 1:
        level, largest = level + 1, -(-largest // WIDTH)
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children")
        parents = below.where("size > 1").groupBy("tree", "first", F.expr(f"place div {WIDTH}").alias("place"), F.ceil(F.col("size") / WIDTH).alias("size"))
        parents = parents.agg(children).withColumn("digest", digest(F.array_join(F.transform("children", as_hex), "")))
        name = (F.col("first") + F.col("place") * WIDTH ** (level % UPPER)) * 2 * UPPER + level
        linked(parents, level, sources).withColumn("node", name).select(*NODES.replace(",", "").split()[::2]).write.parquet(f"{path}/level={level}")
        below = leaves.sparkSession.read.schema(NODES).parquet(f"{path}/level={level}")
        roots = roots.union(below.where("size = 1").select("tree", "first", "digest"))
    return roots


def write_manifest(docs: DataFrame, path: str) -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    ``docs`` needs the columns :data:`FIELDS`; any of them may be null and others
    are ignored.  Rows that share a ``doc_id`` are ordered by their hash; equal
    rows are leaves of their own.  An empty table gives an empty manifest.

    The folder holds ``nodes`` (inner nodes, each with its parent ``up`` and its
    ``slot`` there), ``leaves`` and ``sources`` (their roots and that of all)."""
    spark = docs.sparkSession
    hashed = stored(docs.select("doc_id", "source", hash_row().alias("digest")), "row-hashes")
    leaves = numbered(hashed, "ordered-rows", "source", "doc_id", "digest")
    sources = leaves.groupBy(F.col("source").alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = stored(numbered(sources, "ordered-sources", "first").withColumnRenamed("place", "tree"), "sources")
    count, largest = sources.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn("place", F.col("place") - F.col("first"))
    linked(leaves, 0, count).select("doc_id", "tree", "first", "place", "size", "digest", "up", "slot").write.parquet(f"{path}/leaves")

    spark.createDataFrame([], NODES).write.parquet(f"{path}/nodes/level=0")  # a single row has no inner node
    roots = stored(build_trees(spark.read.parquet(f"{path}/leaves"), largest, 0, count, f"{path}/nodes"), "source-roots")
    upper = roots.select(F.lit(0).alias("tree"), F.lit(0).alias("first"), F.col("tree").alias("place"), F.lit(count).alias("size"), "digest")
    root = build_trees(upper, count, UPPER, count, f"{path}/nodes").select(F.col("digest").alias("root"))
    side_by_side(roots.select("tree", F.col("digest").alias("subroot")), root).write.parquet(f"{path}/sources")


#: From a row's new hash to the root: each step takes the parent, puts the hash
#: in its place among the children, and notes the hashes beside it.
CLIMB = """
WITH RECURSIVE climb (row, up, slot, digest, beside, step) AS (
    SELECT row, leaf.up, leaf.slot, digest, CAST('' AS binary), 0 FROM {copies}
    UNION ALL
    SELECT climb.row, nodes.up, nodes.slot,
        unhex(sha2(array_join(transform(children, (child, i) -> lower(hex(if(i = climb.slot, climb.digest, child)))), ''), 256)),
        unhex(array_join(transform(filter(children, (child, i) -> i <> climb.slot), child -> hex(child)), '')),
        step + 1
    FROM climb JOIN {nodes} AS nodes ON nodes.node = climb.up
)
SELECT row, lower(hex(max(CASE WHEN up IS NULL THEN digest END))) AS folded_root,
    sha2(array_join(transform(array_sort(collect_list(struct(step, beside))).beside, x -> lower(hex(x))), ''), 256) AS proof_sha256
FROM climb GROUP BY row
"""


def check_documents(docs: DataFrame, path: str) -> DataFrame:
    """Prove every row of ``docs``, a copy of the documents or a part of them,
    against the manifest in ``path``.

    Returns one row per row: ``doc_id``; ``leaf``, ``subroot`` and ``root`` of the
    manifest; ``proof_sha256``, the hash of the hashes beside the way up;
    ``folded_root``, to which these and the row's own hash lead; ``verified``, true
    if that is the root.  A changed row is taken up from the first leaf with its
    ``doc_id``.  Without such a leaf all but ``doc_id`` and ``verified`` (false) are
    null.  An empty table gives no rows."""
    spark = docs.sparkSession
    leaves = spark.read.parquet(f"{path}/leaves")
    leaf = F.min(F.struct("tree", "place", "digest", "up", "slot"))
    same = leaves.groupBy(F.col("doc_id").alias("same_id"), F.col("digest").alias("same_digest")).agg(leaf.alias("same"))
    first = leaves.groupBy(F.col("doc_id").alias("first_id")).agg(leaf.alias("first"))
    copies = stored(docs.select("doc_id", hash_row().alias("digest"), F.monotonically_increasing_id().alias("row")), "copy-hashes")
    found = (
        copies.join(same, copies["doc_id"].eqNullSafe(same["same_id"]) & (copies["digest"] == same["same_digest"]), "left")
        .join(first, copies["doc_id"].eqNullSafe(first["first_id"]), "left")
        .select("doc_id", "row", "digest", F.coalesce("same", "first").alias("leaf"))
    )
    found = stored(found, "copy-leaves")
    nodes = spark.read.schema(NODES).parquet(f"{path}/nodes")
    # Each row of each level is a row of the recursion, which has no limit here.
    with session_settings(spark, {"spark.sql.cteRecursionRowLimit": "-1"}):
        climbed = stored(spark.sql(CLIMB, copies=found.where("leaf IS NOT NULL"), nodes=nodes), "climbed")
    sources = spark.read.parquet(f"{path}/sources").select(F.col("tree").alias("own"), as_hex(F.col("subroot")).alias("subroot"), as_hex(F.col("root")).alias("root"))
    return (
        found.join(climbed, "row", "left")
        .join(sources, F.col("leaf.tree") == F.col("own"), "left")
        .select(
            "doc_id", as_hex(F.col("leaf.digest")).alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
            F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
        )
    )
