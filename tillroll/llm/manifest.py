"""A Merkle manifest of a document table: one root digest that stands for every value in it.

Each language has a tree over its documents in order of id, and one more tree joins
the roots of the languages.  Whoever holds the root can check any document against it
with the few digests beside its path, and two copies of the corpus are equal if their
roots are.

Levels are made from the bottom up.  Lag and lead columns of fixed offset give every
node the others of its run of eight; a run's first node hashes them all into the
parent.  Windows cover a few runs each, so one large language spreads over all tasks.
A level is written before the next one reads it and has an eighth of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.components import stored

#: Nodes that one parent joins, and nodes that one window covers (a multiple of it).
RUN = 8
NODES_PER_WINDOW = RUN * RUN
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_LEVEL = "doc_id long, tree long, place long, digest string, before string, after string, alone boolean, parent string"
_SIZES = "tree_levels int, top_levels int"


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(leaves: DataFrame) -> DataFrame:
    """(doc_id, tree, place, digest): trees numbered in order of language, leaves within theirs by id.

    Rows are sorted into ranges; a running count per range and language, of which
    there are as many as tasks and languages, turns a row's place in its range into
    its place in the tree.
    """
    order = ["lang", "doc_id", "digest"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "leaves_in_order")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    runs = rows.groupBy("lang", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    trees = runs.groupBy("lang").agg(F.sum("n").alias("size")).select("lang", (F.row_number().over(Window.orderBy("lang")) - 1).cast("long").alias("tree"))
    earlier = F.sum("n").over(Window.partitionBy("lang").orderBy("part")) - F.col("n")
    start = runs.select("lang", "part", (F.col("first") - earlier).alias("start")).join(trees, "lang")
    return rows.join(start, ["lang", "part"]).select("doc_id", "tree", (F.col("row") - F.col("start")).alias("place"), "digest")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """A level's nodes with the digests before and after them in their run, and the parent's on each run's first node.

    A tree that is down to one node keeps it: that one is ``alone`` and its own parent.
    """
    near = Window.partitionBy("tree", F.floor(F.col("place") / NODES_PER_WINDOW)).orderBy("place")
    slot = F.col("place") % RUN
    before = F.concat_ws("", *[F.when(slot >= k, F.lag("digest", k).over(near)) for k in range(RUN - 1, 0, -1)])
    after = F.concat_ws("", *[F.when(slot + k < RUN, F.lead("digest", k).over(near)) for k in range(1, RUN)])
    level = nodes.select("doc_id", "tree", "place", "digest", before.alias("before"), after.alias("after"))
    level = level.withColumn("alone", (F.col("place") == 0) & (F.col("after") == ""))
    joined = F.when(F.col("alone"), F.col("digest")).otherwise(F.sha2(F.concat("digest", "after"), 256))
    return level.withColumn("parent", F.when(slot == 0, joined))


def _parents(level: DataFrame) -> DataFrame:
    parents = level.where("parent is not null")
    return parents.select(F.lit(None).cast("long").alias("doc_id"), "tree", F.floor(F.col("place") / RUN).alias("place"), F.col("parent").alias("digest"))


def _height(nodes: int) -> int:
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // RUN), height + 1
    return height


def write_manifest(docs: DataFrame, path: str, fields: Sequence[str] = FIELDS) -> None:
    """Store the manifest of ``docs`` (doc_id, lang and the other ``fields``) in a new folder.

    Every row is a leaf, whatever it holds: null fields and empty texts have digests of
    their own, repeated rows are leaves side by side, and rows that share an id are
    ordered by digest.  A null language comes first and is one of its own; other
    columns are ignored.  An empty table has a manifest without nodes.
    """
    spark = docs.sparkSession
    # Null sorts first and languages bytewise, also as keys of joins, which nulls can't be.
    lang = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    nodes = _placed(stored(docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), row_digest(fields).alias("digest")), "leaves"))

    def write(nodes: DataFrame, level: int) -> DataFrame:
        folder = f"{path}/level_{level}"
        _with_parents(nodes).write.parquet(folder)
        return _parents(spark.read.schema(_LEVEL).parquet(folder))

    largest = nodes.agg(F.max("place"), F.max("tree")).first()
    places, trees = (0 if most is None else most + 1 for most in largest)
    tree_levels = max(1, _height(places))
    for level in range(tree_levels):
        nodes = write(nodes, level)
    nodes = nodes.select("doc_id", F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "digest")
    top_levels = max(1, _height(trees))
    for level in range(tree_levels, tree_levels + top_levels):
        nodes = write(nodes, level)
    spark.createDataFrame([(tree_levels, top_levels)], _SIZES).write.parquet(f"{path}/sizes")


def check_documents(copy: DataFrame, path: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check the rows of ``copy`` against the root of the manifest at ``path``.

    Returns (doc_id, leaf, subroot, root, proof, folded_root, verified) for each
    leaf of the manifest.  ``proof`` lists, from the leaf up, the digests before and
    after the path's node in its run; ``folded_root`` is the root that follows from
    them and the copy's row, and ``verified`` says whether it is the manifest's.

    A document that the copy lacks has no folded root and isn't verified.  Rows of
    the copy that share an id count as the one of them with the smallest digest.
    """
    spark = copy.sparkSession
    tree_levels, top_levels = spark.read.schema(_SIZES).parquet(f"{path}/sizes").first()
    level = lambda number: spark.read.schema(_LEVEL).parquet(f"{path}/level_{number}")
    step = F.when(F.col("alone"), F.array()).otherwise(F.array(F.struct("before", "after")))

    def below(number: int, above: DataFrame) -> DataFrame:
        """The level's nodes, each with its whole path, given those one level up."""
        nodes = level(number).drop("parent").withColumn("up", F.floor(F.col("place") / RUN))
        above = above.select(F.col("tree").alias("tree_up"), F.col("place").alias("up"), "proof", "subroot", "root")
        joined = nodes.join(above, (F.col("tree") == F.col("tree_up")) & (nodes["up"] == above["up"]))
        return joined.select("doc_id", "tree", "place", "digest", F.concat(step, "proof").alias("proof"), "subroot", "root")

    highest = tree_levels + top_levels - 1
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    nodes = _parents(level(highest)).select("tree", "place", no_steps.alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for number in range(highest, tree_levels - 1, -1):
        nodes = below(number, nodes)
    nodes = nodes.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")
    for number in range(tree_levels - 1, 0, -1):
        nodes = below(number, nodes)

    rows = copy.select(F.col("doc_id").cast("long").alias("copy_id"), row_digest(fields).alias("found"))
    rows = rows.groupBy("copy_id").agg(F.min("found").alias("found"))
    leaves = level(0).drop("parent").join(rows, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").withColumn("up", F.floor(F.col("place") / RUN))
    above = nodes.select(F.col("tree").alias("tree_up"), F.col("place").alias("place_up"), F.col("proof").alias("proof_up"), "subroot", "root")
    proved = leaves.join(above, (F.col("tree") == F.col("tree_up")) & (F.col("up") == F.col("place_up"))).withColumn("proof", F.concat(step, "proof_up"))
    folded = F.aggregate("proof", F.col("found"), lambda digest, run: F.sha2(F.concat(run["before"], digest, run["after"]), 256))
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof", folded.alias("folded_root"), F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified")
    )
