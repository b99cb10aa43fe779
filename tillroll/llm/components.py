"""Connected components of a link table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import fresh_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage on storage that every executor reaches, so losing an
    executor costs a re-read and not a recomputation.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")  # the rows are safe in the folder once it is written
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the folders behind a frame that ``stored`` returned, once nothing reads it any more."""
    spark = df.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _toward_minimum(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node among them and itself.

    With ``larger_only`` only the neighbours above the node move (and stay
    linked to the minimum); otherwise only those below it do, the node included.
    """
    if larger_only:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    else:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = near.groupBy("node").agg(F.least(F.min("other"), F.min("node")).alias("low"))
    joined = near.join(lowest, "node")
    if larger_only:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Alternates two steps that re-point links at the smallest neighbour.  Each
    keeps the components as they are; the number of links never grows beyond the
    input, and the longest path shrinks by a constant factor a turn, so the turns
    grow with the logarithm of the longest chain.  It has ended when every link
    points at a node that itself has no smaller neighbour.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct(), "links")
    while True:
        links = stored(_toward_minimum(_toward_minimum(links, larger_only=True), larger_only=False), "links")
        # Done once it is a set of stars: no node is both a centre and a member, or in two stars.
        ends = links.select(F.col("a").alias("node"), F.lit(1).alias("member"), F.lit(0).alias("centre")).unionByName(
            links.select(F.col("b").alias("node"), F.lit(0).alias("member"), F.lit(1).alias("centre")).distinct()
        )
        unsettled = ends.groupBy("node").agg(F.sum("member").alias("m"), F.sum("centre").alias("c")).where("m + c > 1")
        if unsettled.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def empty_links(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "a long, b long")
