"""RFM customer segmentation: features, scaling, MLlib k-means and cluster labels.

Buyers with positive spend are clustered on three features -- recency in
days, ``ln(1 + frequency)`` and ``ln(1 + monetary)`` -- each centred and divided
by its population standard deviation.  Clusters are named by an RFM score over
their mean raw recency, frequency and spend.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Segment names from best to worst RFM score.
SEGMENT_LABELS = ("Champions", "Loyal Mid-Value", "At Risk", "New / Low-Value")

FEATURES = ("z_recency", "z_frequency", "z_monetary")

# Layout of the k-means input: about this many points per partition, and at
# most this many k-means starts running at the same time.
POINTS_PER_PARTITION = 250_000
PARALLEL_STARTS = 4


def raw_features() -> dict[str, Column]:
    """The clustering features by name, before scaling."""
    return {
        "recency": F.col("recency_days").cast("double"),
        "log_frequency": F.log1p(F.col("frequency").cast("double")),
        "log_monetary": F.log1p(F.col("monetary").cast("double")),
    }


def rfm_features(rfm: DataFrame) -> DataFrame:
    """Raw clustering features of buyers with positive spend.

    ``recency`` is not transformed; frequency and spend are ``log1p``-ed.
    """
    return rfm.where(F.col("monetary") > 0).select("customer_id", *[c.alias(name) for name, c in raw_features().items()])


def standardize(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Centre each column on its mean and divide by its population standard deviation.

    A column with deviation 0 becomes 0 everywhere.  The six statistics come
    from one aggregate used as a scalar subquery, so nothing is collected to
    the driver and the rows are not joined to a statistics table.
    """
    stats = df.agg(
        F.struct(
            *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"sd_{i}") for i, c in enumerate(cols)],
        ).alias("s")
    ).scalar()
    scaled = []
    for i, (c, name) in enumerate(zip(cols, names)):
        mean, sd = stats.getField(f"mean_{i}"), stats.getField(f"sd_{i}")
        scaled.append(F.when(sd > 0, (F.col(c) - mean) / sd).otherwise(F.lit(0.0)).alias(name))
    return df.select(*[c for c in df.columns if c not in cols], *scaled)


def standardized_rfm(rfm: DataFrame) -> DataFrame:
    """``customer_id, z_recency, z_frequency, z_monetary`` for buyers with positive spend."""
    return standardize(rfm_features(rfm), ["recency", "log_frequency", "log_monetary"], list(FEATURES))


def _stable_layout(points: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition on ``customer_id`` and sort, so the fitted clusters do not
    depend on how the input happened to be ordered or partitioned."""
    return points.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")


def kmeans_clusters(
    points: DataFrame,
    k: int = 4,
    seeds: Sequence[int] = tuple(range(42, 52)),
    partitions: int | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Euclidean k-means with several starts; keeps the lowest-cost model.

    Returns ``customer_id, cluster``.  Each start runs Lloyd iterations to a
    fixed point (tolerance 0), so every point ends nearest to its own
    cluster's mean.  The points are checkpointed once (to the session's
    checkpoint folder) in a layout fixed by ``customer_id`` and the point
    count, and every start reads that copy; only the centres and costs reach
    the driver.  Starts run as concurrent Spark jobs, so small inputs do not
    leave the cluster idle between iterations; ties in cost go to the lower
    seed.
    """
    spark = points.sparkSession
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(points)
    staged = assembled.select("customer_id", "features").checkpoint(eager=True)
    n = partitions or max(1, -(-staged.count() // POINTS_PER_PARTITION))
    data = _stable_layout(staged, n).checkpoint(eager=True)

    def fit(seed: int):
        model = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-12, initSteps=2).fit(data)
        return model.summary.trainingCost, seed, model

    with ThreadPoolExecutor(max_workers=min(len(seeds), PARALLEL_STARTS)) as pool:
        fitted = list(pool.map(fit, seeds))
    best = min(fitted, key=lambda f: (f[0], f[1]))[2]
    return best.transform(data).select("customer_id", F.col("prediction").cast("int").alias("cluster"))


def _average_rank(col: str) -> Column:
    """Ascending rank with ties given the mean of their positions (1, 2.5, 2.5, 4)."""
    ordered = Window.orderBy(col)
    tied = Window.partitionBy(col)
    return F.rank().over(ordered) + (F.count(F.lit(1)).over(tied) - F.lit(1)) / F.lit(2.0)


def label_clusters(
    clustered: DataFrame, cluster_col: str = "cluster", labels: Sequence[str] = SEGMENT_LABELS
) -> DataFrame:
    """Name clusters by RFM score: ``(cluster, recency, frequency, monetary, score, segment)``.

    Per cluster the mean raw recency, frequency and spend are ranked across
    clusters; ``score = rank(frequency) + rank(monetary) - rank(recency)``.
    From the best score down (ties: higher mean spend, then cluster id) the
    clusters take ``labels`` in order.  Works on one row per cluster.
    """
    profile = clustered.groupBy(cluster_col).agg(
        F.avg(F.col("recency_days").cast("double")).alias("recency"),
        F.avg(F.col("frequency").cast("double")).alias("frequency"),
        F.avg(F.col("monetary").cast("double")).alias("monetary"),
    )
    scored = (
        profile.withColumn("r_rank", _average_rank("recency"))
        .withColumn("f_rank", _average_rank("frequency"))
        .withColumn("m_rank", _average_rank("monetary"))
        .withColumn("score", F.col("f_rank") + F.col("m_rank") - F.col("r_rank"))
    )
    position = F.row_number().over(
        Window.orderBy(F.col("score").desc(), F.col("monetary").desc(), F.col(cluster_col))
    )
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("_pos", position).select(
        cluster_col,
        "recency",
        "frequency",
        "monetary",
        "score",
        F.when(F.col("_pos") <= len(labels), F.element_at(names, F.col("_pos"))).alias("segment"),
    )


def segment_customers(rfm: DataFrame, k: int = 4, seeds: Sequence[int] = tuple(range(42, 52))) -> DataFrame:
    """Segments: ``customer_id, recency_days, frequency, monetary, segment``.

    Buyers with spend at or below 0 take no part in clustering and get a null
    segment.  The cluster labels (``k`` rows) are broadcast to the buyers.
    ``rfm`` is computed once and checkpointed, as scaling, clustering and the
    result all read it.
    """
    if k > len(SEGMENT_LABELS):
        raise ValueError(f"only {len(SEGMENT_LABELS)} segment names exist; k={k} needs labels of its own")
    rfm = rfm.repartition("customer_id").checkpoint(eager=True)
    clusters = kmeans_clusters(standardized_rfm(rfm), k=k, seeds=seeds)
    with_cluster = rfm.join(clusters, "customer_id", "left")
    labels = label_clusters(with_cluster.where(F.col("cluster").isNotNull()))
    return with_cluster.join(F.broadcast(labels.select("cluster", "segment")), "cluster", "left").select(
        "customer_id", "recency_days", "frequency", "monetary", "segment"
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per segment: customers and mean recency, frequency and spend (1 place), best spend first."""
    return (
        segments.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.round(F.avg(F.col("recency_days").cast("double")), 1).alias("avg_recency_days"),
            F.round(F.avg(F.col("frequency").cast("double")), 1).alias("avg_frequency"),
            F.round(F.avg(F.col("monetary").cast("double")), 1).alias("avg_monetary"),
        )
        .orderBy(F.col("avg_monetary").desc(), F.col("segment").asc_nulls_last())
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    """Customers per segment, largest first."""
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col("segment").asc_nulls_last())
    )


def customers_in_segment(segments: DataFrame, segment: str = "Champions") -> DataFrame:
    """Distinct customers with one label (one row)."""
    return segments.where(F.col("segment") == segment).agg(F.count_distinct("customer_id").alias("customers"))


def top_customers_per_segment(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending customers within each segment (ties by id)."""
    ranked = Window.partitionBy("segment").orderBy(F.col("monetary").desc(), F.col("customer_id"))
    return (
        segments.where(F.col("segment").isNotNull())
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= n)
        .select("segment", "rank", "customer_id", "recency_days", "frequency", "monetary")
    )


def segment_sizes_by_region(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers per (region, segment), with region from the customer dimension.

    Segments and customers are both one row per customer; the join is
    one-to-one and shuffles on ``customer_id`` with no hot key.
    """
    return (
        customer_segment_view(customers.select("customer_id", "region"), segments)
        .where(F.col("segment").isNotNull() | F.col("recency_days").isNotNull())
        .groupBy("region", "segment")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def segment_share(segments: DataFrame) -> DataFrame:
    """Each segment's share of segmented customers and of their total spend."""
    per_segment = (
        segments.where(F.col("segment").isNotNull())
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast("decimal(28,2)").alias("monetary"))
    )
    everything = Window.partitionBy()
    return per_segment.select(
        "segment",
        "customers",
        "monetary",
        (F.col("customers") / F.sum("customers").over(everything)).alias("customer_share"),
        F.when(
            F.sum("monetary").over(everything) != 0,
            F.col("monetary").cast("double") / F.sum("monetary").over(everything).cast("double"),
        ).alias("spend_share"),
    )


def customer_segment_view(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers with their segment (one-to-one on ``customer_id``), for slicing segments by region."""
    return customers.join(segments.select("customer_id", "segment", "recency_days", "frequency", "monetary"), "customer_id", "left")
