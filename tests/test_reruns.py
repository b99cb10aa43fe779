"""Reruns see every change of their input, and reuse results while there is none."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.plans.incremental import apply_batches


def test_file_that_grows_after_its_first_load(spark, data_dir, scratch):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet")
    name = lines.where("source_file is not null").groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()[0]
    rows = lines.where(F.col("source_file") == name).dropDuplicates(["order_id", "product_name"]).orderBy("order_id", "product_name").limit(3).collect()
    late = rows[2].asDict() | {"received_at": rows[2].received_at - timedelta(days=1)}
    first = spark.createDataFrame(rows[:1], lines.schema)
    assert apply_batches(spark, first, f"{scratch}/store").count() == 1
    grown = spark.createDataFrame([*rows[:2], tuple(late[c] for c in lines.columns)], lines.schema)
    assert apply_batches(spark, grown, f"{scratch}/store").count() == 3
    assert apply_batches(spark, grown, f"{scratch}/store").count() == 3


def test_stored_forecast_follows_its_input(spark, data_dir, scratch):
    tables = {t: spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("order_lines", "customer_master", "product_catalog")}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")

    def actual():
        return {r.type: r.revenue for r in jobs.forecast_totals(spark, scratch).collect()}["actual"]

    folder = jobs.model_dir(spark, "forecast", scratch)
    before = actual()
    assert actual() == before and jobs.model_dir(spark, "forecast", scratch) == folder
    doubled = tables["order_lines"].withColumn("net_amount", (F.col("net_amount") * 2).cast("decimal(18,2)"))
    doubled.write.mode("overwrite").parquet(f"{scratch}/order_lines.parquet")
    assert jobs.model_dir(spark, "forecast", scratch) != folder
    assert abs(actual() - 2 * before) < 1
