"""Continuous jobs: the drained result equals the batch rule, whatever the micro-batch split,
and a stopped job resumes from its checkpoint without losing or double-applying rows."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedwright.operators.dedupe import latest_per_key
from feedwright.plans.loyalty import latest_versions
from feedwright.plans.reports import current_till_rows, daily_site_totals
from feedwright.session import fresh_dir, join_path
from feedwright.sources.sinks import export_file_report
from feedwright.sources.tables import Sources
from feedwright.streaming import jobs
from helpers import assert_same_rows, rows_of_spark


def split_copy(spark, table_df, parts, seed=7):
    """The table written as ``parts`` files of shuffled rows, and the folder they are in."""
    folder = join_path(fresh_dir(spark, "test_stream_src"), "rows")
    table_df.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r").repartition(parts).write.parquet(folder)
    return folder


def expected_latest_till(till):
    keyed = till.where(F.col("transaction_id").isNotNull() & F.col("product_id").isNotNull() & F.col("updated_at").isNotNull())
    out = latest_per_key(keyed, ["transaction_id", "product_id"], "updated_at", jobs.TILL_ORDER[1:])
    return out.select("transaction_id", "product_id", "business_day", "customer_id", "location_id", "net_sales_amt", "updated_at")


@pytest.mark.parametrize("parts", [1, 4])
def test_latest_till_stream_equals_batch(spark, parts):
    till = Sources(spark, data_dir("odd")).till_lines
    folder = split_copy(spark, till, parts)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_latest_stream"))
    got = jobs.run_till_lines_latest(spark, folder, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected_latest_till(till)))


def test_latest_till_stream_keeps_nothing_but_its_target(spark):
    """A late, older version changes nothing, and Spark's state store is never used."""
    till = Sources(spark, data_dir("odd")).till_lines.where("transaction_id is not null and product_id is not null and updated_at is not null")
    folder = join_path(fresh_dir(spark, "test_late_src"), "rows")
    paths = jobs.StreamPaths(fresh_dir(spark, "test_late"))
    till.write.parquet(folder)
    before = rows_of_spark(jobs.run_till_lines_latest(spark, folder, paths))
    till.withColumn("updated_at", F.col("updated_at") - F.expr("interval 9 years")).withColumn("net_sales_amt", F.lit(0).cast("decimal(18,2)")).write.mode("append").parquet(folder)
    assert_same_rows(rows_of_spark(jobs.run_till_lines_latest(spark, folder, paths)), before)
    checkpoint = spark._jvm.org.apache.hadoop.fs.Path(join_path(paths.checkpoint, "state"))
    assert not checkpoint.getFileSystem(spark._jsc.hadoopConfiguration()).exists(checkpoint)


def test_transaction_details_stream_without_sales(spark, tmp_path):
    source = Sources(spark, data_dir("odd"))
    for name in ("till_lines", "products", "stores"):
        source.table(name).where(F.lit(name != "till_lines")).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = jobs.transaction_details_stream(spark, str(tmp_path))
    assert found.count() == 0 and found.columns == jobs.transaction_details_stream(spark, data_dir("odd")).columns


def test_latest_till_stream_resumes(spark):
    till = Sources(spark, data_dir("odd")).till_lines
    first, second = till.randomSplit([0.5, 0.5], seed=3)
    folder = join_path(fresh_dir(spark, "test_resume_src"), "rows")
    first.repartition(2).write.parquet(folder)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_resume"))
    jobs.run_till_lines_latest(spark, folder, paths, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(folder)
    got = jobs.run_till_lines_latest(spark, folder, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected_latest_till(till)))


def test_shopper_stream_equals_latest_version(spark):
    shoppers = Sources(spark, data_dir("odd")).shoppers
    folder = split_copy(spark, shoppers, 3)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_shopper_stream"))
    got = jobs.run_shopper_changes(spark, folder, paths, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(got), rows_of_spark(latest_versions(shoppers)))


@pytest.mark.parametrize("parts", [1, 3])
def test_daily_sales_stream_equals_batch(spark, parts):
    till = Sources(spark, data_dir("odd")).till_lines
    folder = split_copy(spark, till, parts, seed=11)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_sales_stream"))
    totals = jobs.daily_totals_view(jobs.daily_site_sales(spark, folder, paths, max_files_per_trigger=1).read())
    cols = ["location_id", "business_day", "net_sales_amt", "sales_qty", "return_qty"]
    expected = daily_site_totals(current_till_rows(till, cols))
    assert_same_rows(rows_of_spark(totals.select(*expected.columns)), rows_of_spark(expected))


def test_daily_sales_stream_resumes_without_double_counting(spark):
    till = Sources(spark, data_dir("odd")).till_lines
    first, second = till.randomSplit([0.6, 0.4], seed=5)
    folder = join_path(fresh_dir(spark, "test_sales_resume_src"), "rows")
    first.repartition(2).write.parquet(folder)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_sales_resume"))
    jobs.daily_site_sales(spark, folder, paths, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(folder)
    totals = jobs.daily_totals_view(jobs.daily_site_sales(spark, folder, paths, max_files_per_trigger=1).read())
    cols = ["location_id", "business_day", "net_sales_amt", "sales_qty", "return_qty"]
    expected = daily_site_totals(current_till_rows(till, cols))
    assert_same_rows(rows_of_spark(totals.select(*expected.columns)), rows_of_spark(expected))


def test_continuous_transaction_feed_ignores_micro_batch_split(spark):
    sources = Sources(spark, data_dir("odd"))
    results = []
    for parts in (1, 4):
        folder = split_copy(spark, sources.till_lines, parts, seed=parts)
        src = Sources(spark, data_dir("odd"))
        src._open["till_lines"] = sources.till_lines
        src.path = lambda name, folder=folder, base=src.path: folder if name == "till_lines" else base(name)
        paths = jobs.StreamPaths(fresh_dir(spark, "test_tx_stream"))
        target = jobs.continuous_transaction_details(spark, src, paths, max_files_per_trigger=1)
        results.append(rows_of_spark(target.read()))
    assert_same_rows(results[1], results[0])


def test_continuous_transaction_feed_keeps_each_line_of_a_product_sold_twice(spark):
    sources = Sources(spark, data_dir("odd"))
    known = sources.products.where("sku is not null").select("product_id").limit(1).first()[0]
    site = sources.stores.where("site_nbr is not null").select("location_id").limit(1).first()[0]
    row = sources.till_lines.limit(1)
    # Made-up sales: one product twice in one transaction, and a later correction of the first line.
    made = [("2020-05-01 10:00:00", "2020-05-01 10:00:00", 5), ("2020-05-01 11:00:00", "2020-05-01 11:00:00", 7),
            ("2020-05-01 10:00:00", "2020-05-03 09:00:00", 4)]
    lines = None
    for loaded, updated, amount in made:
        line = row.withColumns({
            "transaction_id": F.lit(9).cast("long"), "product_id": F.lit(known).cast("long"), "location_id": F.lit(site).cast("long"),
            "business_day": F.lit("2020-05-01").cast("date"), "net_sales_amt": F.lit(amount).cast("decimal(18,2)"),
            "loaded_at": F.lit(loaded).cast("timestamp"), "updated_at": F.lit(updated).cast("timestamp"),
        })
        lines = line if lines is None else lines.unionByName(line)
    folder = split_copy(spark, lines, 3, seed=1)
    source = Sources(spark, data_dir("odd"))
    source._open["till_lines"] = sources.till_lines
    source.path = lambda name, base=source.path: folder if name == "till_lines" else base(name)
    target = jobs.continuous_transaction_details(spark, source, jobs.StreamPaths(fresh_dir(spark, "test_tx_lines")), max_files_per_trigger=1)
    assert sorted(str(r["UpdateDttm"])[:10] for r in target.read().collect()) == ["2020-05-01", "2020-05-03"]


def test_large_micro_batches_are_exported_in_several_files(spark, monkeypatch):
    monkeypatch.setattr(jobs, "EXPORT_RECORDS", 50)
    paths = jobs.StreamPaths(fresh_dir(spark, "test_tx_exports"))
    target = jobs.continuous_transaction_details(spark, Sources(spark, data_dir("odd")), paths)
    files = export_file_report(spark, join_path(paths.export("transaction_details"), "batch_*")).collect()
    assert len(files) > 1 and len({f.header for f in files}) == 1 and max(f.data_rows for f in files) <= 50
    assert sum(f.data_rows for f in files) >= target.read().count()
