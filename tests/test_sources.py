"""Source tables: schemas over all files of a table, and tables by their catalog names."""

import os

import pytest

from conftest import data_dir
from feedwright.plans import loyalty
from feedwright.sources.tables import SOURCE_SCHEMAS, CatalogSources, SchemaMismatch, Sources


@pytest.mark.parametrize("second", ["location_id bigint, site_nbr string, site_name string, state string", "location_id bigint, site_nbr int, site_name string, region string"])
def test_one_bad_file_among_good_ones_is_reported(spark, tmp_path, second):
    path = os.path.join(tmp_path, "stores.parquet")
    for schema in (SOURCE_SCHEMAS["stores"], second):
        spark.createDataFrame([(1, None, "a", "b")], schema).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        Sources(spark, str(tmp_path)).verified("stores")


def test_feed_reads_catalog_tables(spark):
    files, views = Sources(spark, data_dir("sf0.01")), CatalogSources(spark)
    files.register_views()
    views.verified(*SOURCE_SCHEMAS)
    expected = loyalty.loyalty_feed_rows(files, loyalty.DEFAULT_BATCH)
    found = loyalty.loyalty_feed_rows(views, loyalty.DEFAULT_BATCH)
    assert found.count() and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
