"""Where stored tables go and how a table is replaced."""

from salesmart.sources import store


def test_explicit_warehouse_setting_wins(spark, scratch):
    spark.conf.set(store.WAREHOUSE_SETTING, f"{scratch}/warehouse/")
    try:
        assert store.warehouse_root(spark) == f"{scratch}/warehouse"
        first, second = store.run_folder(spark, "job"), store.run_folder(spark, "job")
        assert first.startswith(f"{scratch}/warehouse/job/") and first != second
    finally:
        spark.conf.unset(store.WAREHOUSE_SETTING)


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert store.checkpoint_dir(spark).startswith(("file:" + configured, configured))
    assert store.warehouse_root(spark).endswith("/salesmart")


def test_replace_table_overwrites_and_marks_completion(spark, scratch):
    path = f"{scratch}/t"
    assert not store.is_complete(spark, path)
    store.replace_table(spark.range(5), path)
    assert store.is_complete(spark, path)
    again = store.replace_table(spark.range(3).withColumnRenamed("id", "n"), path)
    assert again.columns == ["n"] and again.count() == 3
