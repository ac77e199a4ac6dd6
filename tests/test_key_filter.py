import pytest
from pyspark.sql.functions import lit

from sheetledger.operators.key_filter import prefilter_by_keys
from sheetledger.sources import buckets
from sheetledger.sources.store import Store


def build_tagged_range(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id", "IF(id % 3 = 0, NULL, string(id % 7)) AS tag"
    )


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, large_input_plans):
    df = build_tagged_range(spark, 100_000).withColumn("_filter_word", lit("mine"))
    filtered = prefilter_by_keys(
        df.union(df), build_tagged_range(spark, 0, 100_000, 50), n_keys=2000
    )
    n_matches, n_false_positives = filtered.selectExpr(
        "count_if(id % 50 = 0)", "count_if(id % 50 != 0)"
    ).first()
    assert filtered.columns == df.columns
    assert n_matches == 2 * 2000 and n_false_positives < 2 * 98_000 * 0.02
    assert (
        "Exchange hashpartitioning"
        not in filtered._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("estimate", [0, 2000])
def test_undersized_filter_respects_size_limit_and_keeps_all_matches(
    spark, written, estimate
):
    filtered = prefilter_by_keys(
        build_tagged_range(spark, 20_000),
        build_tagged_range(spark, 0, 20_000, 10),
        estimate,
        max_words=100,
    )
    assert filtered.filter("id % 10 = 0").count() == 2000
    assert written[0].count() <= 100


def test_prefilter_is_skipped_when_filter_would_saturate(spark):
    df = build_tagged_range(spark, 1000)
    assert prefilter_by_keys(df, df, n_keys=1000, max_words=10) is df


def test_empty_key_set_returns_no_rows(spark):
    assert prefilter_by_keys(
        build_tagged_range(spark, 1000), build_tagged_range(spark, 0), n_keys=0
    ).isEmpty()


def test_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="types"):
        prefilter_by_keys(
            spark.range(5), spark.range(5).selectExpr("int(id) AS id"), n_keys=5
        )


def test_store_read_prunes_most_unmatched_rows_for_large_key_batch(
    spark, tmp_path, monkeypatch
):
    subtasks = spark.range(60_000).selectExpr(
        "id AS sub_id",
        "int(id % 2) AS sub_no",
        "'design' AS name",
        "true AS active",
        "id DIV 2 AS task_id",
    )
    store = Store.create(spark, tmp_path / "store", project_subtasks=subtasks)
    keys = spark.range(10_000, 20_010, 10).selectExpr(
        "int(nullif(id, 20000)) AS task_id"
    )
    assert store.read("project_subtasks", near=keys).count() == 60_000

    monkeypatch.setattr(buckets, "MIN_NARROWED_BYTES", 1)
    filtered = store.read("project_subtasks", near=keys)
    assert 2000 <= filtered.count() < 2400
    assert (
        ">= 10000"
        in filtered._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("DataFilters")[2]
    )
    assert store.lookup("project_subtasks", keys).count() == 2000
