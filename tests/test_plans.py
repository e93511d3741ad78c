"""Tests for the query plan properties that the jobs rely on to scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from spark_digest import digest, summarize
from spark_digest.operators.counting import count_lemmas
from spark_digest.plans import lookups
from spark_digest.plans.lineage import (
    Stage,
    truncate_lineage,
    get_checkpoint_folder,
    stored,
)
from spark_digest.plans.lookups import (
    BROADCAST_LIMIT_SETTING,
    Lookup,
    partial_broadcast_join,
    salted_join,
)
from spark_digest.plans.ordering import quantile_range_filters, top_rows
from spark_digest.sources.tables import TableReader
from tests.building import collect_sorted_rows, make_dataframe


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final AQE physical plan."""

    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the keys are 0 and another third are null."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN int(id % 500) END")
    return spark.range(30_000).select(F.col("id").alias("doc_id"), key.alias("key"))


@pytest.mark.parametrize(
    ("job", "partitions"), [(summarize, 8), (summarize, 2000), (digest, 8)]
)
def test_summarization_scans_and_shuffles_text_once_without_python_udfs(
    tables, final_plan, set_conf, job, partitions
):
    set_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions)
    )
    plan = final_plan(job(tables.read("articles"), tables.model()))
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#\d+\]", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(doc_id", plan)) == 1
    assert not re.search(r"- Exchange (?!hashpartitioning\((doc_id|form|word)#)", plan)
    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("limit", [0, 100_000])
def test_model_over_broadcast_limit_adds_no_extra_scan(
    spark, folder, tables, final_plan, set_conf, limit
):
    expected = collect_sorted_rows(summarize(tables.articles, tables.model()))
    set_conf(BROADCAST_LIMIT_SETTING, str(limit))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = summarize(tables.read("articles"), TableReader(spark, folder).model())
    plan = final_plan(actual)
    assert len(re.findall(r"FileScan parquet \[doc_id#\d+L,text#\d+\]", plan)) == 1
    assert len(re.findall(r"- Exchange hashpartitioning\(doc_id", plan)) == 2
    assert collect_sorted_rows(actual) == expected


def test_partial_broadcast_join_shuffles_only_rare_keys_once_per_document(
    spark, set_conf, monkeypatch
):
    shuffled_keys = []
    original_join = lookups.shuffle_join

    def spy_shuffle_join(df, *args):
        shuffled_keys.extend(collect_sorted_rows(df, "doc_id", "key"))
        return original_join(df, *args)

    monkeypatch.setattr(lookups, "shuffle_join", spy_shuffle_join)
    set_conf(BROADCAST_LIMIT_SETTING, "2560")
    key_expr = "if(id % 3 = 0, 0, id % 50) AS key"
    df = spark.range(3000).selectExpr("id div 300 AS doc_id", key_expr, "id")
    lookup_df = spark.range(40).selectExpr("id AS key", "id AS rarity")
    actual = partial_broadcast_join(df, lookup_df, ["key"], "rarity", ["doc_id"])
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        df.join(lookup_df, "key"), *actual.columns
    )
    assert shuffled_keys == [
        (doc_id, key) for doc_id in range(10) for key in range(10, 50)
    ]


def test_training_shuffles_only_counts(tables, final_plan):
    plan = final_plan(count_lemmas(tables.read("articles"), tables.lexicon))
    assert re.findall(r"- Exchange hashpartitioning\((\w+)", plan) == ["lemma"]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_join_matches_standard_join(spark, skewed, how, is_small):
    lookup_df = spark.range(0, 400, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    actual = Lookup(lookup_df, ["key"], is_small).join_to(skewed, how)
    expected = skewed.join(lookup_df, "key", how)
    assert sorted(actual.columns) == sorted(expected.columns)
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    lookup_df = spark.range(500).toDF("key")
    joined = salted_join(skewed, lookup_df, ["key"], "left", spread_by=["doc_id"])
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            joined.groupBy(F.spark_partition_id().alias("p")).count()
        )
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 6


def test_lookup_is_broadcast_only_within_size_limit(spark, set_conf):
    set_conf(BROADCAST_LIMIT_SETTING, "10000")
    assert Lookup.measured(
        make_dataframe(spark, "word string", [("a",)] * 10), ["word"]
    ).is_small
    assert not Lookup.measured(
        make_dataframe(spark, "word string", [("a",)] * 1000), ["word"]
    ).is_small
    assert not Lookup.measured(
        make_dataframe(spark, "word string", [("a" * 10_000,)]), ["word"]
    ).is_small


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_rows_handles_skewed_groups(skewed, limit):
    actual = top_rows(skewed, [F.desc("doc_id")], limit, by=["key"]).where(
        "key IS NULL"
    )
    expected = list(enumerate(range(29_999, 0, -3), start=1))[:limit]
    assert collect_sorted_rows(actual, "rank", "doc_id") == expected


def test_top_rows_applies_group_limit_before_shuffle(skewed, final_plan):
    plan = final_plan(top_rows(skewed, ["doc_id"], 10, by=["key"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "ids", [[1, 2], [-(2**63), 2**63 - 1], [2**62 + 1, 2**62 + 2], range(100)]
)
def test_quantile_ranges_cover_every_row_once(spark, ids):
    df = make_dataframe(spark, "id bigint", [(i,) for i in ids])
    chunks = [
        collect_sorted_rows(df.where(predicate))
        for predicate in quantile_range_filters(df, F.col("id"), 2)
    ]
    assert [len(chunk) for chunk in chunks] == [len(ids) // 2] * 2
    assert chunks[0] + chunks[1] == collect_sorted_rows(df)


def test_truncate_lineage_writes_to_checkpoint_folder(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_checkpoint_folder(spark)).glob("*/rdd-*"))

    checkpoints_before = list_checkpoints()
    assert truncate_lineage(spark.range(3)).count() == 3
    assert len(list_checkpoints() - checkpoints_before) == 1


def test_stage_build_cleans_up_intermediate_stages(spark):
    def list_stage_paths() -> set[str]:
        return set(map(str, Path(get_checkpoint_folder(spark)).glob("stage-*")))

    paths_before = list_stage_paths()
    stage = Stage.build(
        lambda: stored(Stage.build(lambda: stored(spark.range(3))).rows)
    )
    assert (
        list_stage_paths() - paths_before == {stage.folder.path}
        and stage.rows.count() == 3
    )


def test_cluster_requires_explicit_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
