"""Tests for physical plan properties that determine job scalability."""

from __future__ import annotations

import re
from unittest.mock import Mock

from pyspark.sql import DataFrame

from leadcast import hit_features, load_model, predict
from leadcast.features import queries as features
from leadcast.features import rates
from leadcast.features.hits import dedupe_hits, item_hits
from leadcast.models import queries as models
from leadcast.operators import cooccurrence, sequences
from leadcast.reports import queries as reports
from leadcast.sources.drop_folder import unpack_envelopes
from leadcast.sources.tables import read_history, read_table
from tests.support import data_dir, hit, hits_table


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_families_share_one_column_pruned_scan_and_one_shuffle(spark, monkeypatch):
    materialize_spy = Mock(wraps=rates.materialize)
    monkeypatch.setattr(rates, "materialize", materialize_spy)
    result_df = hit_features(read_table(spark, data_dir("sf0.01"), "hits"))
    assert "hit_page_path" not in get_physical_plan(result_df)
    (plan,) = [get_physical_plan(*call.args) for call in materialize_spy.call_args_list]
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<session_id:string,hit_page_path:string,event_action:string>"
    ]
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_session_features_shuffles_sessions_labels_and_rates_once_each(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(features.session_features(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 3


def test_rates_are_densified_after_last_shuffle(spark, as_if_large):
    plan = get_physical_plan(features.densify_rates(spark, data_dir("sf0.001")))
    post_shuffle, pre_shuffle = plan.split("Exchange", 1)
    assert "rate_values" in post_shuffle and "rate_values" not in pre_shuffle
    enrichment_plan = get_physical_plan(
        features.enrich_sessions(spark, data_dir("sf0.001"))
    )
    assert not re.search(r"hashpartitioning\([^)]*(array|cells)", enrichment_plan)


def test_pre_action_partition_count_scales_with_hit_count(spark, monkeypatch):
    hits_df = read_table(spark, data_dir("sf0.001"), "hits")
    materialize_spy = Mock(wraps=rates.materialize)
    monkeypatch.setattr(rates, "materialize", materialize_spy)
    monkeypatch.setattr(rates, "_HITS_PER_TASK", (hits_df.count() // 13 + 1,) * 2)
    plan = get_physical_plan(rates.pre_action_features(hits_df)) + get_physical_plan(
        *materialize_spy.call_args.args
    )
    assert len(re.findall(r", 13\), REPARTITION_BY_NUM", plan)) == 5
    assert plan.count("SortMergeJoin") == 2


def test_labelled_sessions_are_sliced_in_one_shuffle(spark, as_if_large, monkeypatch):
    materialize_spy = Mock(wraps=sequences.materialize)
    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    plan = get_physical_plan(
        models.ordered_target_statistics(spark, data_dir("sf0.001"))
    )
    upstream_plan = get_physical_plan(*materialize_spy.call_args.args)
    assert (
        re.findall(r"Exchange (\w+\([a-z_]+)", upstream_plan)
        == ["hashpartitioning(session_id"] * 2
    )
    assert plan.count("Exchange") == 1 + plan.count(
        "Exchange hashpartitioning(feature_name"
    )


def test_dedupe_hits_partitions_by_session_unless_skewed(spark, as_if_large):
    human_hits = [hit(f"s{n // 5}", item=f"ab/{n}") for n in range(50)]
    deduped_df = dedupe_hits(hits_table(spark, human_hits))
    assert get_physical_plan(deduped_df).count("Exchange") == 1
    assert (
        deduped_df.selectExpr("session_id", "spark_partition_id()").distinct().count()
        == 10
    )

    bot_hits = [hit("robot", item=f"ab/{n % 40}", hit_number=1) for n in range(200)]
    deduped_df = dedupe_hits(hits_table(spark, human_hits + bot_hits))
    assert re.search(
        r"Exchange .*hit_page_path.*\n.*partial_min", get_physical_plan(deduped_df)
    )
    session_partitions = deduped_df.selectExpr(
        "session_id", "spark_partition_id()"
    ).collect()
    assert (
        len({pid for session_id, pid in session_partitions if session_id == "robot"})
        > 4
    )


def test_count_item_pairs_splits_large_baskets_across_rows(spark, monkeypatch):
    materialize_spy = Mock(wraps=cooccurrence.materialize)
    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    entries_df = spark.range(1000).selectExpr("0 AS basket", "string(id) AS item")
    plan = get_physical_plan(
        cooccurrence.count_item_pairs(
            entries_df, "basket", 1000, 1000, items_per_block=20
        )
    )
    assert (
        materialize_spy.call_args.args[0].selectExpr("max(size(items))").first()[0] < 40
    )
    assert "collect_list(item" not in plan


def test_scoring_is_single_jvm_projection_outside_whole_stage_codegen(spark):
    input_dir = data_dir("sf0.001")
    scored_df = predict(*read_history(spark, input_dir), load_model(spark, input_dir))
    plan = get_physical_plan(
        scored_df.where("prediction = 1").select("session_id", "score")
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    (scoring_node,) = [line for line in plan.splitlines() if "round((" in line]
    assert scoring_node.lstrip(" :+-").startswith("Project")


def test_expensive_parsing_is_not_repeated_in_filters(spark):
    input_dir = data_dir("sf0.001")
    assert (
        get_physical_plan(item_hits(read_table(spark, input_dir, "hits"))).count(
            "regexp_extract_all"
        )
        == 1
    )
    files_df = read_table(spark, input_dir, "daily_files")
    assert get_physical_plan(unpack_envelopes(files_df)).count("from_json") == 1


def test_top_leads_limits_before_shuffle_and_prunes_urls(spark):
    plan = get_physical_plan(reports.top_leads_per_day(spark, data_dir("sf0.001")))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)
    assert "hit_page_path" not in plan
    assert "PushedFilters: [In(event_action" in plan
