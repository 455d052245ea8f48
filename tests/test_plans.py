"""Physical plans of the batch queries: the shapes the library relies on at scale."""

from __future__ import annotations

import pytest

from cinerate.plans import analysis, audits, evaluation, modeling


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deduplication_combines_before_the_shuffle(spark, small):
    plan = physical(audits.deduplicate_ratings(spark, small))
    partial = plan.index("partial_max")
    exchange = plan.index("Exchange hashpartitioning(user_id")
    assert partial > exchange  # the partial aggregate sits below (printed after) the exchange


def test_top_k_per_group_limits_before_the_shuffle(spark, small):
    plan = physical(analysis.top_movies_per_genre(spark, small))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = physical(analysis.top_occupations(spark, small))
    assert "ReadSchema: struct<user_id:bigint,occupation:int>" in plan


def test_dimensions_are_broadcast_only_under_the_size_threshold(spark, small):
    # With the automatic threshold off, as for dimensions too large to ship, no join of the
    # star may be a broadcast: nothing forces one.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (audits.clean_join_ratings, modeling.build_feature_table,
                   analysis.top_genres):
            plan = physical(fn(spark, small))
            assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_no_task_gets_all_ratings_of_the_blockbuster(spark, small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (modeling.build_feature_table, evaluation.apply_threshold):
            assert "Exchange hashpartitioning(movie_id" in (plan := physical(fn(spark, small)))
            assert any("_part" in line for line in plan.splitlines() if "Exchange hashpartitioning(movie_id" in line)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_blockbuster_ratings_are_combined_before_they_meet(spark, small):
    # The per-movie sums need a shuffle of their own, after rows were combined within each task.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (modeling.build_feature_table, evaluation.apply_threshold):
            lines = physical(fn(spark, small)).splitlines()
            final = [n for n, line in enumerate(lines) if "Aggregate(keys=[movie_id" in line and "partial_" not in line]
            assert final and all("Exchange hashpartitioning(movie_id" in "".join(lines[n + 1:n + 3]) for n in final)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
