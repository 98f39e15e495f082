"""Physical-plan checks: shuffles, pruning, pushdown, and no Python evaluation."""

import re

import pytest

from murmur.operators import windows as win
from murmur.plans import history, statuses
from murmur.plans.common import history_posts


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_has_one_shuffle_and_prunes_columns(spark, sf001):
    plan = executed(win.rollup(history_posts(spark, sf001)))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "ReadSchema: struct<line:string>" in plan


def test_status_filters_reach_the_scan(spark, sf001):
    df = statuses.language_filter(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(lang,en\)", plan)
    assert "ReadSchema: struct<id:bigint,lang:string>" in plan


PLAN_JOBS = [
    history.historical_rollup,
    history.top_posts_daily,
    history.approx_top_tokens_daily,
    history.rescore_history,
    statuses.enrich_statuses,
    statuses.keyword_filter,
    statuses.sentiment_score,
    statuses.lexicon_hit_counts,
    statuses.topic_hourly_sentiment,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = executed(job(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)


def test_per_day_top_n_limits_before_the_shuffle(spark, sf001):
    plan = executed(history.top_posts_daily(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_enrichment_reads_and_tokenises_once(spark, sf001):
    posts = statuses.enriched_posts(spark, sf001)
    posts.collect()
    plan = posts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("regexp_extract_all") == 1
    assert "ReusedExchange" in plan
