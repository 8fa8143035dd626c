"""Physical plans: pushdown, pruning, no needless shuffles or Python stages."""

import re

from eventsieve.plans import consumer, landed, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_reaches_the_scan(spark, sf001):
    text = plan(landed.users_created_on_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "LessThan(created_at" in text


def test_daily_counts_read_two_columns_and_aggregate_partially(spark, sf001):
    text = plan(landed.daily_country_counts_for_day(spark, sf001))
    assert "ReadSchema: struct<country:string,created_at:timestamp>" in text
    assert "partial_count" in text


def test_validation_has_no_python_stage_and_no_shuffle(spark, sf001):
    text = plan(consumer.revalidate_landed_users(spark, sf001))
    assert "Exchange" not in text
    assert "Python" not in text
    assert "WholeStageCodegen" in text or text.lstrip().startswith("*(")


def test_decoding_runs_the_python_step_once_and_reads_only_values(spark, sf001):
    for df in (consumer.valid_users(spark, sf001), consumer.invalid_users(spark, sf001), consumer.flow_counts(spark, sf001)):
        text = plan(df)
        assert len(re.findall(r"ArrowEvalPython", text)) == 1
        assert "ReadSchema: struct<value:binary>" in text


def test_topic_audits_combine_before_the_shuffle(spark, sf001):
    for df in (topic.top_message_keys(spark, sf001), topic.producer_retry_duplicates(spark, sf001),
               topic.partition_skew(spark, sf001)):
        text = plan(df)
        assert "partial_count" in text
    assert "TakeOrderedAndProject" in plan(topic.top_message_keys(spark, sf001))


def test_gap_search_orders_time_buckets_not_rows(spark, sf001):
    text = plan(landed.landing_gaps(spark, sf001))
    single = text.index("Exchange SinglePartition")
    assert "partial_max" in text[single:]
