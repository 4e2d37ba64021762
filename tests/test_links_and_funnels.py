"""Products bought together, conversion funnels, rejected messages and linked accounts."""

import pytest
from clickhaven.operators.cleaning import clean_events
from clickhaven.plans import customers
from clickhaven.streaming import jobs
from clickhaven.sources import sinks


def test_sessions_meet_their_carts_once(spark, sf001):
    plan = customers.conversion_funnel(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_console_shows_a_stream(spark, sf001):
    query = sinks.console_sink(jobs._stream(spark, sf001, "product_views").limit(3), "append")
    query.processAllAvailable()
    query.stop()
    assert query.exception() is None and query.lastProgress is not None
