"""Alerts on personal data and running counts of the streaming jobs. All texts and contact data are made up for the test."""

import os

from pyspark.sql import functions as F

from feedsift.operators import privacy


def alerts(spark, rows):
    texts = spark.createDataFrame(rows, "a string, b string")
    redacted = privacy.scrub_pii(texts.select(F.col("a").alias("a0"), F.col("b").alias("b0"), "a", "b"), ("a", "b"))
    return redacted.select(privacy.found_markers(("a0", "b0"), ("a", "b")).alias("markers")).where(F.size("markers") > 0)


def test_markers_are_sorted_and_distinct(spark):
    rows = [("write to x@example.org", "10.0.0.1 or y@example.org"), ("{{EMAIL}} 10.0.0.1", None), (None, "{{IP}}"), ("none", "none")]
    assert [r["markers"] for r in alerts(spark, rows).collect()] == [["EMAIL", "IP"], ["IP"]]


def test_each_text_is_redacted_once_for_all_markers(spark):
    def passes(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("@[A-Za-z0-9-]++")

    once = passes(privacy.scrub_pii(spark.createDataFrame([("x", "y")], "a string, b string"), ("a", "b")))
    # Once in the filter and once for the rows that stay.
    assert 0 < passes(alerts(spark, [("x", "y")])) <= 2 * once
