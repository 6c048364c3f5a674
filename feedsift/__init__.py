"""feedsift: triage free-text website survey feedback with Spark.

The package cleans survey exports, joins page paths to content metadata,
combines hand-coded training sets, trains and applies a boosted
decision-stump classifier, redacts personal data from comments and
produces audit and monitoring tables. Every job is a DataFrame plan that
runs on a Spark cluster; nothing routes whole tables through the driver.
"""

__version__ = "0.1.0"
