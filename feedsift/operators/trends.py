"""What comments are about, and where their number rises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.pii import MARKERS, scrub
from feedsift.schema import COMMENT_COLUMNS

_WORD = r"[\p{L}\p{M}]+"


def comment_words(cols=COMMENT_COLUMNS) -> Column:
    """The distinct lower-cased words of a cleaned response's comments, without personal data and its markers."""
    words = []
    for c in cols:
        text = reduce(lambda t, marker: F.replace(t, F.lit(marker), F.lit(" ")), MARKERS, scrub(F.col(c)))
        found = F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)
        words.append(F.when(F.col(c) != "none", found).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.concat(*words))


def distinctive_words(responses: DataFrame, by: str = "section", top: int = 20) -> DataFrame:
    """The ``top`` words of each group that a larger share of its respondents uses than of all others.

    With r users in a group of s rows, w users among all n rows, the shares
    differ by (r*n - w*s) / (s*(n - s)). Within a group only the numerator
    varies, so whole numbers rank the words exactly. NULL is a group too.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    used = responses.select(by, F.explode(comment_words()).alias("word")).groupBy(by, "word").agg(F.count(F.lit(1)).alias("respondents"))
    rows = responses.groupBy(F.col(by).alias("_by")).agg(F.count(F.lit(1)).alias("_rows"))
    rows = rows.withColumn("_all", F.sum("_rows").over(Window.partitionBy(F.lit(0))))  # one row per group
    everywhere = used.groupBy(F.col("word").alias("_word")).agg(F.sum("respondents").alias("_users"))
    joined = used.join(everywhere, F.col("word") == F.col("_word")).join(rows, F.col(by).eqNullSafe(F.col("_by")))
    lead = F.when(F.col("_rows") == F.col("_all"), exact("respondents")).otherwise(
        exact("respondents") * exact("_all") - exact("_users") * exact("_rows"))
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("_lead"), "word"))
    kept = joined.withColumn("_lead", lead).where(F.col("_lead") > 0).withColumn("word_rank", rank).where(F.col("word_rank") <= top)
    elsewhere = F.try_divide((F.col("_users") - F.col("respondents")).cast("double"), F.col("_all") - F.col("_rows"))
    return kept.select(by, "word_rank", "word", "respondents", (F.col("respondents") / F.col("_rows")).alias("share"),
                       F.coalesce(elsewhere, F.lit(0.0)).alias("share_elsewhere"))


def weekly_rise(responses: DataFrame, weeks: int = 4) -> DataFrame:
    """Rows per page and week beside the number that the page's share of the ``weeks`` before would lead to.

    The weeks before are calendar weeks, whether or not they have rows. A
    page new in them is expected to have none; without any rows at all there
    is no expectation.
    """
    monday = F.to_date(F.date_trunc("week", "start_date"))
    dated = responses.where(F.col("page").isNotNull() & F.col("start_date").isNotNull())
    number = F.floor(F.date_diff("week_start", F.lit("1970-01-05")) / 7)
    pages = dated.groupBy("page", monday.alias("week_start")).agg(F.count(F.lit(1)).alias("responses")).withColumn("_week", number)
    before = lambda *by: Window.partitionBy(*by).orderBy("_week").rangeBetween(-weeks, -1)
    totals = pages.groupBy("_week").agg(F.sum("responses").alias("_total"))  # one row per week
    totals = totals.withColumn("_total_before", F.sum("_total").over(before(F.lit(0))))
    counted = pages.withColumn("_before", F.coalesce(F.sum("responses").over(before("page")), F.lit(0))).join(totals, "_week")
    return counted.select("page", "week_start", "responses",
                          F.try_divide((F.col("_total") * F.col("_before")).cast("double"), F.col("_total_before")).alias("expected"))
