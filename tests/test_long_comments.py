from pyspark.sql import functions as F

from feedsift.functions.pii import scrub
from feedsift.functions.values import clean_comment


def test_very_long_address_is_redacted(spark):
    # A made-up address with 20,000 dotted labels.
    df = spark.createDataFrame([("see x@" + "ab." * 20_000 + "c now",)], "t string")
    assert df.select(scrub(F.col("t"))).first()[0] == "see {{EMAIL}} now"


def test_comments_keep_other_control_characters(spark):
    df = spark.createDataFrame([(" \t\r\nfine\x0b ",), ("\x0c",), (" \n",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_comment(F.col("t"))).collect()] == ["fine\x0b", "\x0c", "none", "none"]
