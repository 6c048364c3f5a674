"""Jobs from CSV files to CSV files, on a few downloads written by hand. All answers are made up."""

import csv
import datetime

import pytest
from pyspark.sql import functions as F
from feedsift.operators.classifier import OkClassifier
from feedsift.operators.features import train_test_split
from feedsift.plans import training
from feedsift.schema import CLEANED_COLUMNS, RAW_COLUMNS

HEADER = [c for c in RAW_COLUMNS if c != "file_id"]
PAY = "https://www.portal.example/pay/fine/"


def line(user, why="", further="", code=""):
    return [user, "05/03/2026 10:00:00", "05/03/2026 10:01:00", "Completed", PAY, "", "Mobile", why, "", "", further, code]


FILES = {
    "export-7.csv": [line("1", ' say "hi",\r\nplease ', code="ok"), line("1", "none"), line("2.0", "mail jo@mail.example"),
                     line("x", "call 020 7946 0018"), line("3")],
    "export-8.csv": [line("1", "again"), line("4", "typed {{ by hand", "  \t")],
    "export-9.csv": [line("Respondent ID", "heading"), line("5", "lost")],
}


@pytest.fixture(scope="module")
def tables(spark):
    day = datetime.datetime(2026, 3, 10)
    pages = spark.createDataFrame([("/pay/fine", "pay", "courts", day)], "page string, section string, org string, updated_at timestamp_ntz")
    return pages, spark.createDataFrame([], "rule_id long, match_prefix string, replacement string")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("downloads")
    for name, rows in FILES.items():
        with open(folder / name, "w", encoding="utf-8", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows([[*HEADER, "code1"], *rows])
    return str(folder)


def test_training_needs_the_cleaned_table_only(spark, scratch, monkeypatch):
    # Made-up comments: long ones are ok.
    monkeypatch.setattr(training, "ROUNDS", 5)
    codes = ["ok", "other", None, "OK"]
    rows = [(i // 2, 1, "word " * (9 if i // 2 % 4 == 0 else 1), codes[i // 2 % 4]) for i in range(400)]
    table = spark.createDataFrame(rows, "respondent_id long, file_id long, comment_why_you_came string, code1 string")
    others = [c for c in CLEANED_COLUMNS if c not in table.columns]
    table = table.withColumns({c: F.lit("none" if "comment" in c else None).cast("timestamp_ntz" if "_date" in c else "string") for c in others})
    held = training.train_from_table(table, f"{scratch}/model")
    split = train_test_split(table, 0.2, 42).where("is_test and code1 is not null")
    want = sorted((r["respondent_id"], int(r["code1"] == "ok")) for r in split.collect())
    assert want and sorted((r["respondent_id"], r["label"]) for r in held.collect()) == want
    assert held.where("label != prediction").isEmpty()
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/model/classes").collect()} == {("ok", 100), ("other", 100), ("OK", 100)}
    OkClassifier.load(spark, f"{scratch}/model/model")
