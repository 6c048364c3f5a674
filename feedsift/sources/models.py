"""Saved models of a data folder: every fit is kept, and one of them is current.

A fit is written to a folder of its own and becomes current only by a commit
that names it, made after all its files are written. So a fit stopped half
way leaves the current model as it is, and an older model can be made
current again. The commit also holds a fingerprint of the tables the choice
was made on, which shows when new codes or exports have arrived since.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedsift.sources.commits import Commits
from feedsift.sources.fs import list_files
from feedsift.sources.workspace import checkpoint_root

CHOICE_SCHEMA = "path string, inputs string"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file under ``paths`` is added, removed or written again."""
    files = list_files(spark, *paths)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]}:{found[1]}"


class ModelStore:
    """The saved models of one ``purpose`` for the tables of ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, purpose: str = "ok"):
        digest = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/models/{digest}/{purpose}"
        self.choices = Commits(spark, f"{self.root}/current", CHOICE_SCHEMA)

    def new_path(self) -> str:
        """A fresh folder for one fit."""
        return f"{self.root}/fits/{uuid.uuid4().hex[:12]}"

    def choose(self, path: str, inputs: str) -> None:
        """Make the finished fit at ``path`` current for tables with the fingerprint ``inputs``."""
        choice = self.spark.createDataFrame([(path, inputs)], CHOICE_SCHEMA).coalesce(1)
        self.choices.write(self.choices.last() + 1, choice)

    def current(self, inputs: str | None = None) -> str | None:
        """The current fit; with ``inputs``, only if it was chosen on such tables."""
        last = self.choices.last()
        if not last:
            return None
        choice = self.choices.read(last).first()
        return choice["path"] if inputs in (None, choice["inputs"]) else None

    def previous(self) -> str | None:
        """The fit that was current before the current one."""
        now = self.current()
        for number in reversed(self.choices.numbers()):
            path = self.choices.read(number).first()["path"]
            if path != now:
                return path
        return None
