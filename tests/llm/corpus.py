"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.sources.literals import create_small_dataframe


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def random_words(seed: int, length: int) -> list[str]:
    """Generate random words. Texts from different seeds have no shingles in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
        for _ in range(length)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{i}" if i in edit_indices else word for i, word in enumerate(words)
    ]


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "InArrow"))
