"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"

PYTHON_PLAN_NODES = re.compile("Python|Pandas|Arrow|ExistingRDD")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "12 345 !?",
    "  Édge case\x0bÄÖ\x0cİ ΣΑΣ 𝒳😀 é 漢字 \x00 \n\n\nend.\n",
    "it's  they'LL <|endoftext|> 'tis a.\n\nB   c\n d",
    "x" * 3000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate `num_words` random words of one to three syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame from `texts`, using each text's index as its `doc_id`."""
    return create_df(spark, TEXT_SCHEMA, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in (*names, "a.b")])
