"""Helpers for building and checking small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü zé an er in ol".split()
SHORT_WORDS = "the of and a to in is it".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    document id_hash text_hash key count row host path site line lines position removed n_removed first fingerprint
    component_id spans start token_ids keep junk bits words item_id payload name _slice _rank others a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        return (
            rng.choice(SHORT_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.1 else "") for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source[, lang]]) tuples and add the conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, source string, lang string"
    )
    return with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
    )


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in the given columns, or in all columns if none are given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_documents_intact(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert set(
        count_values(result_df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))
    ) <= {tuple(CONFLICTING_COLUMNS)}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
