"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

DATA contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes the full output of the
previous one, and all but the last preserve the columns of `documents`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoofprint.llm.boilerplate import remove_boilerplate
from hoofprint.llm.byte_bpe import encode
from hoofprint.llm.decontamination import drop_contaminated
from hoofprint.llm.documents import read_table
from hoofprint.llm.quality import DEFECT_CONDITIONS, drop_low_quality
from hoofprint.llm.simhash import SimHash, drop_near_duplicates
from hoofprint.llm.text_classifier import train_classifier
from hoofprint.llm.vocabulary import Vocabulary
from hoofprint.scratch import new_scratch_path, materialize_at
from hoofprint.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic. A defect that cannot be learned from the labels drops nothing.

    Null text is treated as empty, and text is never truncated. A document with a probability of exactly 0.5 is kept,
    and tied labels for an id count as defective. Duplicate rows are kept or dropped together. Other columns pass
    through regardless of name, including nulls. Empty input gives empty output.
    """
    return drop_low_quality(
        docs,
        train_classifier(
            docs, read_table(spark, data_dir, "labels"), DEFECT_CONDITIONS
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of lines shared by many sources, and recompute `n_chars`.

    Documents with no remaining lines are dropped. Rows with null text are kept, with a null `n_chars`. Text is never
    truncated, and duplicate rows are rewritten identically. Other columns pass through regardless of name,
    including nulls. Empty input gives empty output.
    """
    return remove_boilerplate(docs, keep_first=True).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Null and blank texts form one cluster, and duplicate rows collapse to one. Text is fingerprinted without
    truncation. Other columns pass through regardless of name, including nulls. Empty input gives empty output.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    Text is never truncated, and duplicate rows are kept or dropped together. Other columns pass through regardless
    of name, including nulls. Empty input gives empty output, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for each row. Null or empty text produces no tokens.

    Text is never truncated. Rows with null or duplicate ids are kept, and other columns are dropped regardless of
    name. Empty input gives empty output.
    """
    return encode(docs, Vocabulary.load()).withColumn(
        "n_tokens", F.size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written below `spark.checkpoint.dir` and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_at(
            new_scratch_path(spark, name), stage(spark, docs, data_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
