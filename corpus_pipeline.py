"""From raw documents to packed training sequences.

``STAGES`` lists (name, function).  Each function takes the session, the documents
that the stage before it kept, and the folder of the corpus tables.  ``run`` applies
them in order and writes each stage's result, so a run that goes on in the folder of a
failed one repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import mixing, packing, quality, queries, simhash, substrings
from eventide.llm.common import table
from eventide.plans.common import written_once
from eventide.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=2)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out text that an earlier document has too."""
    return substrings.without_repeats(docs)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so often that other domains have at most their target shares next
    to all good text."""
    return mixing.mix(docs, queries.labelled_domains(spark, sf_dir), queries.DOMAIN_WEIGHTS, whole="good")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs, queries.tokenizer_file(), window=2048)


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicates), ("repeated text", repeated_text),
          ("target mixture", target_mixture), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Each stage's result is written to ``work``, by default a new folder.  With the folder
    of a run that was stopped, the stages it had finished are read, not computed again."""
    work, docs = work or new_work_dir(spark, "corpus_pipeline"), table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = written_once(spark, work, name.replace(" ", "-"), lambda path: stage(spark, docs, sf_dir).write.parquet(path))
        docs = spark.read.parquet(path)
    return docs
