"""The corpus operators with production settings, each over its whole table.

Every function takes the session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (chat, embeddings, html, infilling, interactions, licences, mixing, packing, personal, quality,
                          simhash, substrings, urls)
from eventide.llm.common import table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]
#: Shares of the tokens that a training mixture takes from each domain.
DOMAIN_WEIGHTS = {"good": 0.97, "noisy": 0.02, "toxic": 0.01}


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def labelled_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, domain) from the labels: toxic, noisy (of low quality) or good."""
    return table(spark, tables_dir, "labels").where("quality is not null and toxic is not null").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "noisy").otherwise("good").alias("domain"))


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash fingerprint."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without the text that earlier documents have."""
    return substrings.removal_report(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences next to related ones."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file(), window=2048)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices found in documents."""
    return licences.find_licences(table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked."""
    return urls.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    return quality.verdicts(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embedding vectors."""
    return embeddings.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = table(spark, tables_dir, "pages")
    return html.extract(pages, html.fit_weights(pages))


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a mixture with the wanted domain shares."""
    return mixing.mixture(table(spark, tables_dir, "documents"), labelled_domains(spark, tables_dir), DOMAIN_WEIGHTS)


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the fill-in-the-middle texts of all documents, and of the texts rebuilt from them."""
    made = infilling.fill_in_middle(table(spark, tables_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def filter_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes per language, in every order of the filters."""
    return interactions.interactions(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data.  The counts and the digest are those of
    strict formats; ``spans`` also has what the trees found."""
    docs = table(spark, tables_dir, "documents")
    found = personal.find(docs, personal.fit(docs)).select("doc_id", "personal")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("personal", lambda s: s["sure"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    sure = F.filter("personal", lambda s: s["sure"])
    return found.select("doc_id", *map(count, personal.KINDS),
                        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format ``messages`` (conv_id, turn, role, text) for training and read back
    what each formatted conversation says."""
    return chat.digest(chat.format_conversations(messages.withColumn("parts", chat.text_part(F.col("text")))))
