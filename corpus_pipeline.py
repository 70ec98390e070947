"""A corpus prepared for training in five stages.

Documents of poor quality go, one document of each group of near copies
stays, secrets are masked, sources are mixed to their target weights and the
result is packed into sequences. ``run`` stores every stage and reads it back
for the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.llm import mixing, packing, quality, secret_scan, similarity_join
from conntrail.llm.jobs import rejected_documents, trusted_documents
from conntrail.llm.text_spans import mask_spans
from conntrail.storage import materialize

SECRET = "[secret]"


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that stages look at and ``document`` with the whole row, so that no other name can clash.

    Rows are told apart by ``row``, a number of their content, as ids may repeat or be missing.
    """
    return docs.select("doc_id", "text", "lang", "source", F.xxhash64("doc_id", "source", "text").alias("row"), F.struct("*").alias("document"))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language model of trusted text accepts; those without words stay.

    Without trusted documents, all stay.
    """
    judged = quality.judge(_packed(docs), trusted_documents(spark, sf_dir), rejected_documents(spark, sf_dir), keep=["document"])
    return judged.filter("_accepted").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at 0.8: that with the smallest id.

    Documents without words are no copies of each other; repeated rows are.
    """
    rows = _packed(docs)
    first = similarity_join.first_of_groups(rows.select("row", "doc_id", "text"), "row", "doc_id")
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their text replaced by a mark; NULL texts stay NULL."""
    rows = _packed(docs).select("text", "document")
    ledger = materialize(secret_scan.scan_unseen(rows), "secret-ledger")
    masked = secret_scan.join_findings(rows, ledger).select("document", mask_spans(F.col("text"), F.col("_spans"), SECRET).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return masked.select(*(
        new[name].cast(docs.schema[name].dataType).alias(name) if name in new else F.col("document")[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents as often as the mix of the sources takes them, up to three times.

    Every source keeps near its share of the mix and at least one document;
    documents without words stay once.
    """
    rows = _packed(docs).select("row", "document", "source", mixing.count_words(F.col("text")).alias("size"))
    times = mixing.whole_copies(rows.select("row", "source", "size"), key="row").filter("times > 0")
    taken = rows.select("row", "document").join(times, F.col("row") == F.col("key"))
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 4096 tokens.

    A document without text is one token, its end.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, tokenizer)).withColumnRenamed("key", "doc_id")


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near duplicates", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
