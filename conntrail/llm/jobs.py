"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conntrail.llm import (
    collocations, fingerprints, main_text, mixing, neighbours, packing, personal_data, quality, repeated_lines, repeated_passages,
    secret_scan, similarity_join, whitening,
)
from conntrail.llm.text_spans import count_kind, join_spans
from conntrail.storage import materialize


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _span_report(key: str, base: Column, every: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts per kind, a digest of the base spans and the list of all spans."""
    return [
        F.col(key), *(count_kind(base, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(every).alias("spans"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    documents = _table(spark, data_dir, "documents")
    ledger = materialize(secret_scan.scan_unseen(documents), "secret-ledger")
    found = secret_scan.join_findings(documents, ledger)
    base = F.filter("_spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(_span_report("doc_id", base, F.col("_spans"), ("assign", "access", "hex")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card, phone and other personal numbers."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    return found.select(_span_report("doc_id", F.col("fixed"), F.concat("fixed", "contextual"), personal_data.KINDS))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    documents = _table(spark, data_dir, "documents")
    sized = documents.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.taken_words(sized).drop("source").withColumnRenamed("key", "doc_id")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-overwritten version, with their likeness.

    The edited text has its second half replaced by the start of the next
    document. It should stay more alike than the next document itself.
    """
    found = fingerprints.compare_edited(_table(spark, data_dir, "documents"))
    own, changed, following = (F.col(c) for c in ("own", "changed", "following"))
    return found.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(changed).alias("edited_fingerprint"),
        fingerprints.likeness(own, changed).alias("near_edited"), fingerprints.likeness(own, following).alias("near_next"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.tokenize(_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return packing.pack(pieces).withColumnRenamed("key", "doc_id")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 on three-word shingles."""
    return similarity_join.near_duplicate_groups(_table(spark, data_dir, "documents"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled good and harmless."""
    return _table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id")


def rejected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled poor or toxic."""
    return _table(spark, data_dir, "labels").filter("quality = 0 OR toxic = 1").select("doc_id")


def accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the language model accepts, with their perplexity and its limit."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    judged = quality.judge(
        documents, trusted_documents(spark, data_dir), rejected_documents(spark, data_dir), keep=["doc_id", "lang"])
    return judged.filter("_accepted").select("doc_id", "lang", F.col("_perplexity").alias("perplexity"), F.col("_limit").alias("limit"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds, and how much was cut."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeats(documents).withColumnRenamed("_removed", "removed_bytes")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract(pages, main_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("long"))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because others share them, and a digest of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the 16 leading principal components, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))
