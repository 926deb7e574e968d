"""The corpus operators applied to a folder of tables, each with its production settings.

Every function takes ``(spark, tables_dir)``, works on the whole table and
returns one row per document or page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (bpe, decontaminate, filter_audit, html_text, kneser_ney, line_dedup, repeated_text,
                        secret_scan, simhash, toxicity, warc, whitening)
from tarmac.llm.tables import read_table, saved
from tarmac.session import new_run_dir


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read every record back through the index."""
    folder = new_run_dir(spark, "warc")
    index = saved(warc.write_archives(read_table(spark, tables_dir, "pages"), folder), "warc-index")
    return warc.resolve_revisits(saved(warc.read_records(index, folder), "warc-records"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, decode the tokens again, and give digests of both."""
    path = tokenizer_file()
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), path)
    return token_digests(bpe.decode_documents(encoded, path))


def token_digests(decoded: DataFrame) -> DataFrame:
    """Token counts, and SHA-256 digests of the ids (decimal, joined by commas) and the decoded text."""
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand on many sources."""
    return line_dedup.remove_boilerplate(read_table(spark, tables_dir, "documents"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held = kneser_ney.held_out(F.col("doc_id"))
    model = kneser_ney.train(docs.where(~held))
    return kneser_ney.score(docs, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text when strings of 50 bytes that earlier documents have are removed."""
    return repeated_text.remove_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return decontaminate.contaminated(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    trees = html_text.fit_trees(html_text.training_elements(spark))
    return html_text.extract_text(read_table(spark, tables_dir, "pages"), trees) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest whitened components of every embedding."""
    return whitening.whiten_embeddings(read_table(spark, tables_dir, "embeddings"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "labels"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held = toxicity.held_out(F.col("doc_id"))
    network = toxicity.fit(docs.where(~held), read_table(spark, tables_dir, "labels"))
    return toxicity.score_documents(docs, network).select(
        "doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "lang", "toxic")
