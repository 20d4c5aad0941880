"""Corpus jobs: each applies one operator to a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.decontaminate import find_leaks
from orderstar.llm.language_id import identify_languages, train_language_model
from orderstar.llm.mixing import document_sizes, mixing_plan, with_copies
from orderstar.llm.ngram_join import similar_documents
from orderstar.llm.quality import judge_quality, language_references
from orderstar.llm.ranked_search import ranked_search
from orderstar.llm.repeats import remove_repeats
from orderstar.llm.secret_scan import BASE_KINDS, scan_secrets
from orderstar.llm.storage import written
from orderstar.llm.text_likelihood import text_likelihood, train_pair_model
from orderstar.llm.token_files import read_token_files, token_checksums, write_token_files
from orderstar.llm.toxicity import id_remainder, score_toxicity, train_toxicity_model
from orderstar.llm.warc import read_archives, write_archives
from orderstar.session import new_run_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle-set size and near-duplicate component of every document (five words, similarity 0.8)."""
    return similar_documents(_read(spark, folder, "documents"), n=5, percent=80)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out third."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = id_remainder("doc_id", 3) == 1
    known = labels.where(~held_out)
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.05
    model = train_toxicity_model(docs.where(~held_out), known.where("toxic = 1"), min(max(prior, 0.001), 0.5))
    return (score_toxicity(docs, model).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out fifth."""
    docs = _read(spark, folder, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once 20-word windows that start earlier elsewhere are cut."""
    return remove_repeats(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document against the corpus's own languages."""
    docs = _read(spark, folder, "documents")
    return judge_quality(docs, language_references(docs))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as the written archives hold it: response or revisit, size and digest."""
    run = new_run_dir(spark, "archives")
    manifest = write_archives(_read(spark, folder, "pages"), run)
    return read_archives(manifest, run).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the files written."""
    return tokenized(spark, _read(spark, folder, "documents"))


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to a new run folder and describe what they hold."""
    run = new_run_dir(spark, "tokens")
    files = write_token_files(docs, run, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_checksums(read_token_files(files, run))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix of all sources takes from every document."""
    sizes = written(document_sizes(_read(spark, folder, "documents")), new_run_dir(spark, "mix"), "sizes")
    return with_copies(sizes, mixing_plan(sizes), "source", "place").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the secrets in every document."""
    found = scan_secrets(_read(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in BASE_KINDS]))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that appear in documents, with place and similarity."""
    return find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark")).drop("row")


def log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a word-pair model of the documents outside the held-out seventh."""
    docs = _read(spark, folder, "documents")
    model = train_pair_model(docs.where(id_remainder("doc_id", 7) != 2))
    return text_likelihood(docs, model, F.col("doc_id")).select(
        F.col("kept").alias("doc_id"), (id_remainder("kept", 7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)
