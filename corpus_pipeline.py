"""From raw documents to token files, in five stages.

Each stage takes (spark, docs, folder of corpus tables) and returns a DataFrame.
All but the last return the columns they were given; ``run`` writes every result
and reads it back, so a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.llm import jobs
from orderstar.llm.decontaminate import find_leaks, row_key
from orderstar.llm.language_id import UNDETERMINED, has_letter, identify_languages, train_language_model
from orderstar.llm.mixing import document_hash, document_sizes, mixing_plan, with_copies
from orderstar.llm.ngram_join import similar_documents
from orderstar.llm.storage import written
from orderstar.session import new_run_dir


def _whole(docs: DataFrame):
    """All columns of a document in one, out of the way of added names."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")


def keep_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and texts without a letter; give documents without a ``lang`` the language found.

    When no document has a label there is nothing to learn from, and ``lang`` stays null.
    """
    model = train_language_model(docs)
    if not model.members:
        return docs.where(has_letter(F.col("text")))
    found = identify_languages(docs.select(_whole(docs)), model, text_col="whole.text", keep=["whole"]).where(F.col("lang_pred") != UNDETERMINED)
    return found.select(F.col("whole").withField("lang", F.coalesce("whole.lang", "lang_pred")).alias("whole")).select("whole.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group; equal rows count as one."""
    rows = docs.select(_whole(docs), "text", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    heads = similar_documents(rows, id_col="row").where("row = component_id").select("row").distinct()
    return rows.select("row", "whole").join(heads, "row", "left_semi").dropDuplicates(["row"]).select("whole.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("row").distinct()
    return docs.select(_whole(docs), row_key("doc_id", "text").alias("row")).join(leaks, "row", "left_anti").select("whole.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its share of the words."""
    sizes = written(document_sizes(docs), new_run_dir(spark, "mix"), "sizes")
    rows = docs.select(_whole(docs), F.col("source").alias("of"), document_hash("doc_id", "text").alias("place"))
    mixed = with_copies(rows, mixing_plan(sizes), "of", "place")
    return mixed.select("whole", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))).select("whole.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and describe each document's place in them."""
    return jobs.tokenized(spark, docs)


STAGES = [
    ("language identification", keep_language),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the index of the token files."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, sf_dir), folder, f"stage-{step}")
    return docs
