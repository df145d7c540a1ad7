"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and mix its documents.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame.  ``run`` writes each result as Parquet
and hands it to the next stage, so a lost executor repeats one stage at most.  All stages but the last return
the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slaframe.llm import decontaminate, mixture, personal_data, quality, similar_texts
from slaframe.session import materialize, settle


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject noise and abuse.  Null and empty texts are rejected too."""
    scorers = quality.train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(docs, scorers, docs.columns).where("accepted").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Each row counts on its own, also if it repeats an id; one without an id is kept only if its group has no other.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")))

    def find_copies() -> DataFrame:
        groups = similar_texts.link_similar(rows.select(F.col("key").alias("doc_id"), "row.text"), size=5, percent=80)
        members = materialize(groups.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key"))
        first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
        return members.join(first.select("first.key"), "key", "left_anti").select("key")

    copies = settle(find_copies)
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = decontaminate.find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), docs.columns)
    return found.where(F.size("hits") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars``, where there is one, follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.train_trees(docs), docs.columns)
    clean = found.select("row", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return clean.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: every document it takes words from, with how many; more than its size means repeats.

    The columns that tell this replace input columns of the same name.
    """
    told = ["size", "source_size", "target", "taken"]
    mixed = mixture.mix_sources(docs, [name for name in docs.columns if name not in told])
    return mixed.where("taken > 0").select("row.*", *told)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table.  The result of a stage is deleted once the next one is written."""

    def after(stages: int) -> DataFrame:
        if not stages:
            return spark.read.parquet(f"{tables_dir}/documents.parquet")
        return settle(lambda: STAGES[stages - 1][1](spark, after(stages - 1), tables_dir))

    return after(len(STAGES))
