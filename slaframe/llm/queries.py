"""Each corpus operator applied to its whole table, as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slaframe.llm import decontaminate, language_model, languages, mixture, neighbours, packing, personal_data, phrases, quality, repeated_passages, secrets, similar_texts, whitening


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold in four is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.train_languages(docs.where(_fold(4) != 2))
    predicted = languages.predict_languages(docs, model)
    return predicted.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three general kinds, and all spans found."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    of_kind = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    general = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(secrets.span_text(general), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector, among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", neighbours.quantised(F.col("embedding")).alias("vector"))
    return neighbours.top_neighbours(vectors, F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = decontaminate.find_benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    n_hit = decontaminate.hit_words()
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mixture.mix_sources(_table(spark, tables_dir, "documents"), ["doc_id"]).select("row.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a document is noise or abuse, and whether it is accepted."""
    docs = _table(spark, tables_dir, "documents")
    scorers = quality.train_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, scorers, ["doc_id"]).select("row.doc_id", "noise", "abuse", "accepted")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the proven formats, and all spans found."""
    docs = _table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_trees(docs), ["doc_id"])
    of_kind = lambda kind: F.size(F.filter("proven", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "row.doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(secrets.span_text(F.col("proven")), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts.link_similar(_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model; one fold in seven is held out of training."""
    scored = language_model.score_texts(_table(spark, tables_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its sixteen leading components, decorrelated and at unit variance."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", whitening.fixed_point(F.col("embedding"), 64, 1_000_000).alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most telling phrases of two or three words in every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), tokenizer_file)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
