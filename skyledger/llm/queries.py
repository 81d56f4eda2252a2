"""Named jobs over the text tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe,
    decontamination,
    html_extraction,
    jaccard_join,
    lexical_search,
    line_dedup,
    passage_dedup,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
    toxicity,
)
from skyledger.llm.labels import is_held_out, training_rows

SHARDS = 40
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    tokens = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), tokens)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, dict.fromkeys(range(SHARDS), 1.0))
    grown = sharding.shard_of(F.col("doc_id"), dict.fromkeys(range(SHARDS + 1), 1.0))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other numbers, names or units."""
    return decontamination.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, _tokenizer("byte_bpe_50k.json"))
    n_bytes = F.octet_length(F.coalesce(F.col("text"), F.lit(""))).cast("bigint")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ruled = quality_rules.apply_rules(quality_rules.with_text_statistics(docs), quality_rules.STYLE_RULES)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return ruled.select(
        "doc_id", *quality_rules.STATISTICS, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept")
    )


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many an earlier document already holds, and a digest of the rest."""
    cleaned = line_dedup.drop_known_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return jaccard_join.link_similar_texts(_table(spark, data_dir, "documents"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.ToxicityModel.fit(training_rows(docs, _table(spark, data_dir, "labels"), "toxic", toxicity.MAX_ROWS))
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of good quality, learned from the labelled ones that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels")
    model = quality_classifier.fit_quality(training_rows(docs, labels, "quality", quality_classifier.MAX_ROWS))
    predicted = (F.col("score") >= 0.3).cast("int")
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted.alias("predicted"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(pages, html_extraction.train_labeller(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages that an earlier document holds, and a digest of the rest."""
    cleaned = passage_dedup.drop_known_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the run with most turns, and digests of all runs and the collapsed text."""
    more_turns = F.expr(
        """array_sort(runs, (a, b) -> CASE
            WHEN a.length * b.period != b.length * a.period THEN if(a.length * b.period > b.length * a.period, -1, 1)
            WHEN a.start != b.start THEN if(a.start < b.start, -1, 1)
            ELSE if(a.period < b.period, -1, if(a.period > b.period, 1, 0)) END)"""
    )
    found = periodic_runs.collapse_runs(docs).withColumn("top", F.try_element_at(more_turns, F.lit(1)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
