"""Ready-to-run corpus jobs. Each takes a SparkSession and a data directory and returns the full result DataFrame."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import chat
from forecourt.llm.batches import encode_utf8
from forecourt.llm.byte_pairs import BytePairCodec
from forecourt.llm.frames import with_row_index
from forecourt.llm.language_id import identify_languages, train_language_model
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from forecourt.llm.prefix_forest import SearchConfig
from forecourt.llm.quality_classifier import score_quality, train_quality_classifier
from forecourt.llm.quality_rules import apply_rules, calibrate_rules, measure_quality
from forecourt.llm.sharding import assign_shards
from forecourt.llm.tables import read_corpus_table
from forecourt.llm.text_statistics import word_count
from forecourt.llm.vector_search import find_nearest_neighbours
from forecourt.operators.columns import with_computed_column
from forecourt.sources.folders import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by ``build_cyclic_weights``, with the corpus word count as budget and at most three epochs each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    mixed = mix_sources(doc_sizes, build_cyclic_weights(doc_sizes), F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard documents by consistent hashing of their text, with shard row counts differing by at most one.

    ``law`` names the balancing criterion. ``grown_shard`` is null because, with bounded loads, the key alone does
    not determine the shard.
    """
    text_bytes = encode_utf8(F.col("text"))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    return assign_shards(materialize(docs), n_shards, key="text_hash").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def find_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Transitively group documents whose shingle sets (four-word by default) have Jaccard similarity >= 0.8."""
    return group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words)
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus, returning the remaining text and the removed line ranges."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id", "text", "n_removed_lines", "removed_runs"
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the training split and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out()
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by ``query_every``, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % query_every == 0),
        embeddings,
        SearchConfig(k),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", held_out()
    )
    model = train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate per-language quality rules on the labels and return each document's metrics and filter result."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = materialize(measure_quality(docs).drop("text"))
    results = apply_rules(
        metrics, calibrate_rules(metrics, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "leniency", "broken_rules"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return its token count with digests of the ids and of the decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenized = docs.select(
        "doc_id",
        load_default_codec(tokenizer_dir).round_trip(F.col("text")).alias("coded"),
    )
    return tokenized.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def audit_chats(turns: DataFrame) -> DataFrame:
    """Format conversations, then checksum the turns and loss-span text recovered from the formatted output alone.

    SHA-256 cannot be computed by partial aggregation, so unlike formatting, this audit collects each conversation
    into a single row.
    """
    parts = chat.format_chats(turns)
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part_struct = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        "text",
        F.array_join(
            chat.extract_loss_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("trained"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(part_struct)).alias("parts"),
    )
    text, loss_text = (
        F.array_join(F.col("parts")[name], "") for name in ("text", "trained")
    )
    return with_computed_column(conversations, "turns", chat.parse_chat(text)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def held_out() -> Column:
    """Flag the 25% of ``doc_id`` values held out from training. A null id is not held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources sorted by code point, nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    return sources.select("source", (F.col("number") % 3 + 1).alias("weight"))


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token BPE codec from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    return BytePairCodec.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    )
