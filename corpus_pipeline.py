"""From raw documents to token ids: language filter, line dedup, near-dedup, source mix and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return exactly the ``documents`` columns. Every stage returns an empty result for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.jobs import load_default_codec, build_cyclic_weights
from forecourt.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.mixing import mix_sources, explode_copies
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.tables import read_corpus_table
from forecourt.llm.text_statistics import has_word, word_count
from forecourt.session import build_session
from forecourt.sources.folders import exists, resolve_output_folder, rename

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Set below 0.5 so that documents mixing two known languages are retained.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop those it cannot identify with confidence.

    Documents whose text is null or has no letters are also dropped. Without labelled documents, the result is empty.
    A null ``lang`` is filled with the prediction.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    predictions = identify_languages(docs, train_language_model(docs))
    known_docs = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return known_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first. Update ``n_chars`` and drop documents that lose all their words."""
    is_modified = F.col("n_removed_lines") > 0
    deduplicated = remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        ~is_modified | has_word(F.col("text"))
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduplicated.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% overlap in five-word shingles), keeping the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source's share of words matches its weight. Copies keep their ``doc_id``."""
    mixed = mix_sources(
        docs.select(*DOCUMENT_COLUMNS),
        build_cyclic_weights(docs),
        word_count(F.col("text")),
    )
    return explode_copies(mixed).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether they decode back to it. Null text yields no tokens."""
    encoded = docs.select(
        *DOCUMENT_COLUMNS, load_default_codec().round_trip(F.col("text")).alias("coded")
    )
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "coded.ids AS token_ids",
        "bigint(size(coded.ids)) AS n_tokens",
        "coded.decoded = binary(coalesce(text, '')) AS decodes_to_text",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on ``documents``, writing each result as a Parquet table under ``output`` and reading it back.

    Each table is written to a staging path and renamed once complete. With ``resume``, stages completed in ``output``
    by an earlier run on the same input are skipped. Otherwise they raise ``FileExistsError``; nothing is overwritten.
    """
    output_dir = resolve_output_folder(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output_dir}/{name}"
        if not exists(spark, table_path):
            # Computing this stage makes any existing downstream tables stale, so stop resuming.
            resume = False
            staging_path = f"{output_dir}/_staging_{name}_{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            rename(spark, staging_path, table_path)
        elif not resume:
            raise FileExistsError(f"{table_path} is left from an earlier run.")
        docs = spark.read.parquet(table_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets one table per stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an interrupted run completed",
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data, args.output, args.resume)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
