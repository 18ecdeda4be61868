"""Corpus pipeline: filter by language, deduplicate, decontaminate and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing
`documents.parquet` and `benchmark.parquet`. Every stage except the last is a filter that returns
a subset of the rows of `docs`, unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.llm.corpus import Corpus, checkpoint_to_storage, text_or_empty
from tailwatch.llm.decontamination import find_contamination
from tailwatch.llm.exact_dedup import find_exact_duplicates, longest_first
from tailwatch.llm.language_id import fit_language_model, identify_languages
from tailwatch.llm.near_dedup import find_near_duplicates
from tailwatch.llm.queries import load_default_vocabulary, read_table
from tailwatch.llm.tokenization import encode


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The language model is fitted on the nullable `lang` column. If every `lang` is null, there are
    no labels to train on, and all documents containing at least one letter are kept.
    """
    corpus = Corpus(docs, "lang")
    model = fit_language_model(corpus.rows)
    if not model.languages:
        return corpus.result(corpus.rows.where(F.col("text").rlike(r"\p{L}")))
    return corpus.result(
        identify_languages(corpus.rows, model).where(~F.col("ambiguous"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    corpus = Corpus(docs)
    return corpus.result(
        find_exact_duplicates(corpus.rows, preference=longest_first).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    corpus = Corpus(docs)
    return corpus.result(find_near_duplicates(corpus.rows).where("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more. Null texts are kept."""
    corpus = Corpus(docs)
    contamination_df = find_contamination(
        corpus.rows, read_table(spark, sf_dir, "benchmark")
    )
    return corpus.result(contamination_df.where(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` with a round-trip check. Null text counts as empty."""
    encoded_df = encode(
        Corpus(docs).rows, load_default_vocabulary(spark), also_decode=True
    )
    round_trip = F.col("decoded") == text_or_empty().cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result as Parquet to the checkpoint directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
