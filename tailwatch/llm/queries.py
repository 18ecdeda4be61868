"""Queries that run each operator on a directory of tables, replacing large outputs with hashes."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.errors import ConfigError
from tailwatch.llm.decontamination import find_contamination
from tailwatch.llm.exact_dedup import find_exact_duplicates, longest_first
from tailwatch.llm.language_id import fit_language_model, identify_languages
from tailwatch.llm.licence_scan import scan_licences
from tailwatch.llm.near_dedup import find_near_duplicates
from tailwatch.llm.sharding import ShardedTable, reshard, text_size
from tailwatch.llm.substring_dedup import remove_duplicate_substrings
from tailwatch.llm.tokenization import Vocabulary, encode
from tailwatch.llm.toxicity import fit_toxicity_model, score_toxicity
from tailwatch.sources.scratch import scratch_path

_N_SHARDS = 40
_RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> Vocabulary:
    """Load the byte-level BPE vocabulary from `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigError(f"set TOKENIZER_DIR to the folder that holds {_RANK_FILE}")
    return Vocabulary(spark, f"{folder}/{_RANK_FILE}")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `n_folds` is `fold`. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 40 shards balanced by bytes and return each row's location."""
    source = ShardedTable.from_parquet(spark, f"{data_dir}/documents.parquet")
    resharded, _ = reshard(source, [1] * _N_SHARDS, scratch_path(spark, "shards"))
    return resharded.rows().select(
        "row.doc_id",
        text_size(F.col("row")).alias("size"),
        F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows that occur earlier in the corpus and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), starts AS (
    SELECT doc_id, words, unnest(range(1, len(words) - 18)) AS start FROM texts
), repeats AS (
    SELECT doc_id, start FROM starts
    QUALIFY row_number() OVER (
        PARTITION BY array_to_string(words[start:start + 19], ' ') ORDER BY doc_id, start) > 1
), removed AS (
    SELECT doc_id, list(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(places), 0) AS n_removed,
    sha256(coalesce(array_to_string(list_filter(words,
        lambda word, place: NOT list_contains(coalesce(places, []), place)), ' '), ''))
        AS kept_sha256
FROM texts LEFT JOIN removed USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 13-word windows that match benchmark items."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM texts, widths
          WHERE NOT is_item OR width = least(len(words), 13))
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item,
        unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the IDs of the matching sentences."""
    return scan_licences(read_table(spark, data_dir)).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        "n_unknown",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(5, 0)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    spans = F.transform(
        "sentences", lambda sentence: F.concat_ws(":", sentence.start, sentence.end)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.array_join(spans, ",").alias("sentences"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    duplicates = find_exact_duplicates(
        read_table(spark, data_dir), preference=longest_first
    )
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER best_first = 1 AS kept,
    sha256(content) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
      FROM documents)
WINDOW best_first AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using 5-word shingles and a similarity threshold of 0.8."""
    clusters = find_near_duplicates(read_table(spark, data_dir))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language ID model with 25% of the documents held out, then classify all of them."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, and hash the token IDs and decoded text."""
    docs = read_table(spark, data_dir)
    vocabulary = load_default_vocabulary(spark)
    return encode(docs, vocabulary, packed=True, also_decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
