"""Predefined queries, each applying one corpus operator with production settings to a full table of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    char_length,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tollbook.llm.batches import sanitize_text
from tollbook.llm.html.extraction import extract_main_text, fit_labeller
from tollbook.llm.jaccard import near_duplicate_groups
from tollbook.llm.mixing import sample_copy_counts, round_robin_weights, word_count
from tollbook.llm.neighbours import build_index, search
from tollbook.llm.packing import pack_sequences, tokenize_and_split
from tollbook.llm.pretokens import read_tokenizer
from tollbook.llm.quality import classify_quality
from tollbook.llm.samples import is_held_out, training_labels
from tollbook.llm.sharding import assign_shards, exact_match_edges
from tollbook.llm.token_counts import count_tokens
from tollbook.llm.toxicity import fit_toxicity, score_toxicity
from tollbook.sources.dataset import read_table
from tollbook.workspace import checkpoint

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 512
QUERY_ID_STRIDE = 20
NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return read_table(spark, data_dir, "documents")


def labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read the training labels from `label_col`."""
    return training_labels(read_table(spark, data_dir, "labels"), label_col)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using compression dictionaries trained without the held-out labels."""
    docs = documents(spark, data_dir)
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, labels(spark, data_dir, "toxic")))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", char_length("text").cast("bigint").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the 512-token limit."""
    return count_tokens(
        documents(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating exact duplicates where they fit."""
    text = sanitize_text().cast("binary")
    docs = documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    docs = checkpoint(docs)
    return assign_shards(
        docs.drop("text_hash"), exact_match_edges(docs, "text_hash"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with round-robin source weights 5, 2, 1."""
    docs = checkpoint(
        documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    sampled = sample_copy_counts(docs, round_robin_weights(SOURCE_WEIGHTS))
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed training sequences of 2048 tokens."""
    return sequence_layout(documents(spark, data_dir))


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences and return each piece's position and the checksum of its token ids."""
    pieces = tokenize_and_split(docs, read_tokenizer(PACKING_TOKENIZER))
    piece_cols = ["doc_id", "piece", "start", "length", "ids_crc32"]
    packed = pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).select(*piece_cols)
    )
    return packed.select(*piece_cols, "sequence_id", "offset")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a ranker trained without the held-out labels."""
    docs = documents(spark, data_dir)
    return _select_predictions(
        classify_quality(docs, docs, labels(spark, data_dir, "quality"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates into connected components, linked by Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_groups(documents(spark, data_dir))


NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                       .regexp_extract_all('[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
        FROM worded, generate_series(1, greatest(len(words) - 4, 1)) places(place) WHERE len(words) > 0
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
