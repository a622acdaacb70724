"""Runs of the text operators over the tables of a folder, each with the columns that its users read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.fingerprints import compare_with_edits
from shortfall.llm.html_text import extract_articles
from shortfall.llm.language import identify_languages
from shortfall.llm.mixing import Mix, mix_documents
from shortfall.llm.near_duplicates import near_duplicates
from shortfall.llm.packing import pack_documents
from shortfall.llm.quality_model import score_quality
from shortfall.llm.quality_rules import judge_documents
from shortfall.llm.search import search_index, write_index
from shortfall.llm.texts import documents
from shortfall.llm.token_files import read_token_files, write_token_files
from shortfall.llm.tokens import count_tokens, token_count, tokenizer_path
from shortfall.session import work_dir

TOKENIZER = "byte_bpe_50k.json"


def _fold(folds: int) -> Column:
    """Which of ``folds`` equal shares a document belongs to, for held-out measurements."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    return count_tokens(documents(spark, root), tokenizer_path(TOKENIZER), limit=512)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, with a quarter held out of the training."""
    return identify_languages(documents(spark, root), held_out=_fold(4) == 2)


def document_faults(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules find in each document, and whether it is kept."""
    return judge_documents(documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, with a fifth held out of the training."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return score_quality(documents(spark, root), labels, held_out=_fold(5) == 0)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how like it is to an edited copy and to the next document."""
    return compare_with_edits(documents(spark, root))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus to token files and return where each document lies in them, with a checksum of its ids."""
    path = f"{work_dir(spark, 'token_files')}/segments"
    write_token_files(documents(spark, root), path, tokenizer_path(TOKENIZER), end_id=0)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, root), tokenizer_path(TOKENIZER), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return extract_articles(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of each document, and whether the document stands for it."""
    return near_duplicates(documents(spark, root))


def length_domain(text: str = "text") -> Column:
    """The domain of a document where no other is known: articles, or notes of under 2,000 characters."""
    return F.when(F.length(text) >= 2000, "articles").otherwise("notes")


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix in which both domains, and the languages in them, weigh the same."""
    docs = documents(spark, root).withColumn("domain", length_domain())
    mix = Mix(levels=("domain", "lang", "source"), passes=4)
    return (mix_documents(docs, token_count("text", tokenizer_path(TOKENIZER)), mix)
            .select("doc_id", "domain", "lang", "source", "copies"))


def passage_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find items that the corpus has leaked."""
    path = f"{work_dir(spark, 'search')}/index"
    write_index(documents(spark, root), path)
    return search_index(spark, path, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
