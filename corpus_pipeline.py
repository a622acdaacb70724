"""From raw documents to packed training sequences, in stages that are each written and read again.

Each stage keeps all columns of the documents, whatever their names; an empty
table goes through all of them.  Null and empty texts go at the first stage,
unless no document has a language label.  Rows that share an id count as one
document: deduplication leaves one of them.

    spark-submit corpus_pipeline.py /data/tables /data/out
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortfall.llm.language import keep_identified
from shortfall.llm.mixing import Mix, mix_documents
from shortfall.llm.near_duplicates import keep_first
from shortfall.llm.packing import pack_documents
from shortfall.llm.quality_rules import keep_good
from shortfall.llm.queries import length_domain
from shortfall.llm.texts import bound_transfers, documents
from shortfall.llm.tokens import token_count, tokenizer_path
from shortfall.session import work_dir

TOKENIZER = "byte_bpe_50k.json"


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with."""
    bound_transfers(spark)
    return keep_identified(docs)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without faults that the rules or their host's record refuse."""
    bound_transfers(spark)
    return keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_transfers(spark)
    return keep_first(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that domains and languages weigh more alike, none of them twice."""
    bound_transfers(spark)
    plan = Mix(levels=("domain", "lang", "source"), passes=1)
    # Whole rows are put aside, so that none of their columns clashes with those of the draw.
    rows = docs.select("doc_id", "text", "lang", "source", length_domain().alias("domain"), F.struct(*docs.columns).alias("row"))
    drawn = mix_documents(rows, token_count("text", tokenizer_path(TOKENIZER)), plan)
    return drawn.filter("copies > 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of 2048 tokens."""
    bound_transfers(spark)
    return pack_documents(docs, tokenizer_path(TOKENIZER), end_id=1)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", language),
    ("quality", quality),
    ("deduplicate", deduplicate),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage's result stays in ``out_dir``."""
    out = out_dir or work_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{out.rstrip('/')}/{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), *sys.argv[1:3]).agg(F.countDistinct("sequence_id")).show()
