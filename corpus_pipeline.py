"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized to shared storage before the next stage starts, so losing an executor recomputes at
most part of one stage. All stages except the last preserve the input columns.

Every stage accepts nulls in any column, empty and very long texts, duplicate rows, extra columns
with any name and empty input. See the docstrings of each stage and its operator for how these
cases are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.llm.encoders import resolve_tokenizer_path
from doortime.llm.exact_dedup import drop_exact_duplicates
from doortime.llm.mixing import sampled_documents
from doortime.llm.near_dedup import drop_near_duplicates
from doortime.llm.packing import pack_documents
from doortime.llm.queries import (
    END_OF_DOCUMENT,
    PACKING_TOKENIZER,
    source_mix,
    toxicity_model,
)
from doortime.llm.tables import read_documents
from doortime.llm.toxicity import drop_toxic
from doortime.session import get_session
from doortime.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier fit on ``sf_dir`` labels. No-op without labels."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null, empty and blank texts compare equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or no id."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to a mix the size of the corpus, repeating small-source rows up to four times.

    Sufficiently balanced sources are unchanged. Rows with no words or no id are not sampled.
    """
    return sampled_documents(docs, source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its sequence position."""
    chunks = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="the folder of the documents and labels tables")
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(get_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
