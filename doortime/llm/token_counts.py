"""Token counting that avoids sending token ids back to Spark."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.llm.arrays import rebatch_texts_by_bytes
from doortime.llm.encoders import load_encoder
from doortime.llm.runtime import prepare_workers

BATCH_BYTES = 2 << 20


def token_count(
    text: Column | str, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Return the number of tokens in ``text``, without special tokens, truncation or padding.

    The tokenizer file must be at ``tokenizer_path`` on every executor. Texts are encoded in batches
    of ``batch_bytes``, regardless of row count.
    """

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_texts_by_bytes(texts, batch_bytes):
            yield pa.array(load_encoder(tokenizer_path).count(batch))

    return count(text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    limit: int = 4096,
    batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` flag.

    No shuffle is needed. Every row gets one result, including duplicates and rows with a null id,
    and empty input gives an empty result. Null or empty texts have zero bytes and tokens. Very long
    texts are counted in full, in segments split at token boundaries. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    return docs.select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path, batch_bytes).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
