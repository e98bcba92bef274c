"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket chars content count doc edits kept key n_tokens node offset page position root "
    "row score size spans start text_key toxic vector weight"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()


def vocabulary(size: int = 3000) -> list[str]:
    rng = random.Random(size)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(size)]


_WORDS = vocabulary()


def random_text(seed: int, num_words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` tuples, plus ``CONFLICTING_COLUMNS``."""
    ids, texts, sources = ([(*row, "web")[i] for row in rows] for i in range(3))
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    docs = spark.createDataFrame(pa.table([ids, texts, sources], schema=schema))
    return docs.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    ).repartition(num_partitions)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


LONG_TEXT = random_text(-1, 60_000)

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "Straße İstanbul ΣΑΣ 東京 😀 e\u0301 \x00 a\u00a0b"),
    (6, random_text(6)),
    (6, random_text(6)),
    (None, random_text(7), None),
    (None, random_text(7), None),
    (-(2**63), LONG_TEXT),
]
