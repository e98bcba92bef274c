import hashlib
import re

import duckdb
from pyspark.sql import functions as F

from doortime.llm import exact_dedup, queries
from doortime.llm.exact_dedup import HashIndex, drop_exact_duplicates, exact_duplicates
from doortime.sources.tables import table_path
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    random_text,
    collect_sorted,
)

# A third of the rows share one hot key: the same text with seven trailing-whitespace variants.
ROWS = [
    (i, "hot  text" + " " * (i % 7) if i % 3 == 0 else random_text(i % 400, 8))
    for i in range(900)
]


def reference_duplicate_groups(rows) -> list[tuple]:
    normalized_texts = [re.sub(r"[\x20\x09-\x0D]", "", row[1] or "") for row in rows]
    results = []
    for i, (doc_id, *_) in enumerate(rows):
        group = [
            k
            for k, row in enumerate(rows)
            if normalized_texts[k] == normalized_texts[i] and row[0] is not None
        ]
        group = [i] if doc_id is None else group
        canonical_idx = min(group, key=lambda k: (-len(rows[k][1] or ""), rows[k][0]))
        digest = hashlib.sha256(normalized_texts[i].encode()).hexdigest()
        results.append(
            (doc_id, rows[canonical_idx][0], len(group), i == canonical_idx, digest)
        )
    return sort_rows(results)


def test_duplicate_groups_match_sql_on_sample_corpus(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert collect_sorted(
        queries.exact_duplicate_groups(spark, sample_dir)
    ) == sort_rows(expected)


def test_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path, executed_plans):
    with executed_plans() as plans:
        index = HashIndex.build(
            create_documents_df(spark, ROWS), str(tmp_path), bucket_bytes=2000
        )
        assert collect_sorted(index.groups()) == reference_duplicate_groups(ROWS)
    assert plans and not re.search("Python|Pandas|Arrow|Cartesian", "".join(plans))

    directory = index.directory.toPandas()
    global_depth = directory.local_depth.max()
    depths_by_bucket = directory.groupby("bucket").local_depth
    assert directory.slot.is_unique and directory.local_depth.nunique() > 1
    assert (
        depths_by_bucket.size() == 2 ** (global_depth - depths_by_bucket.first())
    ).all()
    assert directory.pages.max() >= 10
    assert (
        index.entries.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 60
    )


def test_hash_collisions_are_resolved_by_comparing_content(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "_key", lambda content: F.shiftleft(F.crc32(content) % 4, 61)
    )
    docs = create_documents_df(spark, ROWS)
    index = HashIndex.build(docs, str(tmp_path), bucket_bytes=4000)
    assert collect_sorted(index.groups()) == reference_duplicate_groups(ROWS)

    new_docs = create_documents_df(
        spark, [(1000, "hottext"), (1001, random_text(5, 8)), (1002, "unheard of")]
    )
    assert collect_sorted(HashIndex(spark, str(tmp_path)).find(new_docs, docs)) == [
        (1000, 6),
        (1001, 5),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, LONG_TEXT + "."),
        (9, LONG_TEXT),
        (10, "one"),
        (11, "O\u00a0ne"),
    ]
    docs = create_documents_df(spark, rows)
    assert collect_sorted(exact_duplicates(docs)) == reference_duplicate_groups(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in reference_duplicate_groups(rows) if row[3]
    )
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
