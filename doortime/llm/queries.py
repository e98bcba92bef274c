"""Queries that run each operator with production settings on the full tables in a data folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.llm import pii, secret_scan
from doortime.llm.encoders import resolve_tokenizer_path
from doortime.llm.exact_dedup import exact_duplicates
from doortime.llm.katz import fit_and_score
from doortime.llm.mixing import mix_sources
from doortime.llm.near_dedup import near_duplicates
from doortime.llm.packing import split_into_pieces, bin_pack_pieces
from doortime.llm.tables import in_fold, read_documents, read_embeddings, read_labels
from doortime.llm.token_counts import count_tokens
from doortime.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from doortime.llm.vector_dedup import near_duplicate_vectors

COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

#: DuckDB SQL equivalent of :func:`exact_duplicate_groups`.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a corpus-sized sample at 98% of maximum source entropy, using at most four epochs."""
    return source_mix(read_documents(spark, data_dir))


def source_mix(docs: DataFrame) -> DataFrame:
    """Sample ``docs`` with the settings of :func:`temperature_mix`."""
    return mix_sources(docs, target_entropy=0.98, max_repeats=4)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return near_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    scores = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scores.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the classifier used by :func:`toxicity_scores`."""
    return fit_toxicity(
        docs, read_labels(docs.sparkSession, data_dir).filter(~_is_label_held_out())
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained on 6/7 of the corpus."""
    model, scores = fit_and_score(read_documents(spark, data_dir), in_fold(2, 7))
    train_tokens = (
        F.lit(model.smoothing.train_tokens).cast("long").alias("train_tokens")
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace."""
    return exact_duplicates(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate passwords, keys and other random strings in each document, ordered by offset."""
    findings = secret_scan.find_secrets(read_documents(spark, data_dir))
    return _summarize_findings(
        findings,
        secret_scan.KINDS,
        secret_scan.KNOWN_KINDS,
        lambda start, kind: (start, kind),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate personal identifiers and terms that reveal them in each document, ordered by kind."""
    findings = pii.find_personal_data(read_documents(spark, data_dir))
    return _summarize_findings(
        findings, pii.KINDS, pii.IDENTIFIER_KINDS, lambda start, kind: (kind, start)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return their positions and checksums."""
    docs = read_documents(spark, data_dir)
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    checksummed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return bin_pack_pieces(checksummed, docs.count())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group at a cosine similarity of 0.9 or more."""
    return near_duplicate_vectors(read_embeddings(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 4,096-token context length."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )


def _is_label_held_out() -> Column:
    return in_fold(1, 3)


def _summarize_findings(
    findings: DataFrame,
    kinds: Sequence[str],
    base_kinds: Sequence[str],
    order: Callable[[Column, Column], tuple[Column, Column]],
) -> DataFrame:
    """Return counts and a digest for ``base_kinds``, and all span offsets, without matched text."""

    def to_sortable_label(span: Column) -> Column:
        label = F.concat_ws(":", span.kind, span.start, span.end).alias("label")
        return F.struct(
            *order(span.start, F.array_position(F.lit(list(kinds)), span.kind)), label
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_label))["label"], ","
        )

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*names))

    return findings.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
