"""Queries that run the operators on a dataset's full ``documents`` table, one result row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tripmill.llm.bpe import BpeCodec
from tripmill.llm.corpus import tokenizer_path
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.language import identify_languages, fit_profiles
from tripmill.llm.license_templates import BASE_TEMPLATES
from tripmill.llm.licenses import find_licenses
from tripmill.llm.line_chunks import remove_repeated_chunks
from tripmill.llm.near_duplicates import find_near_duplicates
from tripmill.llm.passages import remove_repeated_passages
from tripmill.llm.pitman_yor import score_texts, train_language_model
from tripmill.llm.quality import assess_quality
from tripmill.llm.secret_scan import BASE_RULES, RULES, find_secrets
from tripmill.llm.token_records import read_token_records, write_token_records
from tripmill.sinks.scratch import new_scratch_path
from tripmill.sources.dataset import read_table


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def _n_tokens(packed_ids_col: str) -> Column:
    return expr(f"length({packed_ids_col}) DIV 4").alias("n_tokens")


def _is_held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as held out, based on the CRC32 of ``doc_id``."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it passes the filter."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_cols = ["base_failed", "kept", "quality", "objections"]
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, *quality_cols
    )


def token_record_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read back and checksum each record."""
    output_dir = new_scratch_path(spark, "records")
    tokenizer = tokenizer_path("word_bpe_49k.json")
    write_token_records(
        _read_documents(spark, data_dir),
        output_dir,
        tokenizer,
        end_id=1,
        word_by_word=True,
    )
    records = read_token_records(spark, output_dir, packed=True)
    return records.select(
        "doc_id", "start", _n_tokens("ids"), crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of passwords, access keys and other credentials per document."""
    docs = _read_documents(spark, data_dir)
    rank = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    counts = [
        count_if(col("kind") == rule.kind).alias(f"n_{rule.kind}")
        for rule in BASE_RULES
    ]
    span = struct("start", rank, concat_ws(":", "kind", "start", "end").alias("label"))

    def format_spans(rules: tuple) -> Column:
        spans = collect_list(
            when(col("kind").isin([rule.kind for rule in rules]), span)
        )
        return array_join(sort_array(spans)["label"], ",")

    return (
        docs.select("doc_id")
        .distinct()
        .join(find_secrets(docs), "doc_id", "left")
        .groupBy("doc_id")
        .agg(
            *counts,
            sha2(format_spans(BASE_RULES), 256).alias("base_sha256"),
            format_spans(RULES).alias("spans"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks across the corpus, keeping the first occurrence of each."""
    cleaned = remove_repeated_chunks(_read_documents(spark, data_dir))
    return cleaned.withColumn("n_removed_lines", _array_size("removed_lines"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks and long repeated passages within lines from each document."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.withColumn("n_removed_lines", _array_size("removed_lines"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_path("byte_bpe_50k.json"))
    return codec.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_tokens("packed_ids"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 6/7 of the corpus and return each document's log probability and perplexity."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with positions of base template matches."""
    base_names = [template.name for template in BASE_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match["template"].isin(base_names))
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's exact and near-exact overlap with benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        _array_size(F.filter("matches", lambda match: ~match["exact"])).alias(
            "n_near_matches"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3/4 of the corpus."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained representative."""
    return find_near_duplicates(_read_documents(spark, data_dir))
