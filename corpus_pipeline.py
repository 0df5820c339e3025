"""Pipeline that turns a dataset's raw ``documents`` into training-ready token ids.

Every stage takes the session, the previous stage's output, and the dataset directory. All stages
but the last preserve their input columns, whatever their names. The first stage drops null, empty
and very short texts. From the second stage on, rows with a null ``doc_id`` are dropped and rows are
deduplicated by ``doc_id``. Ties are broken by the lowest id, long texts are not truncated, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tripmill.llm.bpe import BpeCodec
from tripmill.llm.corpus import tokenizer_path
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.line_chunks import deduplicate_chunks
from tripmill.llm.near_duplicates import drop_near_duplicates
from tripmill.llm.passages import deduplicate_passages
from tripmill.llm.quality import filter_by_quality
from tripmill.sinks.scratch import materialize, scratch_tables
from tripmill.sources.dataset import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line chunk, and drop documents that end up empty."""
    return deduplicate_chunks(docs)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, then remove long repeated passages within lines.

    Removing passages first would fragment a near-duplicate so that it no longer matches its source.
    """
    return deduplicate_passages(drop_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the dataset's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE ``ids`` and ``n_tokens`` for every row."""
    codec = BpeCodec(spark, tokenizer_path("byte_bpe_50k.json"))
    return codec.encode(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
