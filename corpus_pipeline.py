"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, redact and sample them.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is
the table directory described in ``tillwatch.llm.queries``. All stages except the last preserve the input
columns, regardless of their names, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, mixing, quality, secrets, spans
from tillwatch.llm.expressions import index_range
from tillwatch.llm.jaccard import JaccardJoin
from tillwatch.llm.queries import (
    compute_sizes_and_weights,
    build_default_mix_plan,
    table,
    get_trusted_doc_ids,
)
from tillwatch.session import scratch_scope, written


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or dissimilar to those labelled as high quality.

    Documents with identical text are kept or dropped together.
    """
    return quality.filter_by_quality(
        docs, quality.LikelihoodRatioModel.fit(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 80%.
    Documents with no words are not clustered and are always kept.
    """
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark. Documents with no words are kept."""
    return decontamination.remove_contaminated_documents(
        docs, table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type in brackets and update ``n_chars``.

    Rows with no secrets or with null text are unchanged.
    """
    model = secrets.RandomnessModel.train(secrets.build_training_samples(docs))
    scanned_df = secrets.find_secrets(
        docs.select("text", F.struct("*").alias("row")), model
    )
    redacted_df = scanned_df.withColumn(
        "text", spans.redact(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default source mix and return one row per sampled copy, with a zero-based ``epoch`` column.

    A null source is treated as a separate source, null text has size 0, and duplicate rows are sampled together.
    """
    sized_df = mixing.with_size_and_weight(
        docs.select("doc_id", "source", "text", F.struct("*").alias("row"))
    )
    mixed_df = mixing.apply_mix(
        sized_df, build_default_mix_plan(compute_sizes_and_weights(docs))
    )
    sampled_df = mixed_df.select(
        "row", F.explode(index_range(F.col("copies"))).alias("epoch")
    )
    return sampled_df.select(
        F.col("row").withField("epoch", F.col("epoch")).alias("row")
    ).select("row.*")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared scratch storage."""
    docs = table(spark, sf_dir, "documents")
    with scratch_scope(spark) as persist_result:
        for stage_number, (name, stage) in enumerate(STAGES, 1):
            materialize = persist_result if stage_number == len(STAGES) else written
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
