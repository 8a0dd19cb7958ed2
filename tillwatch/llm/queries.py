"""Predefined reports with the signature ``query(spark, data_dir)``, each run over a full corpus table.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    html_text,
    licenses,
    mixing,
    pii,
    quality,
    secrets,
    spans,
    warc,
)
from tillwatch.llm.html_examples import generate_example_pages
from tillwatch.llm.jaccard import JaccardJoin
from tillwatch.llm.maxent import MaxEntModel
from tillwatch.session import scratch_path, written

SOURCE_SHARES = (5, 2, 1)
TOTAL_EPOCHS, MAX_EPOCHS = 1.5, 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents that are labelled high quality and not labelled toxic."""
    return (
        table(spark, data_dir, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def compute_sizes_and_weights(docs: DataFrame) -> DataFrame:
    """Compute and materialize the per-document sizes and weights needed to plan a data mix."""
    return written(
        mixing.with_size_and_weight(docs).select("doc_id", "source", "size", "weight"),
        "sizes",
    )


def build_default_mix_plan(sized_docs: DataFrame) -> DataFrame:
    """Build a mix plan that assigns ``SOURCE_SHARES`` round-robin to the sources, ordered by name."""
    sources = mixing.with_cycled_shares(
        mixing.compute_source_sizes(sized_docs), SOURCE_SHARES
    )
    return mixing.plan_mix(
        sized_docs, mixing.allocate_targets(sources, TOTAL_EPOCHS, MAX_EPOCHS)
    )


def _span_summary_columns(
    detected_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Return a count per base kind, a digest of those spans for comparing runs, and all spans as a string."""
    return [
        *(
            F.size(spans.filter_spans_by_kind(detected_spans, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.format_spans(spans.filter_spans_by_kind(detected_spans, base_kinds)),
            256,
        ).alias("base_sha256"),
        spans.format_spans(detected_spans).alias("spans"),
    ]


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through scratch WARC files and report each payload's size, digest and record type."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        table(spark, data_dir, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    payload_metrics = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = warc.read_archives(spark, archive_dir).withColumns(payload_metrics)
    records = written(
        records.select(
            "page_id", *payload_metrics, "record_type", "record_id", "refers_to_id"
        ),
        "records",
    )
    return warc.resolve_revisits(records, list(payload_metrics)).select(
        "page_id", *payload_metrics, "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 20% of the documents held out."""
    docs = table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = MaxEntModel.train(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's key license phrases, all license labels and highest detection confidence."""

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    all_detections = F.col("licenses.detections")
    base_detections = F.filter(all_detections, lambda detection: detection["pinned"])
    return licenses.find_licenses(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "licenses.n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        format_labels(base_detections).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        F.coalesce(F.array_max(all_detections["confidence"]), F.lit(0.0)).alias(
            "score"
        ),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count.

    Two documents are linked if the Jaccard similarity of their four-word shingles is at least 0.85.
    """
    return JaccardJoin(width=4, threshold=0.85).groups(
        table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, similarity to trusted documents and quality filter result."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.LikelihoodRatioModel.fit(docs, get_trusted_doc_ids(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality_score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random-looking strings in each document."""
    docs = table(spark, data_dir, "documents")
    model = secrets.RandomnessModel.train(secrets.build_training_samples(docs))
    summary_cols = _span_summary_columns(F.col("secrets"), ["assign", "access", "hex"])
    return secrets.find_secrets(docs, model).select("doc_id", *summary_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix, including repeated copies."""
    sized_docs = compute_sizes_and_weights(table(spark, data_dir, "documents"))
    return mixing.apply_mix(sized_docs, build_default_mix_plan(sized_docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and whether it counts as contaminated."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return decontamination.find_overlap(docs, benchmark).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("overlap")).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    classifier = html_text.train_block_classifier(generate_example_pages(spark))
    pages = html_text.extract_main_text(table(spark, data_dir, "pages"), classifier)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    summary_cols = _span_summary_columns(F.col("pii"), ["email", "ip", "card", "phone"])
    return pii.find_pii(table(spark, data_dir, "documents")).select(
        "doc_id", *summary_cols
    )
