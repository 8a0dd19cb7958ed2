"""Extract the main text of web pages by classifying their text blocks.

A decision tree classifies each block using its own and its neighbours' word counts and link densities (Kohlschütter
et al., "Boilerplate Detection Using Shallow Text Features", 2010), and its location in the page. Blocks marked up
as boilerplate (menus, adverts, comments, etc.) only contribute to their neighbours' features. Each page is split,
classified and reassembled within one task, so extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.decision_tree import DecisionTree
from tillwatch.llm.html_blocks import (
    FEATURES,
    IN_FURNITURE,
    Block,
    compute_block_features,
    extract_text_blocks,
)
from tillwatch.llm.words import iter_text_chunks, encode_utf8


def _featurize_pages(pages: list[bytes]) -> tuple[list[list[Block]], np.ndarray]:
    """Return the text blocks of each page and a single feature matrix with one row per block."""
    blocks = [
        extract_text_blocks(page.decode(errors="replace").removeprefix("\ufeff"))
        for page in pages
    ]
    rows = [row for page in blocks for row in compute_block_features(page)]
    return blocks, np.array(rows, float).reshape(-1, len(FEATURES))


def build_labelled_blocks(pages: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` and an ``is_main`` label for every block of ``pages`` (html, text).

    ``is_main`` is true if the block matches a line of the page's ``text``.
    """

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, html_chunk in iter_text_chunks(batch["html"]):
                blocks, features = _featurize_pages(html_chunk)
                line_sets = [
                    set(text.split("\n")) for text in batch["text"][rows].to_pylist()
                ]
                is_main = [
                    block.text in main_lines
                    for page, main_lines in zip(blocks, line_sets)
                    for block in page
                ]
                yield pa.record_batch(
                    {
                        **dict(zip(FEATURES, features.T)),
                        "is_main": pa.array(is_main, pa.bool_()),
                    }
                )

    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_main boolean"])
    return (
        pages.filter("text IS NOT NULL")
        .select(encode_utf8("html").alias("html"), "text")
        .mapInArrow(label_blocks, schema)
    )


def train_block_classifier(
    pages: DataFrame, max_blocks: int = 200_000, max_depth: int = 10, min_leaf: int = 5
) -> DecisionTree:
    """Fit a decision tree on at most ``max_blocks`` blocks, sampled by hash from labelled ``pages`` (html, text).

    Pages with a null text are unlabelled and skipped. If there are no labelled blocks, the tree rejects every block.
    """
    candidates = build_labelled_blocks(pages).filter(F.col("zone") != IN_FURNITURE)
    blocks = (
        candidates.orderBy(F.xxhash64(*FEATURES), "is_main").limit(max_blocks).toArrow()
    )
    features = np.column_stack([blocks[name].to_numpy() for name in FEATURES])
    return DecisionTree.fit(features, blocks["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(pages: DataFrame, classifier: DecisionTree) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks that ``classifier`` accepts, one per line, in page order.

    Each page is processed in full and independently, so duplicate rows are preserved and an empty input gives an
    empty result. Null or empty html, or a page without main text, gives an empty string. Other columns pass
    through, except that an existing ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        texts = []
        for _, chunk in iter_text_chunks(html):
            blocks, features = _featurize_pages(chunk)
            is_candidate = features[:, FEATURES.index("zone")] != IN_FURNITURE
            predictions = iter((is_candidate & classifier.predict(features)).tolist())
            for page in blocks:
                texts.append(
                    "\n".join(
                        block.text
                        for block in compress(page, islice(predictions, len(page)))
                    )
                )
        return pa.array(texts, pa.string())

    return pages.withColumn("text", main_text.asNondeterministic()(encode_utf8("html")))
