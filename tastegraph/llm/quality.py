"""Quality filtering with simple repetition rules and a conditional random field (CRF) that labels lines.

Viterbi decoding labels each line that contains a word as content or boilerplate. The fraction of characters in content
lines determines whether the document is kept. Scoring takes one pass over the texts and needs no shuffle.

Quality labels are usually per document rather than per line, so training derives weak line labels. Every line of a
low-quality document counts as boilerplate, as do the lines of a high-quality document that also occur in other labelled
texts. Neither signal is a feature, so the CRF must learn to recognize such lines. It is trained on whole texts, with
Spark summing their contributions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    Batches,
    slice_by_size,
    to_list_array,
    map_batches,
    map_texts,
    to_struct_array,
)
from tastegraph.llm.crf import LinearChainCRF
from tastegraph.llm.documents import doc_id, row_struct
from tastegraph.llm.line_features import PRIOR_WEIGHTS, LineBatch
from tastegraph.llm.sampling import sample_labelled_documents
from tastegraph.plans.scratch import (
    materialize_and_clean_up,
    materialize,
    scratch_scope,
)
from tastegraph.plans.skew import lookup

# During training, a line counts as boilerplate if it occurs in at least this many distinct texts.
BOILERPLATE_MIN_TEXTS = 3
LINE_BATCH_SIZE = 50_000
VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, content_lines array<boolean>"
)


def prior_field() -> LinearChainCRF:
    """Return the CRF with hand-set weights, used when there are no labels and to initialize training."""
    return LinearChainCRF(
        np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
    )


@dataclass(frozen=True)
class QualityRules:
    """A filter for documents that pass the base rules and have a content fraction of at least ``min_content_share``.

    A document fails the base rules if it has fewer than ``min_words`` words (including null and empty texts), or if
    more than ``max_repeat_percent`` of its words are in repeated five-word windows. Rows are evaluated independently,
    and each text is processed in full by a single task, regardless of length.
    """

    line_field: LinearChainCRF = field(default_factory=prior_field)
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5

    def fit(
        self, docs: DataFrame, labels: DataFrame, max_rows: int = 10_000
    ) -> QualityRules:
        """Train the CRF on all lines of up to ``max_rows`` documents with a ``quality`` label, if any exist."""
        with scratch_scope(docs.sparkSession):
            sample = sample_labelled_documents(docs, labels, "quality", max_rows)
            sequences = materialize_and_clean_up(
                docs.sparkSession, "sequences", lambda: _labelled_lines(sample)
            )
            if sequences.isEmpty():
                return self
            return replace(
                self,
                line_field=self.line_field.fit(
                    lambda crf: _summed_expansion(sequences, crf)
                ),
            )

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of text counts, ``base_failed``, ``kept``, ``content_share`` and per-line content flags."""
        return map_texts(self._judge, VERDICT_SCHEMA, text)

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the fields of :meth:`verdict` for each document."""
        return docs.select(doc_id(), self.verdict("text").alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass the quality checks."""
        return (
            docs.select(row_struct(), self.verdict("text")["kept"].alias("kept"))
            .filter("kept")
            .select("row.*")
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        lines = LineBatch(texts)
        counts = lines.text_counts()
        is_short = counts["n_words"] < self.min_words
        base_failed = is_short | (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )

        is_content = np.zeros(len(lines.has_words), bool)
        is_content[lines.has_words] = self.line_field.decode(
            lines.features(), lines.per_text(lines.has_words)
        )
        content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
            1, counts["word_chars"]
        )
        return to_struct_array(
            **counts,
            base_failed=base_failed,
            kept=~base_failed & (content_share >= self.min_content_share),
            content_share=content_share,
            content_lines=to_list_array(is_content, lines.n_lines),
        )


def _labelled_lines(sample: DataFrame) -> DataFrame:
    """Return flattened line ``features`` and per-line ``is_content`` labels for each text that contains a word."""
    line_features = map_texts(
        _extract_line_features, "features array<double>, hashes array<long>", "text"
    ).alias("lines")
    texts = sample.select("doc_id", "label", line_features).select(
        "doc_id", "label", "lines.*"
    )
    texts = materialize(texts, "lines").filter(F.size("hashes") > 0)
    lines = texts.select(
        "doc_id",
        F.xxhash64("hashes").alias("text"),
        F.posexplode("hashes").alias("place", "hash"),
    )
    boilerplate = (
        lines.groupBy("hash")
        .agg(F.count_distinct("text").alias("n"))
        .filter(F.col("n") >= BOILERPLATE_MIN_TEXTS)
    )
    flags = F.sort_array(
        F.collect_list(F.struct("place", F.isnull("n").alias("is_own")))
    )["is_own"]
    flags = (
        lookup(lines, materialize(boilerplate, "stock"), "hash", "left")
        .groupBy("doc_id")
        .agg(flags.alias("is_own"))
    )
    # A text made up mostly of shared lines is a near-duplicate, which is not evidence that its lines are boilerplate.
    is_near_duplicate = 2 * F.size(F.array_remove("is_own", False)) < F.size("is_own")
    is_content = F.transform(
        "is_own", lambda is_original: F.col("label") & (is_original | F.col("is_copy"))
    )
    return texts.join(flags.withColumn("is_copy", is_near_duplicate), "doc_id").select(
        "features", is_content.alias("is_content")
    )


def _extract_line_features(texts: pa.Array) -> pa.Array:
    lines = LineBatch(texts)
    counts = lines.per_text(lines.has_words)
    lines_with_words = lines.lines.filter(lines.has_words).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lines_with_words.to_pylist()), np.uint64
    ).view(np.int64)
    features = to_list_array(lines.features().ravel(), counts * len(PRIOR_WEIGHTS))
    return to_struct_array(features=features, hashes=to_list_array(hashes, counts))


def _summed_expansion(texts: DataFrame, crf: LinearChainCRF) -> np.ndarray:
    def compute_terms(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["is_content"].value_lengths().to_numpy()
            for rows in slice_by_size(lengths, LINE_BATCH_SIZE):
                features, labels = (
                    np.asarray(column.flatten()) for column in batch[rows].columns
                )
                terms = crf.expansion(
                    features.reshape(len(labels), -1), labels, lengths[rows]
                )
                yield pa.record_batch({"place": np.arange(len(terms)), "term": terms})

    sums = (
        map_batches(texts, compute_terms, "place long, term double")
        .groupBy("place")
        .sum("term")
    )
    return np.array([total for _, total in sorted(sums.collect())])
