"""Toxicity scoring for deobfuscated text.

A few insults make a text toxic regardless of its length, so each text is scored on its strongest words. A word's
strength is the maximum over its cues: the word itself and its stems. A cue's strength is the smoothed log-odds of
toxicity among the labelled texts containing it, with counts aggregated in Spark. Some rare words look toxic by chance,
especially in long texts. The mapping from strengths to a probability is therefore fitted on leave-one-out counts,
which exclude each text's own label to calibrate against this noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegraph.llm.batches import (
    WordBatch,
    to_list_array,
    map_texts,
    broadcast_model,
    to_struct_array,
)
from tastegraph.llm.deobfuscation import CharacterModel
from tastegraph.llm.documents import doc_id
from tastegraph.llm.sampling import sample_labelled_documents
from tastegraph.plans.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
# Pseudo-count added to each cue, split between the classes at the base rate.
SMOOTHING = 2.0
# Number of top words used to score a text, and the distinct word count at which the length penalty becomes significant.
STRONGEST_WORDS, USUAL_WORDS = 5, 200
NEWTON_STEPS, RIDGE = 30, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression with ``weights`` over the :func:`evidence` features, using a ``cue``/``strength`` table.

    A null or empty text gets the same low score as any short text with no cues. Each text is scored in full by one
    task, regardless of length. Memory for decoding a long unbroken token doesn't grow with its number of paths.
    """

    characters: CharacterModel
    cues: Broadcast
    weights: np.ndarray

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
    ) -> ToxicityModel:
        """Train the character model on all ``docs`` and the classifier on up to ``max_rows`` with a ``toxic`` label.

        Every text scores 0 if no example is toxic, and 1 if all are. The number of eligible cues isn't capped,
        because it is already bounded by the sample.
        """
        spark = docs.sparkSession
        char_model = CharacterModel.train(docs)
        sample = sample_labelled_documents(docs, labels, "toxic", max_rows)
        sample = char_model.over_restored(sample, lambda restored: restored, "string")
        sample = materialize(sample.selectExpr("label", "result AS text"), "sample")
        n_texts, n_toxic = sample.agg(F.count("*"), F.count_if("label")).first()
        if n_toxic in (0, n_texts):
            empty_cues = pa.schema(
                {"cue": pa.string(), "strength": pa.float64()}
            ).empty_table()
            return cls(
                char_model,
                broadcast_model(spark, empty_cues),
                np.array([math.inf if n_toxic else -math.inf, 0, 0, 0]),
            )

        def compute_strength(
            toxic_left_out: int = 0, clean_left_out: int = 0
        ) -> Column:
            toxic = F.col("toxic") - toxic_left_out
            clean = F.greatest(F.col("clean") - clean_left_out, F.lit(0))
            prior = SMOOTHING * n_toxic / n_texts
            return (
                F.log1p(toxic / prior) - F.log1p(clean / (SMOOTHING - prior))
            ).alias("strength")

        text_cues = sample.select(
            "label",
            F.explode_outer(map_texts(cues_of, "array<string>", "text")).alias("cue"),
        )
        counts = text_cues.groupBy("cue").agg(
            F.count_if("label").alias("toxic"),
            F.count_if(~F.col("label")).alias("clean"),
        )
        # Select cues as if one clean text were left out, so the fit also sees cues that would cause false positives.
        selected_cues = (
            counts.filter("toxic > 1")
            .dropna()
            .filter(compute_strength(clean_left_out=1) > 0)
        )
        selected_cues = materialize(selected_cues, "cues")

        def compute_leave_one_out_features(label: bool) -> list[list[float]]:
            cues = broadcast_model(
                spark,
                selected_cues.select(
                    "cue", compute_strength(int(label), int(not label))
                ).toArrow(),
            )
            features = map_texts(
                lambda texts: pa.array(evidence(texts, cues.value).tolist()),
                "array<double>",
                "text",
            )
            return sorted(
                row
                for (row,) in sample.filter(F.col("label") == label)
                .select(features)
                .collect()
            )

        design_matrix = np.array(
            compute_leave_one_out_features(True) + compute_leave_one_out_features(False)
        )
        weights = _fit_logistic(design_matrix, np.arange(n_texts) < n_toxic)
        return cls(
            char_model,
            broadcast_model(
                spark, selected_cues.select("cue", compute_strength()).toArrow()
            ),
            weights,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and the ``restored`` text that was scored for each row."""
        cues, weights = self.cues, self.weights

        def score_batch(restored: pa.Array) -> pa.Array:
            return to_struct_array(
                score=_sigmoid((evidence(restored, cues.value) * weights).sum(axis=1)),
                restored=restored,
            )

        scored = self.characters.over_restored(
            docs.select(doc_id(), "text"), score_batch, "score double, restored string"
        )
        return scored.select("doc_id", "result.*")


def cues_of(texts: pa.Array) -> pa.ListArray:
    """Return the distinct cues (words and stems) in each text."""
    words, text_indices, word_ids = _distinct_words(texts)
    cues = _expand_with_stems(words).dictionary_encode()
    cue_ids = (
        cues.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), -1)[:, word_ids]
    )
    text_indices, cue_ids = _distinct_pairs(
        np.broadcast_to(text_indices, cue_ids.shape)[cue_ids >= 0],
        cue_ids[cue_ids >= 0],
    )
    return to_list_array(
        cues.dictionary.take(cue_ids), np.bincount(text_indices, minlength=len(texts))
    )


def evidence(texts: pa.Array, cues: pa.Table) -> np.ndarray:
    """Return each text's features: intercept, top word strength, mean of the next highest strengths, and log length."""
    words, text_indices, word_ids = _distinct_words(texts)
    cue_strengths = (
        cues["strength"]
        .take(pc.index_in(_expand_with_stems(words), value_set=cues["cue"]))
        .fill_null(0)
        .to_numpy()
    )
    strengths = cue_strengths.reshape(1 + len(STEM_LENGTHS), -1).max(axis=0, initial=0)[
        word_ids
    ]
    log_lengths = np.log1p(
        np.bincount(text_indices, minlength=len(texts)) / USUAL_WORDS
    )

    text_indices = text_indices[strengths > 0]
    strengths = strengths[strengths > 0]
    strengths = strengths[np.lexsort((-strengths, text_indices))]
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    top_k = np.zeros((len(texts), STRONGEST_WORDS))
    in_top_k = ranks < STRONGEST_WORDS
    top_k[text_indices[in_top_k], ranks[in_top_k]] = strengths[in_top_k]
    return np.column_stack(
        [np.ones(len(texts)), top_k[:, 0], top_k[:, 1:].mean(axis=1), log_lengths]
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of letter sequences and the distinct (text index, word id) pairs as parallel arrays."""
    batch = WordBatch.of(texts)
    tokens = batch.values.dictionary_encode()
    letter_runs = WordBatch.of(
        pc.replace_substring_regex(tokens.dictionary, r"\PL+", " ")
    )
    words = letter_runs.values.dictionary_encode()
    token_word_ids = to_list_array(words.indices, letter_runs.counts).take(
        tokens.indices
    )
    text_indices = np.repeat(batch.owners, token_word_ids.value_lengths().to_numpy())
    return words.dictionary, *_distinct_pairs(
        text_indices, token_word_ids.flatten().to_numpy()
    )


def _expand_with_stems(words: pa.Array) -> pa.Array:
    """Return the words followed by their hyphen-suffixed stems of each length, with null where a word is too short."""
    lengths = pc.utf8_length(words).to_numpy()
    stems = (
        pc.if_else(lengths >= n, pc.utf8_slice_codeunits(words, 0, n), None)
        for n in STEM_LENGTHS
    )
    return pa.concat_arrays(
        [words, *(pc.binary_join_element_wise(stem, "", "-") for stem in stems)]
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic(design_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probs) - RIDGE * weights
        )
    return weights
