"""Tests for chunked encoding against SentencePiece's encoding of the full text."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tastegraph.llm.jobs import default_piece_model
from tastegraph.llm.pieces import PieceModel, boundary_states
from tastegraph.llm.tokenization import PieceTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    sort_nulls_first,
    make_prose,
)
from tests.samples import make_df, collect_sorted_rows


@pytest.fixture
def model_file():
    return default_piece_model()


def make_edge_case_texts():
    """Build texts covering runs whose tokens depend on the start offset, no spaces, and out-of-vocabulary characters."""
    rng = random.Random(0)
    fragments = [
        "a",
        "aa",
        " ",
        "   ",
        "\n",
        "-",
        "=",
        "the",
        "ing",
        "中",
        "文",
        "😀",
        "\U00010348",
        "é",
        "12",
    ]
    random_texts = ["".join(rng.choices(fragments, k=120)) for _ in range(12)]
    return [
        *random_texts,
        "a" * 301,
        " " * 150,
        "x" + "-" * 200,
        make_prose(1, 80).replace(" ", ""),
        make_prose(2, 60, 3),
        "end ",
    ]


@pytest.mark.parametrize("chunk_chars", [3, 17, 100])
def test_ids_match_sentencepiece_regardless_of_chunk_boundaries(
    spark, chunk_chars, model_file
):
    tokenizer = PieceTokenizer(spark, model_file, chunk_chars)
    reference = SentencePieceProcessor(model_file)
    encoded_df = tokenizer.encode(
        make_documents(spark, list(enumerate(make_edge_case_texts())))
    )
    expected = [
        (doc_id, reference.encode(text), text)
        for doc_id, text in enumerate(make_edge_case_texts())
    ]
    assert (
        collect_sorted_rows(encoded_df.select("doc_id", "ids", tokenizer.decode("ids")))
        == expected
    )


def test_edge_case_rows_round_trip(spark, odd_docs, model_file):
    tokenizer = PieceTokenizer(spark, model_file, 300)
    reference = SentencePieceProcessor(model_file)
    actual = collect_sorted_rows(
        tokenizer.encode(odd_docs).select("doc_id", "ids", tokenizer.decode("ids"))
    )
    assert actual == sort_nulls_first(
        (doc_id, reference.encode(text or ""), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_encodes_duplicate_long_runs_without_spaces(spark, model_file):
    texts = ["-" * 6_000, "-" * 6_000, "short", "short"]
    encoded_df = PieceTokenizer(spark, model_file, 2_500).encode(
        make_documents(spark, list(enumerate(texts)))
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == list(
        enumerate(SentencePieceProcessor(model_file).encode(texts))
    )


def test_unigram_model_finds_optimal_segmentation(spark, tmp_path, model_file):
    # Use small synthetic integer scores so that their floating-point sums are exact.
    model = ModelProto.FromString(Path(model_file).read_bytes())
    rng = random.Random(0)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randint(5, 40) if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(str(tmp_path / "unigram.model"))

    tokenizer = PieceTokenizer(spark, str(tmp_path / "unigram.model"), 11)
    for doc_id, ids in collect_sorted_rows(
        tokenizer.encode(
            make_documents(spark, list(enumerate(make_edge_case_texts())))
        ),
        "doc_id",
        "ids",
    ):
        assert reference.decode(ids) == make_edge_case_texts()[doc_id]
        assert sum(map(reference.get_score, ids)) == sum(
            map(reference.get_score, reference.encode(make_edge_case_texts()[doc_id]))
        )


def test_decode_skips_nulls_and_control_tokens_and_replaces_invalid_bytes(
    spark, model_file
):
    ids_df = make_df(
        spark,
        [(1, None), (2, []), (3, [1, 264, None, 2]), (4, [3 + 0xFF])],
        "n long, ids array<int>",
    )
    decoded_df = ids_df.select(
        "n", PieceTokenizer(spark, model_file).decode(F.col("ids"))
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, ""), (3, "a"), (4, "�")]


def test_rejects_model_without_byte_fallback(model_file):
    model = ModelProto.FromString(Path(model_file).read_bytes())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel(model.SerializeToString())


@pytest.mark.parametrize("n_chunks", range(1, 8))
def test_pairwise_scan_finds_optimal_state_sequence(n_chunks):
    rng = np.random.default_rng(n_chunks)
    sizes = rng.integers(1, 4, n_chunks + 1)
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(states))
        )

    assert tuple(boundary_states(matrices)) == max(
        itertools.product(*map(range, sizes)), key=score_path
    )
