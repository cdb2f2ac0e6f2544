"""Tests for vectorized best-path segmentation, using the SentencePiece library as the reference."""

import itertools
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tastegraph.llm import lattice
from tastegraph.llm.jobs import default_piece_model
from tastegraph.llm.pieces import SPACE, PieceModel

LETTERS = "abé中"


def make_small_model(seed, kind):
    """Build a serialized synthetic model with tied scores, pieces unreachable by merging, and out-of-order merges."""
    model = ModelProto.FromString(Path(default_piece_model()).read_bytes())
    rng = random.Random(seed)
    model.trainer_spec.model_type = getattr(model.trainer_spec, kind)
    del model.pieces[
        next(i for i, piece in enumerate(model.pieces) if piece.type == piece.NORMAL) :
    ]
    words = (
        rng.choice(["", SPACE]) + "".join(rng.choices(LETTERS, k=rng.randint(1, 4)))
        for _ in range(120)
    )
    for piece in dict.fromkeys([SPACE, *LETTERS, *words]):
        model.pieces.add(piece=piece, score=-rng.randint(1, 12))
    return model.SerializeToString()


def ids_of(model, texts):
    return model.encode([model.normalize(text) for text in texts]).to_pylist()


@pytest.mark.parametrize("kind", ["BPE", "UNIGRAM"])
@pytest.mark.parametrize("seed", range(5))
def test_ids_match_sentencepiece_for_random_vocabularies(monkeypatch, seed, kind):
    monkeypatch.setattr(lattice, "RUN_BYTES", 2_000)
    monkeypatch.setattr(lattice, "REMEMBERED_BITS", 6)
    serialized = make_small_model(seed, kind)
    rng = random.Random(seed)
    texts = ["".join(letters) for letters in itertools.product(LETTERS, repeat=5)]
    texts += [
        "".join(rng.choices(3 * LETTERS + " z😀", k=rng.randrange(60)))
        for _ in range(300)
    ]
    assert ids_of(PieceModel(serialized), texts) == SentencePieceProcessor(
        model_proto=serialized
    ).encode(texts)


def test_encodes_long_runs_in_full_without_sentencepiece_encoder(monkeypatch):
    texts = [
        "-" * 32_768,
        "",
        "ab" * 5_000,
        " " * 9_000,
        "文字" * 20_000,
        "plain words.\nMore, 12 of them\x00",
    ]
    expected = SentencePieceProcessor(default_piece_model()).encode(texts)
    for name in ("encode", "Encode"):
        monkeypatch.delattr(SentencePieceProcessor, name)
    model = PieceModel(Path(default_piece_model()).read_bytes())
    assert ids_of(model, texts) == expected
    assert ids_of(model, []) == [] and ids_of(model, [""]) == [[]]


def test_rejects_piece_with_out_of_vocabulary_character():
    model = ModelProto.FromString(make_small_model(0, "BPE"))
    model.pieces.add(piece="az", score=-1)
    with pytest.raises(ValueError, match="parts of words"):
        PieceModel(model.SerializeToString())


def test_hash_table_matches_dict_under_heavy_collisions(monkeypatch):
    monkeypatch.setattr(lattice, "SLOT_BITS", 3)
    entries = {key: key % 7 for key in random.Random(0).sample(range(1_000), 200)}
    assert lattice.VectorizedHashTable(entries, -1)[np.arange(1_000)].tolist() == [
        entries.get(key, -1) for key in range(1_000)
    ]
