"""Property-based tests for the sparse tile kernel, run on random matrices without Spark."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegraph.plans.sparse import kernel
from tests import brute_force
from tests.samples import HIGHEST_ID, LOWEST_ID

IDS = st.sampled_from([LOWEST_ID, -3, 0, 1, 2, 5, 1021, HIGHEST_ID])
MATRICES = st.dictionaries(
    st.tuples(IDS, IDS), st.sampled_from([-2.0, -1.0, 0.5, 1.0, 2.0, 5.0]), min_size=1
)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def compute_tile_top_n(rows, cols, scorer, n, fill=(), stripe=0, n_stripes=1):
    """Run the kernel on two ``{(id, via): value}`` matrices, with one record per entry."""
    records = [
        {
            "id": [vector_id],
            "via": [via],
            "value": [value],
            "spread": [
                sum(
                    entry_value**2
                    for (entry_id, _), entry_value in matrix.items()
                    if entry_id == vector_id
                )
            ],
            "is_row": is_row,
            "tile": stripe,
        }
        for is_row, matrix in ((True, rows), (False, cols))
        for (vector_id, via), value in matrix.items()
        if is_row or kernel.stripe_of(vector_id, n_stripes) == stripe
    ]
    tile = pa.Table.from_pylist(sorted(records, key=lambda record: record["value"]))
    result = pa.Table.from_batches(
        kernel.best_cells(tile, scorer, n, np.array(fill, np.int64), n_stripes)
    )
    return {
        row["id"]: list(zip(row["cols"], row["scores"], strict=True))
        for row in result.to_pylist()
    }


def get_top_n(entries, n):
    return sorted(entries, key=lambda entry: (-entry[1], entry[0]))[:n]


@DETERMINISTIC_SETTINGS
@given(MATRICES, st.integers(1, 8))
def test_cosine_neighbors_match_brute_force(matrix, k):
    neighbors_by_id = compute_tile_top_n(matrix, matrix, kernel.Correlation(), k)
    assert {
        vector_id: entries for vector_id, entries in neighbors_by_id.items() if entries
    } == brute_force.neighbors(matrix, "user", k)


@DETERMINISTIC_SETTINGS
@given(MATRICES, MATRICES, st.integers(1, 8), st.sampled_from([1, 2, 4]))
def test_merged_zero_filled_stripes_match_global_top_n(profiles, weights, n, n_stripes):
    def compute_weighted_mean(target, candidate):
        rating_weight_pairs = [
            (r, weights.get((candidate, via), 0))
            for (vector_id, via), r in profiles.items()
            if vector_id == target
        ]
        total_weight = sum(weight for _, weight in rating_weight_pairs)
        return (
            brute_force.to_billionths(
                sum(r * weight for r, weight in rating_weight_pairs) / total_weight
            )
            if total_weight
            else 0
        )

    candidates = sorted({vector_id for vector_id, _ in weights})
    scorer = kernel.WeightedMean("col")
    stripes = [
        compute_tile_top_n(profiles, weights, scorer, n, candidates, i, n_stripes)
        for i in range(n_stripes)
    ]
    for target in {vector_id for vector_id, _ in profiles}:
        merged = get_top_n([entry for stripe in stripes for entry in stripe[target]], n)
        assert merged == get_top_n(
            [
                (candidate, compute_weighted_mean(target, candidate))
                for candidate in candidates
            ],
            n,
        )
