"""Patience diff over sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence

Positions = dict[int, list[int]]


def find_common_blocks(
    lines: Sequence[int],
    sizes: Sequence[int],
    other_lines: Sequence[int],
    seeds: Iterable[Sequence[int]],
    min_size: int,
) -> list[tuple[int, int]]:
    """Return the ranges of ``lines`` that match contiguous blocks of ``other_lines``.

    A block qualifies only if its line ``sizes`` sum to at least ``min_size``. ``seeds`` holds the matches that
    identified the other document as a candidate, as (start in ``lines``, stop in ``lines``, start in ``other_lines``).
    If the alignment misses a seed because it was moved or repeated, that seed is also extended into a block.
    """
    match_mask = bytearray(len(lines) + 1)

    def extend_match(pos: int, other_pos: int) -> int:
        start = pos - _common_prefix_length(
            lines, other_lines, range(pos - 1, -1, -1), range(other_pos - 1, -1, -1)
        )
        stop = pos + _common_prefix_length(
            lines,
            other_lines,
            range(pos, len(lines)),
            range(other_pos, len(other_lines)),
        )
        if sum(sizes[start:stop]) >= min_size:
            match_mask[start:stop] = b"\1" * (stop - start)
        return stop

    stop_by_offset: dict[int, int] = {}
    for pos, other_pos in sorted(
        patience_diff(lines, index_line_positions(lines), other_lines).items()
    ):
        if pos >= stop_by_offset.get(pos - other_pos, 0):
            stop_by_offset[pos - other_pos] = extend_match(pos, other_pos)

    next_unmatched = -1
    for start, stop, other_pos in sorted(seeds):
        if next_unmatched < start or match_mask[next_unmatched]:
            next_unmatched = match_mask.index(0, start)
        if next_unmatched < stop:
            extend_match(start, other_pos)
    return find_consecutive_ranges(
        position for position, is_matched in enumerate(match_mask) if is_matched
    )


def patience_diff(
    lines: Sequence[int], line_index: Positions, other_lines: Sequence[int]
) -> dict[int, int]:
    """Map positions in ``lines`` to matching positions in ``other_lines``, preserving the order of both.

    The longest increasing subsequence of lines that are unique on both sides anchors the alignment, and the gaps
    between anchors are aligned in the same way. In a gap without anchors, only the common prefix and suffix match.
    """
    matches: dict[int, int] = {}
    gaps = [(range(len(lines)), range(len(other_lines)))]
    while gaps:
        span, other_span = gaps.pop()
        if anchors := _longest_increasing_subsequence(
            _unique_pairs(line_index, span, other_lines, other_span)
        ):
            matches.update(anchors)
            bounds = [
                (span.start - 1, other_span.start - 1),
                *anchors,
                (span.stop, other_span.stop),
            ]
            sub_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            )
            gaps.extend(gap for gap in sub_gaps if all(gap))
        else:
            for _ in ("first", "last"):
                n_equal = _common_prefix_length(lines, other_lines, span, other_span)
                matches.update(zip(span[:n_equal], other_span))
                span = span[n_equal:][::-1]
                other_span = other_span[n_equal:][::-1]
    return matches


def index_line_positions(lines: Sequence[int]) -> Positions:
    """Map each line hash to its positions, in ascending order."""
    line_index = defaultdict(list)
    for position, line in enumerate(lines):
        line_index[line].append(position)
    return dict(line_index)


def find_consecutive_ranges(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, stop)`` ranges."""
    ranges: list[tuple[int, int]] = []
    for position in sorted(positions):
        start = ranges.pop()[0] if ranges and ranges[-1][1] == position else position
        ranges.append((start, position + 1))
    return ranges


def _unique_pairs(
    line_index: Positions, span: range, other_lines: Sequence[int], other_span: range
) -> list[tuple[int, int]]:
    pairs = []
    for line, other_positions in index_line_positions(
        other_lines[other_span.start : other_span.stop]
    ).items():
        positions = line_index.get(line, [])
        first = bisect_left(positions, span.start)
        if len(other_positions) == 1 and bisect_left(positions, span.stop) == first + 1:
            pairs.append((positions[first], other_span.start + other_positions[0]))
    return sorted(pairs)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, other_pos) in enumerate(pairs):
        pile = bisect_left(pile_tops, other_pos, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _common_prefix_length(
    lines: Sequence[int], other_lines: Sequence[int], span: range, other_span: range
) -> int:
    """Count the matching lines along both ranges, stopping at the first mismatch."""
    mismatches = (
        n
        for n, (pos, other_pos) in enumerate(zip(span, other_span))
        if lines[pos] != other_lines[other_pos]
    )
    return next(mismatches, min(len(span), len(other_span)))
