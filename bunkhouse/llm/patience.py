"""Patience diff: align two sequences on the elements that occur exactly once in each."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby

Match = tuple[int, int]
NumberedLines = list[tuple[int, Hashable]]


def _unique_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions = {}
    for pos in range(start, end):
        positions[lines[pos]] = None if lines[pos] in positions else pos
    return {line: pos for line, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Find the longest subsequence with increasing new positions, using patience sorting.

    ``matches`` must be sorted by old position.
    """
    pile_tops, chains = [], []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def align(old: Sequence[Hashable], new: Sequence[Hashable]) -> list[Match]:
    """Return the sorted ``(old, new)`` position pairs of the lines that the diff leaves unchanged."""
    matches = []
    regions = [(0, len(old), 0, len(new))]
    while regions:
        old_start, old_end, new_start, new_end = regions.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        old_unique, new_unique = _unique_line_positions(
            old, old_start, old_end
        ), _unique_line_positions(new, new_start, new_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, new_unique[line])
                for line, pos in old_unique.items()
                if line in new_unique
            ]
        )
        for old_pos, new_pos in anchors:
            regions.append((old_start, old_pos, new_start, new_pos))
            old_start, new_start = old_pos + 1, new_pos + 1
        if anchors:
            matches += anchors
            regions.append((old_start, old_end, new_start, new_end))
    return sorted(matches)


def common_blocks(old: NumberedLines, new: NumberedLines) -> Iterator[list[int]]:
    """Yield each block of matching lines that is contiguous in both sequences, as line numbers from ``new``."""
    matches = align([line for _, line in old], [line for _, line in new])
    for _, block in groupby(
        enumerate(matches),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    ):
        yield [new[new_pos][0] for _, (_, new_pos) in block]


class IndexedLines:
    """A long sequence, indexed by line for alignment against many short sequences."""

    def __init__(self, lines: Sequence[Hashable]):
        self.lines, self.places = lines, defaultdict(list)
        for pos, line in enumerate(lines):
            self.places[line].append(pos)

    def excerpt(self, other: Sequence[Hashable]) -> NumberedLines:
        """Return the lines shared with ``other``, plus the first line of each run of unshared lines.

        This gives the same alignment as the full sequence: unshared lines only terminate a block, so one per run suffices.
        """
        shared_positions = {
            pos for line in set(other) for pos in self.places.get(line, ())
        }
        required_positions = {
            0,
            *shared_positions,
            *(pos + 1 for pos in shared_positions),
        } - {len(self.lines)}
        return [(pos, self.lines[pos]) for pos in sorted(required_positions)]
