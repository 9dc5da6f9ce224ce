"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence that is strictly increasing in the second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for idx, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [idx]
    subsequence = []
    idx = pile_tops[-1] if pile_tops else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[idx] for idx in span)
    return {words[idx]: idx for idx in span if counts[words[idx]] == 1}


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are anchors, and their longest common subsequence is kept. The gaps
    between anchors are aligned the same way, since a word that repeats overall may be unique within a gap. The common
    prefix and suffix of each gap are matched first.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        for end, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_span
                and template_span
                and text[text_span[end]] == template[template_span[end]]
            ):
                pairs.append((text_span[end], template_span[end]))
                text_span, template_span = (
                    text_span[remainder],
                    template_span[remainder],
                )
        if not (text_span and template_span):
            continue
        template_positions = _unique_word_positions(template, template_span)
        anchors = longest_increasing_subsequence(
            [
                (idx, template_positions[w])
                for w, idx in _unique_word_positions(text, text_span).items()
                if w in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            boundaries = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(boundaries)
            ]
    return sorted(pairs)
