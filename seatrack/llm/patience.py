"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors. The longest increasing subsequence of anchors
    is kept, and the gaps between them are aligned in the same way, since more words are unique within a gap.
    A gap without a unique word is anchored on the first occurrence of its least frequent shared word.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        start, end, template_start, template_end = gaps.pop()
        # Extend matches only from anchors, since matches at either end of the text may be coincidental.
        while (
            start
            and start < end
            and template_start < template_end
            and text[start] == template[template_start]
        ):
            pairs.append((start, template_start))
            start = start + 1
            template_start = template_start + 1
        while (
            start < end < len(text)
            and template_start < template_end
            and text[end - 1] == template[template_end - 1]
        ):
            end, template_end = end - 1, template_end - 1
            pairs.append((end, template_end))
        if anchors := _longest_increasing_subsequence(
            _find_anchors(
                text, range(start, end), template, range(template_start, template_end)
            )
        ):
            pairs += anchors
            for text_pos, template_pos in anchors:
                gaps.append((start, text_pos, template_start, template_pos))
                start = text_pos + 1
                template_start = template_pos + 1
            gaps.append((start, end, template_start, template_end))
    return sorted(pairs)


def _find_anchors(
    text: Sequence[Hashable],
    text_gap: range,
    template: Sequence[Hashable],
    template_gap: range,
) -> list[Pair]:
    if not text_gap or not template_gap:
        return []
    text_index = _index_word_positions(text, text_gap)
    template_index = _index_word_positions(template, template_gap)
    shared = [
        (text_positions, template_index[word])
        for word, text_positions in text_index.items()
        if word in template_index
    ]
    unique = [
        (text_positions, template_positions)
        for text_positions, template_positions in shared
        if len(text_positions) == len(template_positions) == 1
    ]
    selected = (
        unique
        or sorted(shared, key=lambda positions: len(positions[0]) + len(positions[1]))[
            :1
        ]
    )
    return [
        (text_positions[0], template_positions[0])
        for text_positions, template_positions in selected
    ]


def _index_word_positions(
    words: Sequence[Hashable], gap: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for pos in gap:
        positions[words[pos]].append(pos)
    return positions


def _longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second positions, using patience sorting.

    ``pairs`` must already be sorted by first position.
    """
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
