"""Seed chaining and word-level alignment between two word sequences."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

from skyledger.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Chain score: +1 per matched word, minus this penalty per word skipped in either sequence.
GAP_COST = 0.05
# Alignment score: +1 per aligned word, minus EDIT_COST per edit. Extension stops after
# MAX_EDITS_WITHOUT_GAIN consecutive edits that do not improve the best score.
EDIT_COST = 4
MAX_EDITS_WITHOUT_GAIN = 4
# A gap between two matches that needs more edits than this is treated as unrelated text.
MAX_GAP_EDITS = 16

_ROUNDING_TOLERANCE = 1e-6
# Long runs of matching words are compared in slices of this size.
_STRIDE = 16


class SeedMatch(NamedTuple):
    """Seeds on one diagonal, the first at (`at`, `source_at`) and the last `reach` words later."""

    at: int
    source_at: int
    reach: int


class Passage(NamedTuple):
    """The word range [`first`, `stop`), which differs from its source by `edits` edits."""

    first: int
    stop: int
    edits: int


class _ExactRun(NamedTuple):
    """An exactly matching range [`first`, `stop`) of an alignment, preceded by `edits` edits."""

    first: int
    stop: int
    edits: int


def chain_matches(
    matches: Sequence[SeedMatch], seed_words: int
) -> Iterator[list[SeedMatch]]:
    """Split `matches`, sorted by text position, into the highest-scoring collinear chains.

    The gap cost is linear, so a match's best predecessor is a prefix maximum over the matches that
    end earlier in the source. A Fenwick tree over the end positions finds it in logarithmic time.
    """
    source_ends = sorted({match.source_at + match.reach for match in matches})
    sentinel = (float("-inf"), -1)
    tree = [sentinel] * (len(source_ends) + 1)
    scores, predecessors = [], []
    for match_idx, (pos, source_pos, span) in enumerate(matches):
        best = sentinel
        node = bisect_left(source_ends, source_pos)
        while node:
            best = max(best, tree[node])
            node = node & (node - 1)
        prefix_score = best[0] - GAP_COST * (pos + source_pos)
        scores.append(span + seed_words + max(prefix_score, 0))
        predecessors.append(best[1] if prefix_score > 0 else -1)
        entry = (scores[-1] + GAP_COST * (pos + source_pos + 2 * span), match_idx)
        node = bisect_left(source_ends, source_pos + span) + 1
        while node < len(tree):
            tree[node] = max(tree[node], entry)
            node += node & -node

    visited = {-1}
    for match_idx in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while match_idx not in visited:
            visited.add(match_idx)
            chain.append(matches[match_idx])
            match_idx = predecessors[match_idx]
        if chain:
            yield chain[::-1]


def _iter_wavefronts(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[dict[int, int]]:
    """Yield the furthest `words` position per diagonal (source offset) for 0, 1, 2, ... edits."""
    wavefront = {0: 0}
    for edits in count(1):
        for diag, pos in wavefront.items():
            stop = min(len(words), len(source) - diag)
            while pos < stop and words[pos] == source[pos + diag]:
                pos += 1
                while not pos % _STRIDE and (end := pos + _STRIDE) <= stop:
                    if words[pos:end] != source[pos + diag : end + diag]:
                        break
                    pos = end
            wavefront[diag] = pos
        yield wavefront
        get, diags = wavefront.get, range(
            -min(edits, len(words)), min(edits, len(source)) + 1
        )
        furthest = (
            (k, max(get(k, -1) + 1, get(k + 1, -1) + 1, get(k - 1, 0))) for k in diags
        )
        wavefront = {
            diag: min(pos, len(words), len(source) - diag) for diag, pos in furthest
        }


def _traceback(wavefronts: list[dict[int, int]], diag: int) -> list[_ExactRun]:
    """Trace back the exact runs from `diag` in the last wavefront. Some runs may be empty."""
    runs = []
    for edits in range(len(wavefronts) - 1, 0, -1):
        stop, previous = wavefronts[edits][diag], wavefronts[edits - 1]
        steps = (diag, 1), (diag + 1, 1), (diag - 1, 0)
        start, diag = max((previous[k] + step, k) for k, step in steps if k in previous)
        runs.append(_ExactRun(min(start, stop), stop, edits))
    return [_ExactRun(0, wavefronts[0][0], 0), *runs[::-1]]


def _extend_alignment(words: Sequence[int], source: Sequence[int]) -> list[_ExactRun]:
    """Return the best-scoring alignment of a prefix of `words` with a prefix of `source`."""
    best_length, best_edits, wavefronts = 0, 0, []
    for edits, wavefront in enumerate(_iter_wavefronts(words, source)):
        wavefronts.append(wavefront)
        furthest = max(wavefront.values())
        if furthest - EDIT_COST * edits > best_length - EDIT_COST * best_edits:
            best_length, best_edits = furthest, edits
        elif edits - best_edits >= MAX_EDITS_WITHOUT_GAIN:
            return _traceback(
                wavefronts[: best_edits + 1],
                max(wavefronts[best_edits], key=wavefronts[best_edits].get),
            )


def _align_gap(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> list[_ExactRun] | None:
    """Return the optimal global alignment, or None if it needs more than `max_edits` edits."""
    wavefronts = []
    final_diag = len(source) - len(words)
    for _, wavefront in zip(range(max_edits + 1), _iter_wavefronts(words, source)):
        wavefronts.append(wavefront)
        if wavefront.get(final_diag) == len(words):
            return _traceback(wavefronts, final_diag)
    return None


def edit_distance(
    words: Sequence[int], source: Sequence[int], max_edits: int
) -> int | None:
    """Return the word-level Levenshtein distance, or None if it exceeds `max_edits`."""
    runs = _align_gap(words, source, max_edits)
    return runs[-1].edits if runs else None


def _append(runs: list[_ExactRun], new_runs: list[_ExactRun]) -> None:
    """Extend `runs` in place with an alignment that starts where they end."""
    start, offset, edits = runs.pop()
    runs.append(_ExactRun(start, offset + new_runs[0].stop, edits))
    runs.extend(
        _ExactRun(offset + run.first, offset + run.stop, edits + run.edits)
        for run in new_runs[1:]
    )


def _find_maximal_passages(
    runs: list[_ExactRun], min_words: int, max_edit_rate: float
) -> Iterator[Passage]:
    """Yield the maximal passages of an alignment that satisfy `min_words` and `max_edit_rate`."""
    runs = [run for run in runs if run.first < run.stop]
    max_slack = list(
        accumulate((max_edit_rate * run.stop - run.edits for run in runs[::-1]), max)
    )
    covered_until = 0
    for start, _, edits in runs:
        last_run = runs[
            -1
            - bisect_left(
                max_slack, max_edit_rate * start - edits - _ROUNDING_TOLERANCE
            )
        ]
        if last_run.stop - start >= min_words and last_run.stop > covered_until:
            yield Passage(start, last_run.stop, last_run.edits - edits)
            covered_until = last_run.stop


def _find_exact_runs(
    chain: Sequence[SeedMatch], words: Sequence[int], source: Sequence[int]
) -> Iterator[Passage]:
    """Yield the maximal exact run around each match, since a chain may leave a run early."""
    stop_by_diag: dict[int, int] = {}
    for pos, source_pos, span in chain:
        if pos >= stop_by_diag.get(source_pos - pos, 0):
            left_len = next(
                _iter_wavefronts(words[:pos][::-1], source[:source_pos][::-1])
            )[0]
            right_len = next(
                _iter_wavefronts(words[pos + span :], source[source_pos + span :])
            )[0]
            stop_by_diag[source_pos - pos] = pos + span + right_len
            yield Passage(pos - left_len, pos + span + right_len, 0)


def align_chain(
    chain: Sequence[SeedMatch],
    words: Sequence[int],
    source: Sequence[int],
    min_words: int,
    max_edit_rate: float,
) -> Iterator[Passage]:
    """Yield the passages of `words` that repeat `source` along `chain`, extended at both ends.

    A gap between two matches is bridged if it needs at most `MAX_GAP_EDITS` edits. When both sides
    already reach `min_words`, the gap must also stay within twice `max_edit_rate`, so that
    unrelated text is not included. If an alignment has too many edits overall, every part of at
    least `min_words` words that meets the rate is still yielded. Passages may overlap.
    """
    chain = [
        m for m in chain if words[m.at :][: m.reach] == source[m.source_at :][: m.reach]
    ]
    exact_runs = _find_exact_runs(chain, words, source)
    yield from (run for run in exact_runs if run.stop - run.first >= min_words)
    runs: list[_ExactRun] = []
    for match, next_match in zip(chain, [*chain[1:], None]):
        if not runs:
            left_runs = _extend_alignment(
                words[: match.at][::-1], source[: match.source_at][::-1]
            )
            runs = [
                _ExactRun(match.at - r.stop, match.at - r.first, -r.edits)
                for r in left_runs[::-1]
            ]
        pos = match.at + match.reach
        source_pos = match.source_at + match.reach
        runs[-1] = runs[-1]._replace(stop=pos)
        if next_match:
            gap = words[pos : next_match.at]
            source_gap = source[source_pos : next_match.source_at]
            max_edits = min(
                int(2 * max_edit_rate * max(len(gap), len(source_gap))), MAX_GAP_EDITS
            )
            if (
                min(pos - runs[0].first, chain[-1].at + chain[-1].reach - next_match.at)
                < min_words
            ):
                max_edits = MAX_GAP_EDITS
            if gap_runs := _align_gap(gap, source_gap, max_edits):
                _append(runs, gap_runs)
                continue
        _append(runs, _extend_alignment(words[pos:], source[source_pos:]))
        yield from _find_maximal_passages(runs, min_words, max_edit_rate)
        runs = []
