"""Detect licence text in documents using a single suffix automaton built from all templates.

Each document's words are streamed through the automaton, which yields the longest template match
ending at each position. Phrases are extracted directly from these matches. Long matches that occur
in the same order in both the document and a notice are chained, so a notice is still detected when
names are filled in, words are changed or lines are omitted. The scan requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    split_batches,
    split_words,
)
from tallyhouse.llm.automaton import SuffixAutomaton
from tallyhouse.llm.corpus import document_id, text_or_empty
from tallyhouse.llm.license_texts import NOTICES, PHRASES

_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, licenses array<struct<"
    "start: bigint, end: bigint, label: string, template: string, coverage: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "start": "int64",
        "end": "int64",
        "label": "string",
        "template": "string",
        "coverage": "f8",
    }
)
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


class _Span(NamedTuple):
    start: int
    end: int
    label: str
    template: str
    coverage: float


class _Match(NamedTuple):
    """A maximal match of template words, with its exclusive end offset in the document."""

    end: int
    length: int
    state: int


class _Chain(NamedTuple):
    covered: int
    start: int
    end: int
    end_in_notice: int


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    min_match: int = 4,
    max_gap: int = 30,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `licenses` (spans sorted by start) for each input row.

    Each span has zero-based word offsets `start` and `end` (exclusive), a `label`, the matched
    `template` (the phrase, or the notice's label) and its `coverage` of that template from 0 to 1.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    `phrases` maps phrases to labels, and every occurrence produces a span. `notices` maps labels to
    notice text. Matches of at least `min_match` words are chained across gaps of up to `max_gap`
    words, and a chain is reported if it reaches `min_coverage`. When chains overlap, the best fit
    is kept, with ties broken alphabetically by label.

    Texts are never truncated. Null or empty texts have no words or spans. Rows with null or
    duplicate ids are scanned independently. Empty input produces empty output.
    """
    scanner = _Scanner(phrases, notices, min_match, max_gap, min_coverage)

    def scan_partition(batches: Batches) -> Batches:
        return map(scanner.scan, split_batches(batches, 1 << 20))

    return docs.select(document_id(), text_or_empty()).mapInArrow(
        scan_partition, _RESULT_SCHEMA
    )


class _Scanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage
        words, offsets = _words(pa.array([*phrases, *notices.values()], pa.string()))
        if not np.diff(offsets).all():
            raise ValueError("Every phrase and notice needs at least one word")
        words = words.dictionary_encode()
        self.vocabulary = words.dictionary
        templates = [
            words.indices[start:end].to_pylist() for start, end in pairwise(offsets)
        ]
        self.automaton = SuffixAutomaton(templates)
        self.shortest = min([min_match, *map(len, templates)])

        # Map each state to the complete phrases it accepts and its end positions in each notice.
        self.phrases_at = defaultdict(list)
        self.places_at = defaultdict(list)
        for (phrase, label), tokens in zip(phrases.items(), templates, strict=False):
            *_, (length, state) = self.automaton.matching_statistics(tokens)
            self.phrases_at[state].append((length, label, phrase))
        self.notice_words = {}
        for label, tokens in zip(notices, templates[len(phrases) :], strict=True):
            self.notice_words[label] = len(tokens)
            for end, state in self.automaton.matching_statistics(tokens):
                for suffix in self.automaton.suffix_states(state, min_match):
                    self.places_at[suffix].append((label, end))

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = _words(batch["text"])
        tokens = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        spans = [[] for _ in range(len(batch))]
        matches = defaultdict(list)
        for doc_idx, start, run in _iter_in_vocabulary_runs(
            tokens, offsets, self.shortest
        ):
            stats = [*self.automaton.matching_statistics(run), (0, 0)]
            for end, ((length, state), (next_length, _)) in enumerate(
                pairwise(stats), start + 1
            ):
                if length >= self.shortest:
                    spans[doc_idx] += self._phrases_ending(end, length, state)
                    if length >= max(self.min_match, next_length):
                        matches[doc_idx].append(_Match(end, length, state))
        for doc_idx, doc_matches in matches.items():
            spans[doc_idx] += self._best_of_overlapping(
                sorted(self._chain(doc_matches))
            )
        licenses = pa.array(
            [sorted(doc_spans) for doc_spans in spans], pa.list_(_SPAN_TYPE)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "licenses": licenses,
            }
        )

    def _phrases_ending(
        self, end: int, match_length: int, state: int
    ) -> Iterator[_Span]:
        for suffix in self.automaton.suffix_states(state, self.shortest):
            for length, label, phrase in self.phrases_at.get(suffix, ()):
                if length <= match_length:
                    yield _Span(end - length, end, label, phrase, 1.0)

    def _chain(self, matches: Sequence[_Match]) -> Iterator[_Span]:
        """Yield the best chain ending at each match and notice position, given `min_coverage`."""
        active_chains = defaultdict(list)
        for end, length, state in matches:
            for label, notice_end in self.places_at.get(state, ()):
                chains = [
                    prev
                    for prev in active_chains[label]
                    if end - length - prev.end <= self.max_gap
                ]
                best = _Chain(length, end - length, end, notice_end)
                for prev in chains:
                    gain = min(length, end - prev.end, notice_end - prev.end_in_notice)
                    if (
                        gain > 0
                        and notice_end - length - prev.end_in_notice <= self.max_gap
                    ):
                        best = max(
                            best,
                            _Chain(prev.covered + gain, prev.start, end, notice_end),
                        )
                active_chains[label] = [*chains, best]
                if (
                    coverage := best.covered / self.notice_words[label]
                ) >= self.min_coverage:
                    yield _Span(best.start, end, label, label, coverage)

    def _best_of_overlapping(self, spans: Sequence[_Span]) -> list[_Span]:
        def mismatch_key(span: _Span) -> tuple[int, str]:
            """Rank by missing minus matched notice words, then by label. Lower is better."""
            return (
                round((1 - 2 * span.coverage) * self.notice_words[span.label]),
                span.label,
            )

        selected: list[_Span] = []
        for span in spans:
            if selected and span.start < selected[-1].end:
                selected[-1] = min(selected[-1], span, key=mismatch_key)
            else:
                selected.append(span)
        return selected


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    return split_words(
        binary_array(data.tobytes().translate(_NORMALIZATION_TABLE), offsets)
    )


def _iter_in_vocabulary_runs(
    tokens: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (document index, word offset, tokens) for in-vocabulary runs of at least `min_length`.

    An out-of-vocabulary word resets the automaton to its root, so nothing between runs can match.
    """
    in_vocab = tokens >= 0
    continues_run = np.concatenate([[False], in_vocab]) & np.concatenate(
        [in_vocab, [False]]
    )
    continues_run[offsets] = False
    starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
    ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
    starts, ends = (
        starts[ends - starts >= min_length],
        ends[ends - starts >= min_length],
    )
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    for doc_idx, doc_start, start, end in np.column_stack(
        [doc_indices, offsets[doc_indices], starts, ends]
    ).tolist():
        yield doc_idx, start - doc_start, tokens[start:end].tolist()
