"""A suffix automaton (Blumer et al., 1985) over the words of one shard of passages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.batches import TokenizedBatch

_SEPARATOR, _UNKNOWN = -1, -2


class SuffixAutomaton:
    """Indexes every word sequence in its passages, with the lowest ``doc_id`` that contains it."""

    def __init__(self, doc_ids: pa.Array, texts: pa.Array):
        order = pc.sort_indices(doc_ids)
        tokenized = TokenizedBatch.of(texts.take(order))
        self._vocabulary = tokenized.vocabulary
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_docs = [0]
        codes, last_state = tokenized.codes.tolist(), 0
        passages = zip(
            doc_ids.take(order).to_pylist(), tokenized.starts, tokenized.counts
        )
        for doc_id, start, count in passages:
            for code in [*codes[start : start + count], _SEPARATOR]:
                last_state = self._extend(last_state, code, doc_id)

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int, first_doc: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self._first_docs.append(first_doc)
        return len(self._moves) - 1

    def _extend(self, state: int, code: int, doc_id: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[state] + 1, doc_id)
        while state >= 0 and code not in transitions[state]:
            transitions[state][code] = new_state
            state = links[state]
        if state < 0:
            return new_state
        next_state = links[new_state] = transitions[state][code]
        if lengths[next_state] > lengths[state] + 1:
            clone = self._add_state(
                transitions[next_state].copy(),
                links[next_state],
                lengths[state] + 1,
                self._first_docs[next_state],
            )
            links[next_state] = links[new_state] = clone
            while state >= 0 and transitions[state].get(code) == next_state:
                transitions[state][code] = clone
                state = links[state]
        return new_state

    def _matching_statistics(self, codes: list[int], doc_id: int) -> Iterator[int]:
        """Yield the longest match length ending at each word, among documents before ``doc_id``."""
        transitions, links = self._moves, self._links
        lengths = self._lengths
        first_docs = self._first_docs
        state = match_length = 0
        for code in codes:
            while True:
                next_state = transitions[state].get(code)
                if next_state is not None and first_docs[next_state] < doc_id:
                    state, match_length = next_state, match_length + 1
                    break
                if state == 0:
                    break
                state = links[state]
                match_length = lengths[state]
            yield match_length

    def maximal_matches(
        self, doc_ids: pa.Array, texts: pa.Array, min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (row, start, end) of maximal matches of ``min_words`` or more in earlier docs."""
        tokenized = TokenizedBatch.of(texts)
        code_mapping = (
            pc.index_in(tokenized.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )
        codes = code_mapping[tokenized.codes].tolist()
        passages = zip(doc_ids.to_pylist(), tokenized.starts, tokenized.counts)
        for row, (doc_id, start, count) in enumerate(passages):
            passage = [*codes[start : start + count], _UNKNOWN]
            prev_length = 0
            for end, match_length in enumerate(
                self._matching_statistics(passage, doc_id)
            ):
                if match_length <= prev_length and prev_length >= min_words:
                    yield row, end - prev_length, end
                prev_length = match_length
