"""Encode batches of text as token ids, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmill.llm.batches import TokenizedBatch, lists, lengths_to_offsets

_REMEMBERED_WORDS = 1 << 19
_REMEMBERED_WORD_BYTES = 48
_WORDS_PER_CALL, _TEXTS_PER_CALL = 256, 16
_SPACING_PROBE = " Two  words,\n\tthen 12\x0b\x0cmore\r\n"
_SPELLING_PROBE = ["Two", "WORDS,", "Café.", "straße,", "a."]
# Only Latin letters and an optional trailing period or comma, so that changing case cannot
# affect Unicode composition or produce a special token.
_PLAIN_WORD = "^[A-Za-zß-öø-ÿ]+[.,]?$"


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words matching ``_PLAIN_WORD`` and split off their trailing period or comma."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(pc.match_substring_regex(words, _PLAIN_WORD), normalized, words)


def _gather_token_ids(
    words: TokenizedBatch, vocabulary_ids: pa.ListArray
) -> pa.ListArray:
    ids_per_word = vocabulary_ids.take(words.codes)
    offsets = ids_per_word.offsets.take(lengths_to_offsets(words.counts))
    return pa.ListArray.from_arrays(offsets, ids_per_word.values)


class TokenEncoder:
    """Encodes texts without special tokens.

    If the tokenizer discards whitespace, texts can be encoded word by word. Each distinct word is
    then encoded once and recently used words are cached, which is several times faster. If it also
    ignores case and splits off punctuation, variants of a word share one cache entry.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *ids_per_word = self._ids([_SPACING_PROBE, *_SPACING_PROBE.split()])
        self._by_words = text_ids == list(chain(*ids_per_word))
        normalized = _normalize_words(pa.array(_SPELLING_PROBE)).to_pylist()
        self._simplifies = self._ids(_SPELLING_PROBE) == self._ids(normalized)
        if self._by_words:
            self._tokenizer.add_special_tokens(["\n"])
            self._known = self._encode_words(pa.array([], pa.string()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Table:
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        encoded = (self._ids(["\n".join(batch) + "\n"])[0] for batch in batches)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        is_separator = ids == self._tokenizer.token_to_id("\n")
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.table({"word": words, "ids": lists(ids[~is_separator], lengths)})

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding cache misses and updating the cache."""
        codes = pc.index_in(self._known["word"], vocabulary)
        hit_indices = codes.drop_null().to_numpy()
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[hit_indices] = False
        new_entries = self._encode_words(vocabulary.filter(is_miss))
        entries = pa.concat_tables([self._known.filter(codes.is_valid()), new_entries])
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), _REMEMBERED_WORD_BYTES)
        )
        recent_first = pa.concat_tables(
            [cacheable, self._known.filter(codes.is_null())]
        )
        self._known = recent_first.slice(0, _REMEMBERED_WORDS).combine_chunks()
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return entries["ids"].combine_chunks().take(order)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array. Null text yields an empty array."""
        if not self._by_words:
            batches = batched(texts.fill_null("").to_pylist(), _TEXTS_PER_CALL)
            return [
                np.array(ids, np.uint32)
                for batch in batches
                for ids in self._ids(list(batch))
            ]
        words = TokenizedBatch.of(texts)
        pieces = TokenizedBatch.of(
            _normalize_words(words.vocabulary) if self._simplifies else words.vocabulary
        )
        encoded = _gather_token_ids(
            words, _gather_token_ids(pieces, self._look_up(pieces.vocabulary))
        )
        return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return a per-process encoder, so that a worker reuses its word cache across tasks."""
    return TokenEncoder(definition)
