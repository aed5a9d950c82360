"""Token ids of whole texts under a byte-level BPE vocabulary.

The vocabulary is a ``tokenizer.json`` file. The session's driver reads it once and broadcasts
its few megabytes, so executors need no copy of the file. Words repeat far more often than
texts do, so each distinct word of a slice is encoded once and its ids are copied to every
place where it occurs.
"""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# How GPT-2 cuts text before merging bytes; the pattern is part of the vocabulary's definition.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A space starts a new piece exactly when a character other than white space follows it.
_SPACE_WITHOUT_WORD = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"

CACHED_WORDS = 300_000

_ENCODERS: dict[int, TextEncoder] = {}


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes arrays of texts; one per Python worker and vocabulary."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m)
                  for m in spec["model"]["merges"]]
        if any(np.diff([vocabulary[m] for m in merged]) <= 0):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        to_byte = _byte_of_character()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in vocabulary.items()
                 if token not in self.special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.exact = Tokenizer.from_str(tokenizer_json)
        self.cache: dict[str, list[int]] = {}

    def one(self, text: str) -> list[int]:
        if any(token in text for token in self.special):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.plain(text)

    def _word(self, word: str) -> list[int]:
        ids = self.cache.get(word)
        if ids is None:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            ids = self.cache[word] = self.plain(" " + word)
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids start (with the end appended)."""
        texts = pc.fill_null(texts, "")
        odd = pc.match_substring_regex(texts, _SPACE_WITHOUT_WORD)
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        whole = {i: texts[i].as_py() for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False))}
        lists = pc.split_pattern(pc.if_else(odd, "", texts), " ")
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        per_text = np.asarray(pc.list_value_length(lists), dtype=np.int64)
        first = np.cumsum(per_text) - per_text
        # The first word of a text has no space before it, so it gets an entry of its own.
        firsts = coded.dictionary.take(pa.array(codes[first])).to_pylist()
        pieces = [self._word(w) for w in coded.dictionary.to_pylist()]
        pieces += [self.one(whole[i]) if i in whole else self.plain(w)
                   for i, w in enumerate(firsts)]
        codes[first] = len(coded.dictionary) + np.arange(len(texts))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), np.uint32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        counts = sizes[codes]
        ends = np.cumsum(counts)
        ids = flat[np.arange(ends[-1] if len(ends) else 0)
                   + np.repeat(starts[codes] - (ends - counts), counts)]
        return ids, np.concatenate([(ends - counts)[first], ends[-1:]])


def encoder(tokenizer_json: str) -> TextEncoder:
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(tokenizer_json)
    return _ENCODERS[key]
