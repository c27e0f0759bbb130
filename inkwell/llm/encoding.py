"""Token ids of whole texts, encoded word by word.

Byte-level BPE never merges across the start of white space, so a text's ids are the ids of its words,
each with the white space before it, end to end.  Most words of a corpus repeat; each different one is
encoded once and then copied.  Tokens that the vocabulary adds to the merged ones, such as the end of a
text, have no white space in them; where one is written out in a text, it gets its own id.
"""

from __future__ import annotations

import base64
import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken

from inkwell.llm.tokens import BYTE_VALUES, IS_SPACE, flat_texts, slabs, slice_hashes
from inkwell.llm.windows import ragged

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space outside ASCII, as UTF-8.
WIDE_SPACES = [chr(c) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: Different words remembered by one worker; beyond that it starts afresh.
MOST_WORDS = 1_000_000


class WordEncoder:
    """Encodes columns of text with a byte-level BPE vocabulary (``byte_bpe_50k`` in ``folder``)."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
            self.added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.added)
        self.forget()

    def forget(self) -> None:
        self.words = np.empty(0, np.uint64)
        self.starts = self.counts = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, text: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.words) + len(words) > MOST_WORDS:
            self.forget()
        raw = text.tobytes()
        # Looking for added tokens word by word is slow, and few texts have any.
        written_out = any(token.encode() in raw for token in self.added)
        encode = partial(self.encoding.encode, allowed_special="all") if written_out else self.encoding.encode_ordinary
        encoded = [encode(raw[a:b].decode()) for a, b in zip(starts.tolist(), ends.tolist())]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        new = np.cumsum(counts) - counts + len(self.ids)
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in encoded for i in x), np.uint32, int(counts.sum()))))
        merged = np.concatenate((self.words, words))
        order = np.argsort(merged, kind="stable")
        self.words, self.starts, self.counts = merged[order], np.concatenate((self.starts, new))[order], np.concatenate((self.counts, counts))[order]

    def encode(self, texts: pa.Array):
        """For slabs of documents: their ids end to end, and ``n + 1`` offsets."""
        data, offsets = flat_texts(texts)
        for first, last in slabs(offsets, 4 << 20):
            text = data[offsets[first] : offsets[last]]
            own = offsets[first : last + 1] - offsets[first]
            if not len(text):
                yield np.empty(0, np.uint32), own
                continue
            space = IS_SPACE[text]
            cuts = np.flatnonzero(~space[:-1] & space[1:]) + 1
            cuts = np.unique(np.concatenate((cuts[~_after_wide_space(text, cuts)], own)))
            words, index, inverse = np.unique(slice_hashes(BYTE_VALUES[text], cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
            known = np.isin(words, self.words, assume_unique=True)
            if not known.all():
                if len(self.words) + np.count_nonzero(~known) > MOST_WORDS:
                    self.forget()
                    known[:] = False
                new = index[~known]
                self._learn(text, words[~known], cuts[new], cuts[new + 1])
            slot = np.searchsorted(self.words, words)[inverse]
            counts = self.counts[slot]
            ids = self.ids[ragged(self.starts[slot], counts)]
            totals = np.concatenate(([0], np.cumsum(counts)))
            yield ids, totals[np.searchsorted(cuts, own)]


def _after_wide_space(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space outside ASCII ends at each position; such a run must stay in one piece."""
    found = np.zeros(len(at), bool)
    for wide in (x.encode() for x in WIDE_SPACES):
        same = at >= len(wide)
        for i, byte in enumerate(wide):
            same &= text[at - len(wide) + i] == byte
        found |= same
    return found
