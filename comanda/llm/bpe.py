"""Byte-level BPE encoding of whole texts, each distinct word of a batch encoded once.

The vocabulary's split pattern always starts a new piece at a single space that
is followed by a visible character, so a text may be cut there without changing
its ids.  A batch is cut at such spaces, its distinct words are encoded in one
call, and the ids of every text are gathered from them with numpy.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text encoded at a time; a longer text forms a batch of its own.
BATCH_CHARS = 8_000_000
_ENCODERS: dict[str, "BatchEncoder"] = {}


def default_vocabulary() -> str:
    """Path of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BatchEncoder:
    """Encodes batches of texts; a special token written out in a text becomes its id, as in the published tokenizer."""

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in spec["model"]["vocab"].items() if i not in special.values()
        }
        self._bpe = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._special = list(special)
        known = ranks | {token.encode(): i for token, i in special.items()}
        #: Bytes of text that each id stands for.
        self.id_bytes = np.zeros(max(known.values()) + 1, np.int64)
        for token, i in known.items():
            self.id_bytes[i] = len(token)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the offsets where each text's ids begin and end."""
        if not texts:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        starts = split.offsets.to_numpy().astype(np.int64)
        coded = split.values.dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        # A space before white space or the end is no safe cut: such texts are encoded as they are.
        unsafe = np.array([not w or w[0].isspace() for w in words])
        whole = np.logical_or.reduceat(unsafe[codes], starts[:-1])
        # So are those with a special token, which may itself hold the place of a cut.
        whole |= np.array([any(s in t for s in self._special) for t in texts])
        heads = [t if direct else words[c] for t, direct, c in zip(texts, whole, codes[starts[:-1]])]
        tails = ["" if u else " " + w for w, u in zip(words, unsafe)]

        ids = np.array(self._bpe.encode_ordinary("".join(tails)), np.uint32)
        ends = np.cumsum(np.fromiter((len(w.encode()) for w in tails), np.int64, len(tails)))
        bounds = np.searchsorted(np.cumsum(self.id_bytes[ids]), ends, side="right")
        head_ids = [self._bpe.encode(h, allowed_special="all") if direct else self._bpe.encode_ordinary(h)
                    for h, direct in zip(heads, whole)]
        sizes = np.concatenate([
            np.diff(bounds, prepend=0), np.fromiter(map(len, head_ids), np.int64, len(heads)), [0]
        ])
        ids = np.concatenate([ids, np.array([i for h in head_ids for i in h], np.uint32)])
        first = np.cumsum(sizes) - sizes

        codes[np.repeat(whole, np.diff(starts))] = len(sizes) - 1
        codes[starts[:-1]] = len(words) + np.arange(len(texts))
        size = sizes[codes]
        ends = np.cumsum(size)
        picked = np.repeat(first[codes] - (ends - size), size) + np.arange(ends[-1])
        return ids[picked], np.concatenate([[0], ends])[starts]


def encoder(vocabulary: str) -> BatchEncoder:
    """The encoder of a vocabulary file, made once per Python worker."""
    if vocabulary not in _ENCODERS:
        _ENCODERS[vocabulary] = BatchEncoder(vocabulary)
    return _ENCODERS[vocabulary]


def text_batches(batches: Iterator[pa.RecordBatch], chars: int = BATCH_CHARS) -> Iterator[list[tuple]]:
    """Rows of Arrow batches in lists of about ``chars`` characters; the text is the last column."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            text = row[-1] or ""
            if rows and held + len(text) > chars:
                yield rows
                rows, held = [], 0
            rows.append((*row[:-1], text))
            held += len(text)
    if rows:
        yield rows
