"""Token ids of texts and the bytes behind every id, from the files of public tokenizers.

The folder of the vocabulary files is an argument everywhere; without one, each Python
process looks where its environment variable ``TOKENIZER_DIR`` points.  A process loads
a vocabulary once.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np

BYTE_BPE = "byte_bpe_50k.tiktoken"
PIECE_BPE = "piece_bpe_32k.model"

# How byte-level BPE splits a text before merging, and the one special token of the vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def _path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TokenBytes:
    """The bytes of every token id, laid end to end."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of a sequence of ids."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ids) else 0)
        return self.data[at + np.repeat(self.starts[ids] - ends + lengths, lengths)]


@lru_cache(maxsize=None)
def _byte_bpe(folder: str | None):
    import tiktoken

    with open(_path(folder, BYTE_BPE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), ranks


def byte_bpe_ids(texts: list[str], folder: str | None = None, special: bool = False) -> list[np.ndarray]:
    """Byte-level BPE ids of each text; with ``special`` the end-of-text mark inside a text is one token."""
    encoding, _ = _byte_bpe(folder)
    allowed = {END_OF_TEXT} if special else set()
    return [encoding.encode_to_numpy(t, allowed_special=allowed, disallowed_special=()) for t in texts]


@lru_cache(maxsize=None)
def byte_bpe_bytes(folder: str | None = None) -> TokenBytes:
    _, ranks = _byte_bpe(folder)
    return TokenBytes(sorted(ranks, key=ranks.get))


@lru_cache(maxsize=None)
def _piece_bpe(folder: str | None):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=_path(folder, PIECE_BPE))


def piece_bpe_ids(texts: list[str], folder: str | None = None) -> list[np.ndarray]:
    """SentencePiece ids of each text; the model puts a space before a text that isn't empty."""
    return [np.array(ids, np.int64) for ids in _piece_bpe(folder).encode(texts, num_threads=1)]


@lru_cache(maxsize=None)
def piece_bpe_bytes(folder: str | None = None) -> TokenBytes:
    model = _piece_bpe(folder)
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return TokenBytes(
        [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
    )
