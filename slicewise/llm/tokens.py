"""Byte-level BPE and piece vocabularies: token ids of whole texts and the bytes of each token."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level BPE splits a text before it merges bytes within the parts.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: Runs of blanks from this length on are cut out before the pattern sees them, as it needs stack for each blank.
LONG_RUN = 1 << 16
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)

_encoders: dict[str, tiktoken.Encoding] = {}
_pieces: dict[str, sentencepiece.SentencePieceProcessor] = {}


def encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, with its end-of-text mark; each worker reads the file once."""
    if path not in _encoders:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[path] = tiktoken.Encoding(
            os.path.basename(path), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
        )
    return _encoders[path]


def encoded(encoding: tiktoken.Encoding, text: str, marks: bool = True) -> np.ndarray:
    """The ids of ``text``, however long its runs of blanks; without ``marks`` an end-of-text mark is plain text."""
    allowed = {END_OF_TEXT} if marks else set()
    parts, at = [], 0
    for run in _LONG_BLANKS.finditer(text) if len(text) >= LONG_RUN else ():
        # The last blank belongs to what follows, unless the text ends here.
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], allowed_special=allowed, disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    rest = encoding.encode_to_numpy(text[at:], allowed_special=allowed, disallowed_special=())
    return np.concatenate([*parts, rest]) if parts else rest


def piece_model(path: str) -> sentencepiece.SentencePieceProcessor:
    """A sentencepiece model; each worker reads the file once."""
    if path not in _pieces:
        _pieces[path] = sentencepiece.SentencePieceProcessor(model_file=path)
    return _pieces[path]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id stands for: its piece in UTF-8 with plain blanks, or the one byte that it names."""
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
