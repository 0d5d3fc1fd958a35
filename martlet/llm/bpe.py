"""Byte-pair token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Runs of white space that are too long for the splitting pattern.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{5000,}")


@cache
def encoding(folder: str | None = None) -> tiktoken.Encoding:
    """The vocabulary RANKS_FILE of ``folder``, or of the folder that TOKENIZER_DIR names in this process."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoder(folder: str | None = None):
    """A function from a text to its token ids; any text will do. END_OF_TEXT in it is plain text."""
    return partial(_encode, encoding(folder))


#: The one special token of the vocabulary; its id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"


def encoder_with_special(folder: str | None = None):
    """As encoder, but every END_OF_TEXT in a text becomes its own id, as the vocabulary's JSON form has it."""
    own = encoding(folder)
    special = own.max_token_value + 1

    def encode(text: str) -> list[int]:
        first, *rest = text.split(END_OF_TEXT)
        ids = _encode(own, first)
        for part in rest:
            ids = [*ids, special, *_encode(own, part)]
        return ids

    return encode


def _encode(own: tiktoken.Encoding, text: str) -> list[int]:
    try:
        return own.encode_ordinary(text)
    except BaseException as error:  # the library's own kind derives from this one
        if type(error).__name__ != "PanicException":
            raise
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last space belongs to the word behind it
        ids += own.encode_ordinary(text[at : run.start()]) + own._encode_single_piece(text[run.start() : end])
        at = end
    return ids + own.encode_ordinary(text[at:])


def token_count(text: Column, folder: str | None = None) -> Column:
    """How many token ids a text has; a null text has none."""

    def count(texts: pa.Array) -> pa.Array:
        encode = encoder_with_special(folder)
        return pa.array([len(encode(value.as_py() or "")) for value in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)
