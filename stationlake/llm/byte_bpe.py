"""Byte-level BPE: texts to token ids and back, through the ``tokenizers`` library.

The vocabulary is a rank file (one base64 token and its rank a line). A
byte-level vocabulary stands for each byte by a printable character, so the
ranks are turned into such strings and merge rules for the library, and
decoding turns the strings back into bytes. Ids are packed as little-endian
unsigned 32-bit integers, the form in which training loaders map token files.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from stationlake.llm.batches import with_computed

RANK_FILE = "byte_bpe_50k.tiktoken"
# A text is cut by this pattern; each piece is encoded on its own.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# From here on, editions of Unicode differ in what is a letter; there the library itself cuts the text.
UNSETTLED = re.compile("[\u0530-\U0010ffff]")
# Pieces whose ids a worker remembers before it starts afresh.
REMEMBERED = 200_000
ID = np.dtype("<u4")


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable Latin-1 for itself, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


BYTE_CHARACTERS = dict(enumerate(byte_characters()))


def spelled(text: str) -> str:
    """The text's UTF-8 bytes as their characters, the form that byte-level models take."""
    return text.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two tokens that merge into this one when only lower ranks have been merged."""
    parts, limit = [token[i : i + 1] for i in range(len(token))], ranks[token]
    while len(parts) > 2:
        pairs = [ranks.get(a + b, limit) for a, b in zip(parts, parts[1:])]
        best = min(range(len(pairs)), key=pairs.__getitem__)
        if pairs[best] >= limit:
            break
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


def tokenizer_json(path: str) -> str:
    """The rank file as a tokenizer of the library, serialised to travel with a job."""
    ranks = read_ranks(path)
    spell = lambda token: token.decode("latin-1").translate(BYTE_CHARACTERS)
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        if len(token) > 1 and len(parts := _parts(token, ranks)) == 2:
            merges.append((spell(parts[0]), spell(parts[1])))
    return Tokenizer(models.BPE({spell(t): rank for t, rank in ranks.items()}, merges)).to_str()


@lru_cache(maxsize=2)
def _encoder(serialised: str) -> Callable[[str], bytes]:
    merge = Tokenizer.from_str(serialised).model.tokenize
    quick_cut = regex.compile(SPLIT).findall
    library_cut = pre_tokenizers.Split(Regex(SPLIT), "isolated").pre_tokenize_str
    known: dict[str, bytes] = {}

    def encode(text: str) -> bytes:
        pieces = [piece for piece, _ in library_cut(text)] if UNSETTLED.search(text) else quick_cut(text)
        if len(known) > REMEMBERED:
            known.clear()
        for piece in set(pieces).difference(known):
            known[piece] = np.array([token.id for token in merge(spelled(piece))], ID).tobytes()
        return b"".join(map(known.__getitem__, pieces))

    return encode


@lru_cache(maxsize=2)
def token_bytes(serialised: str) -> dict[int, bytes]:
    """The bytes of each token id: its string with the byte characters reversed."""
    back = {letter: byte for byte, letter in BYTE_CHARACTERS.items()}
    vocabulary = Tokenizer.from_str(serialised).get_vocab()
    return {i: bytes(back[letter] for letter in token) for token, i in vocabulary.items()}


def char_starts(text: str, ids: bytes, table: dict[int, bytes]) -> bytes:
    """For each token, the code point in which its first byte lies.

    A character split over several tokens has the same position in each.
    """
    lengths = np.fromiter((len(table[i]) for i in np.frombuffer(ids, ID).tolist()), np.int64)
    leads = (np.frombuffer(text.encode("utf-8"), np.uint8) & 0xC0) != 0x80
    starts = np.cumsum(lengths) - lengths
    return (np.cumsum(leads)[starts] - 1).astype(ID).tobytes() if len(starts) else b""


def encode(frame: DataFrame, path: str | None = None, text: str = "text", offsets: bool = False) -> DataFrame:
    """Adds ``token_ids`` and ``n_tokens`` of each whole text, and on request ``token_starts``.

    ``path`` is the rank file (by default the one in the folder that
    TOKENIZER_DIR names). No special tokens are added or recognised. NULL and
    empty texts have no tokens; columns of these names are replaced.
    """
    serialised = tokenizer_json(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def prepare():
        ids_of = _encoder(serialised)
        table = token_bytes(serialised) if offsets else {}

        def compute(texts):
            ids = [ids_of(value or "") for value in texts]
            made = [ids, [len(x) // ID.itemsize for x in ids]]
            if offsets:
                made.append([char_starts(t or "", x, table) for t, x in zip(texts, ids)])
            return made

        return compute

    results = [StructField("token_ids", BinaryType()), StructField("n_tokens", LongType())]
    if offsets:
        results.append(StructField("token_starts", BinaryType()))
    return with_computed(frame, [text], results, prepare)


def decode(frame: DataFrame, path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Adds ``decoded``: the bytes that the ids stand for, joined.

    Bytes, not a string: a sequence of tokens may begin or end inside a
    character. ``decoded.cast('string')`` reads whole texts. NULL has no bytes.
    """
    serialised = tokenizer_json(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def prepare():
        table = token_bytes(serialised)
        names = [table.get(i) for i in range(max(table) + 1)]
        return lambda packed: [
            [b"".join(map(names.__getitem__, np.frombuffer(x or b"", ID).tolist())) for x in packed]
        ]

    return with_computed(frame, [ids], [StructField("decoded", BinaryType())], prepare)
