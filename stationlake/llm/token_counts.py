"""Token counts without encoding every text: words that are one token are looked up.

A word-level BPE vocabulary cuts texts at white space and then into words,
digits and runs of signs. Those that it holds whole encode as one token; a
table of them, proved with the library itself before the job starts, settles
most of a corpus. Only the other words go through the merges, once per worker.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from stationlake.llm.batches import with_computed
from stationlake.llm.byte_bpe import spelled

TOKENIZER_FILE = "word_bpe_49k.json"
# How the vocabulary cuts lower-cased text.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
# Chunks between white space whose counts a worker remembers before it starts afresh.
REMEMBERED = 250_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The ASCII strings of the vocabulary that the library encodes as a single token."""
    ends = sorted(
        token.removesuffix(WORD_END)
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if token.endswith(WORD_END) and token.isascii() and token != WORD_END
    )
    made = tokenizer.encode_batch_fast(ends, add_special_tokens=False)
    return frozenset(word for word, one in zip(ends, made) if len(one.ids) == 1)


@lru_cache(maxsize=2)
def _counter(serialised: str, whole: frozenset[str]) -> Callable[[str], int]:
    tokenizer, words = Tokenizer.from_str(serialised), regex.compile(WORDS).findall
    merge, known = tokenizer.model.tokenize, {}
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def size(chunk: str) -> int:
        if not chunk.isascii() or any(name in chunk for name in special):
            return len(tokenizer.encode(chunk, add_special_tokens=False).ids)
        return sum(1 if word in whole else len(merge(spelled(word))) for word in words(chunk.lower()))

    def count(text: str) -> int:
        # Only blanks and line feeds: the library's own rules settle rarer white space.
        chunks = text.replace("\n", " ").split(" ")
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in set(chunks).difference(known):
            known[chunk] = size(chunk)
        return sum(map(known.__getitem__, chunks))

    return count


def count_tokens(frame: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """Adds ``n_tokens`` and ``n_bytes`` (UTF-8) of each whole text.

    ``path`` is a tokenizer file of the library with word ends (by default the
    one in the folder that TOKENIZER_DIR names). Nothing is added or cut;
    special strings inside a text are single tokens, as the library's default
    has it. NULL and empty texts count 0; columns of these names are replaced.
    """
    tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    serialised, whole = tokenizer.to_str(), whole_tokens(tokenizer)

    def prepare():
        count = _counter(serialised, whole)
        return lambda texts: [[count(value) if value else 0 for value in texts]]

    counted = with_computed(frame, [text], [StructField("n_tokens", LongType())], prepare)
    return counted.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
