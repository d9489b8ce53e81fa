import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from stationlake.llm import byte_bpe, token_counts

# Made-up texts: scripts, signs, white space of all kinds, special strings, long runs.
ODD = [None, "", " ", "Hello  world's\n\n end ", "naïve café 123,456", "é̀ ß İ ΑΣ", "中文字符と日本語", "😀👩‍👩‍👧 ok",
       "<|endoftext|> a<|startoftext|>b", "\x1c\x85  x", "a" * 5000, "!?" * 900, "''s 's't 'LL"]


def texts():
    draw = random.Random(3)
    letters = "aB é1'\n\t.中😀_- "
    return ODD + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(200)]


def frame(spark):
    rows = [(i, text, "kept", -1) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id int, text string, note string, n_tokens int")


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    wanted = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(frame(spark), offsets=True)).collect()
    assert len(rows) == len(texts())
    for row in rows:
        text = row.text or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == wanted.encode_ordinary(text) and row.n_tokens == len(ids) and row.note == "kept"
        assert bytes(row.decoded).decode() == text
        starts = np.frombuffer(row.token_starts, "<u4").tolist()
        assert starts == wanted.decode_with_offsets(ids)[1]


def test_counts_equal_those_of_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    for row in token_counts.count_tokens(frame(spark)).collect():
        text = row.text or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids), repr(text)
        assert row.n_bytes == len(text.encode())


def test_empty_table(spark):
    empty = frame(spark).limit(0)
    assert byte_bpe.decode(byte_bpe.encode(empty)).count() == 0
    assert token_counts.count_tokens(empty).count() == 0
