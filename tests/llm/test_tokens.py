"""Token files against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ticklake.llm.distinct import DistinctCoder
from ticklake.llm.tokens import PartEncoder, describe_token_files, encode_texts, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(PATH)
ENCODER = PartEncoder(TOKENIZER)
PARTS = ["don't", "I'LL", "!'s", "x='s", "“,a", "é", "≠", "Σ", "ΑΣ.", " ", " ", "<|endoftext|>", "<|", "l'été", "İ", "ŉa", "ªb"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([*PARTS, *" \n\tabZ.,'!-59é日"]) | st.text(max_size=3), max_size=12).map("".join), max_size=5))
def test_equal_to_whole_texts(texts):
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    found = [0, []]
    sizes = []
    for ids, size in encode_texts(pa.array(texts, pa.string()), ENCODER, DistinctCoder()):
        found[1] += ids.tolist()
        sizes += size.tolist()
    expected = [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes == [len(x) for x in expected]
    assert found[1] == [i for x in expected for i in x]


def test_files(spark, tmp_path):
    rows = [(5, "Hello, world", 1), (2, None, 2), (9, "", 3), (3, "a b c " * 4000, 4), (4, "x", 5), (None, "null id", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    with open(PATH, encoding="utf-8") as file:
        write_token_files(docs, file.read(), str(tmp_path / "ids"), end_id=1)
    tokens = read_token_files(spark, str(tmp_path / "ids"))
    assert tokens.where("doc_id = 5").first().ids == TOKENIZER.encode("Hello, world", add_special_tokens=False).ids + [1]
    start, expected = 0, []
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array(TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, describe_token_files(tokens).collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    with open(PATH, encoding="utf-8") as file:
        write_token_files(spark.createDataFrame([], "doc_id long, text string"), file.read(), str(tmp_path / "ids"), 1)
    assert describe_token_files(read_token_files(spark, str(tmp_path / "ids"))).collect() == []
