import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickflow.llm.bpe import ByteBPE, encode_documents, tokenizer_spec

# Made-up fragments: white space of several kinds, contractions, scripts, a special token and parts of one.
FRAGMENTS = [*"aabbcd  eést'  \n\t\r\x85\xa0　\x1c\x00ñ漢字😀123½!?.", "'s", "'ll", "<|endoftext|>", "<|end", "the ", "    ", " \n", "ing"]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_text_equal_the_tokenizers_library(spec):
    ours, theirs = ByteBPE(spec), Tokenizer.from_str(spec)
    pick = random.Random(7)
    texts = ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 40))) for _ in range(5000)]
    for text in [*texts, "", "a" * 5000, " " * 3000, "ab" * 3000, "x " * 4000]:
        ids = ours.encode(text)
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text[:80])
        assert ours.decode(ids) == theirs.decode(expected, skip_special_tokens=False)


def test_null_empty_and_repeated_rows(spark, spec):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a b", "x"), (3, "a b", "x")]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: (bytes(r.ids), r.decoded) for r in encode_documents(docs, spec).collect()}
    assert got[1] == got[2] == (b"", "") and got[3][1] == "a b"
    assert encode_documents(docs, spec).count() == 4
    assert encode_documents(docs.limit(0), spec).count() == 0
