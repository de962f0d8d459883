import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer as Library

from rinkhouse.llm import tokenization
from tests.llm.helpers import by_id, documents

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names no tokenizer files", allow_module_level=True)


@pytest.fixture(scope="module")
def library():
    return Library.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _texts():
    rng = random.Random(7)
    odd = ["", " \n", "It's DON'T we'll", "a <|endoftext|> b<|startoftext|>", "Σας ΟΔΟΣ İstanbul ½ ² 12345", "\x1c\x1d x\x85y​z\x7f",
           "aaaaaaa aaaaaaaaaaaaaaaaa hahahahah oooooooo ------- ........ !!!!!", "中文字符 😀😀😀😀 école ﬁ ǅ", "x" * 3000, "ab" * 20000]
    return odd + ["".join(rng.choice("aaabcdeeinnorsttth  .é") for _ in range(rng.randint(1, 60))) for _ in range(3000)]


def test_ids_and_labels_equal_the_library(library):
    own = tokenization.word_tokenizer()
    labels = own.labels()
    for text in _texts():
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == expected, text[:80]
        assert " ".join(labels[i] for i in ids) == library.decode(ids, skip_special_tokens=False)


def test_caches_may_be_emptied_at_any_time(library, monkeypatch):
    monkeypatch.setattr(tokenization, "KEPT_WORDS", 3)
    monkeypatch.setattr(tokenization, "KEPT_CELLS", 3)
    own = tokenization.word_tokenizer()
    for text in _texts()[10:200]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_tables(spark, library):
    own = tokenization.word_tokenizer()
    docs = documents(spark, [None, "", "Hello there, hello", "Hello there, hello"])
    got = by_id(tokenization.decode(tokenization.encode(docs, own), own))
    assert [got[i].decoded for i in range(4)] == ["", "", "hello</w> there</w> ,</w> hello</w>", "hello</w> there</w> ,</w> hello</w>"]
    assert tokenization.encode(docs.limit(0), own).count() == 0
