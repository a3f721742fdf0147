"""Packing against the tokenizer itself and against the limits of any packing."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.packing import pack_documents
from orderlens.llm.packing_plan import empty_sequences, first_fillings

TEXTS = ["<|endoftext|> a<|endoftext|>b <|endoftext", None, "", "Hello there, it's 2024!", "é ½ x² 日本語 ́ \x1c\x85 <|endoftext|>", "many words " * 300, "b " * 40, "b " * 40]


def test_every_id_has_one_place(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    packed = pack_documents(docs, file, size=100).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in enumerate(TEXTS):
        pieces = [r for r in packed if r.doc_id == doc_id]
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces[:-1]]]).tolist()
        assert all(r.length == 100 for r in pieces[1:])
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (s, at, n), (t, then, _) in zip(places, places[1:]):
        assert then == (at + n if s == t else 0) and at + n <= 100


def test_exchanges_empty_a_sequence():
    # Longest first leaves three sequences; 6+4 and 5+3+2 fill two.
    plan = first_fillings({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10)
    assert empty_sequences(plan, 10).total() == 2
    loose = {(6, 3): 1, (5, 4): 1, (2,): 1}
    assert empty_sequences(loose, 10).total() == 2


def test_exchanges_are_sought_among_all_sequences():
    # The 4 fits nowhere until it takes the place of the 3, which then fits beside any of the 70 pairs.
    plan = {(500 + i, 497 - i): 1 for i in range(70)} | {(990, 5, 3): 1, (4,): 1}
    assert empty_sequences(plan, 1000).total() == 71


def test_empty_table(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, file).select(F.count("*")).first()[0] == 0
