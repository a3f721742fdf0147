"""Fill-in-the-middle texts against a plain version that lists every token."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.boundary_sets import SPAN, ArrayContainer, BitmapContainer, PositionSet, RunContainer, container
from orderlens.llm.infilling import InfillingSettings, infilled_texts, restored, word_ends

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_match_plain_version_and_can_be_restored(spark):
    # Made-up texts: odd ones first, some longer than one or two containers.
    texts = [None, "", " ", " \n a", "one", "two words ", "ends in mark <M>", "a <<S b", "ünï 🙂 ünï x\t", "x" * 70_000]
    texts += [" ".join("ab" * (i % 5) for _ in range(i * 90)) for i in range(60)] + ["a b  " * 40_000, " " * SPAN + "end"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, form string, n int")
    got = infilled_texts(docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 3
    for row in got:
        assert tuple(row)[1:6] == plain_version(row.doc_id, texts[row.doc_id])
        assert row.back == (texts[row.doc_id] or "")
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert infilled_texts(docs.limit(0)).count() == 0


def test_each_container_finds_every_member():
    rng = random.Random(3)
    flags = {
        ArrayContainer: np.array([rng.random() < 0.01 for _ in range(SPAN)]),
        BitmapContainer: np.array([rng.random() < 0.4 for _ in range(SPAN)]),
        RunContainer: np.arange(SPAN) % 9000 > 100,
    }
    for kind, flag in flags.items():
        made = container(flag)
        assert isinstance(made, kind)
        members = np.flatnonzero(flag)
        assert [made.select(i) for i in range(0, len(members), 37)] == members[::37].tolist()
    whole = PositionSet([*flags.values(), np.array([True])])
    members = np.flatnonzero(np.concatenate([*flags.values(), [True]]))
    assert len(whole) == len(members)
    assert all(whole.select(i) == members[i] for i in [*range(0, len(members), 501), len(members) - 1])
    with pytest.raises(IndexError):
        whole.select(len(members))


def test_a_word_across_two_containers_ends_once():
    text = "a" * (SPAN - 1) + "bc d"
    ends = word_ends(text)
    assert [ends.select(i) for i in range(len(ends))] == [SPAN, SPAN + 2]


@pytest.mark.parametrize("marks", [("", "<S>", "<M>"), ("<S>", "<S>x", "<M>"), ("aba", "<S>", "<M>")])
def test_marks_that_could_be_mistaken_are_refused(marks):
    with pytest.raises(ValueError):
        InfillingSettings(prefix_mark=marks[0], suffix_mark=marks[1], middle_mark=marks[2])
