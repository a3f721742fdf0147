"""Licence texts in a corpus, found by their canonical wording."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import LINE_BREAK, bind, window_hashes
from orderlens.session import bounded_broadcast

# Spellings that licence texts use for the same word, as regular expressions.
EQUIVALENTS = {
    r"licen[cs]e": "license", r"sub license": "sublicense", r"copyright owner": "copyright holder",
    r"non commercial": "noncommercial", r"merchantibility": "merchantability", r"wilful": "willful",
    r"organi[sz]ation": "organization", r"https? ": "http ", r"\bversion (?=\d)": "v",
}
# Texts inside documents are looked for where so many of their first words stand.
ANCHOR_WORDS = 4
# "(c)" before a small letter or "You" numbers a clause.
COPYRIGHT_LINE = (r"^[^\p{L}\p{N}©]*((?i:copyright\s*(\(c\)|©|\d))|\([cC]\)\s++(?!You\b|\p{Ll})|©|"
                  r"(?i:all rights reserved)[^\p{L}]*$)")


def _plain_lines(text: Column) -> Column:
    """The lines of ``text`` in lower case, with single spaces for punctuation and white
    space, without copyright lines and those without words."""
    plain = lambda line: F.when(line.rlike(COPYRIGHT_LINE), F.lit("")).otherwise(
        F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))
    return F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), LINE_BREAK), plain), "")


def _respelled(text: Column) -> Column:
    """``text`` with one spelling for equivalent words."""
    for spelling, word in EQUIVALENTS.items():
        text = F.regexp_replace(text, spelling, word)
    return text


def _digests(lines: Column) -> Column:
    """The digest of the whole text first, then those of its single lines."""
    return F.when(F.size(lines) > 0, F.concat(
        F.array(F.sha2(_respelled(F.array_join(lines, " ")), 256)),
        F.transform(lines, lambda line: F.sha2(_respelled(line), 256))))


def _running_words(text: Column) -> Column:
    """All words of ``text`` in a row, whatever lines they stand on."""
    return F.array_remove(F.split(_respelled(F.array_join(_plain_lines(text), " ")), " "), "")


def _inner_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id`` and ``license_id`` where the words of a known text stand inside a document.

    The hashes of a known text's first and last words mark the places where it may stand;
    there, the digest of as many words as it has decides.  ``known`` has few rows.
    """
    texts = known.select("license_id", _running_words(F.col("text")).alias("w")).where(F.size("w") > 0).select(
        "license_id", "w", F.size("w").alias("n"), F.least(F.size("w"), F.lit(ANCHOR_WORDS)).alias("width"))
    found = None
    for width in sorted(row.width for row in texts.select("width").distinct().collect()):
        ends = lambda w: window_hashes(F.transform(w, lambda word: F.xxhash64(word)), width)
        passages = bounded_broadcast(texts.where(F.col("width") == width).select(
            "license_id", "n", ends(F.col("w")).alias("ends"), F.sha2(F.array_join("w", " "), 256).alias("digest")).select(
            "license_id", "n", "digest", F.col("ends")[0].alias("start"), F.element_at("ends", -1).alias("end")).distinct())
        places = docs.select("doc_id", bind(_running_words(F.col("text")), lambda w: F.struct(
            w.alias("words"), ends(w).alias("ends"))).alias("d")).select("doc_id", "d", F.posexplode("d.ends").alias("at", "start"))
        run = F.slice("d.words", F.col("at") + 1, F.col("n"))
        inside = places.join(passages, "start").where(F.get("d.ends", F.col("at") + F.col("n") - width) == F.col("end")).where(
            F.sha2(F.array_join(run, " "), 256) == F.col("digest")).select("doc_id", "license_id")
        found = inside if found is None else found.union(inside)
    return docs.sparkSession.createDataFrame([], "doc_id long, license_id string") if found is None else found


def license_matches(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: ``licenses`` (sorted ids of the known texts found) and
    ``whole_text`` (whether the document is nothing but a known text).

    ``known`` has ``license_id`` and ``text``.  A known text of several lines matches
    wherever its words stand in a row, however the lines are broken; one of a single line
    matches a whole document or a whole line of one.  Case, punctuation, copyright lines
    and spelling don't matter.  Needs ``doc_id`` and ``text``; null and empty texts match
    nothing, nor do known texts without words.  Rows that repeat a ``doc_id`` share their
    matches.  Texts of any length are searched whole; an empty table gives an empty result.
    """
    wording = known.select("license_id", _plain_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    digests = bounded_broadcast(wording.select("license_id", _digests(F.col("lines"))[0].alias("digest")).distinct())
    parts = docs.select("doc_id", F.posexplode(bind(_plain_lines(F.col("text")), _digests)).alias("part", "digest"))
    held = _inner_matches(docs, known.where(F.size(_plain_lines(F.col("text"))) > 1))
    found = parts.join(digests, "digest").select("doc_id", "license_id", "part").union(
        held.select("doc_id", "license_id", F.lit(1))).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("license_id")).alias("licenses"), (F.min("part") == 0).alias("whole_text"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
