"""Corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

import base64
import hashlib
import random
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.classifier import CoTraining, classify_documents
from orderlens.llm.decontamination import contamination
from orderlens.llm.extraction import extract_text
from orderlens.llm.license_texts import known_licenses
from orderlens.llm.licenses import license_matches
from orderlens.llm.line_dedup import LineRules, remove_boilerplate
from orderlens.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from orderlens.llm.quality import STATISTICS, QualityRules, judge_quality, robust_estimates
from orderlens.llm.url_filter import UrlRule, filter_urls
from orderlens.llm.warc import ArchiveSettings, archive_index, read_archives, write_archives
from orderlens.session import scratch_path

DOCS = "doc_id long, text string, lang string, source string, kept string, count int"
WORDS = [a + b for a in "ba de fi go lu ma ne po ru si ta vo".split() for b in "k l m n r s t x z".split()]


def docs(spark, texts, sources=("one",)):
    """Documents with columns beside the needed ones whose names clash with results."""
    rows = [(i, t, "en" if i % 7 else None, sources[i % len(sources)], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


ODD = [None, "", " \n\t", "word", "Ünï ünï", "a b", "tie tie tie", "tie tie tie"]


def repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_quality_counts_match_plain_python(spark):
    texts = [*ODD, "a b c a b c d", "x x x x x", "p q r s p q r", "#1 a|b\n#1 a|b\n\n\n z", prose(1, 90) + "\n" + prose(1, 40)]
    got = {r.doc_id: r for r in judge_quality(docs(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.split()]
        n_repeat = repeated_words(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), n_repeat)
        assert got[i].base_failed == (len(words) < 50 or 100 * n_repeat > 50 * len(words))


def test_outliers_of_a_source_are_rejected_and_others_kept(spark):
    texts = [prose(i, 120) for i in range(80)] + ["## ".join(prose(i, 120).split()) for i in range(80, 90)]
    got = {r.doc_id: r.kept for r in judge_quality(docs(spark, texts), QualityRules(min_group=20)).collect()}
    languages = {i for i in got if i % 7}  # the others, without a language, are a small group of their own
    assert {i for i in languages if not got[i]} == {i for i in languages if i >= 80}


def test_robust_estimate_comes_near_the_smallest_determinant(spark):
    # Made-up vectors: a compact cloud, and a third as many rows in one tight heap, so far off that
    # the cloud alone has the smallest determinant, however the random vectors are drawn.
    rng = np.random.default_rng(2)
    cloud = rng.multivariate_normal([0, 0, 0, 0], np.eye(4) + 0.5, 30)
    heap = rng.normal(20, 0.2, (10, 4))
    z = np.concatenate([cloud, heap])
    rules = QualityRules(min_group=1, kept_share=0.75, spread_floor=(1e-4,) * 4, settled=1e-6)
    vectors = spark.createDataFrame([("g", *map(float, row)) for row in z], ["g", *STATISTICS])
    got = robust_estimates(vectors, ["g"], rules, scratch_path(spark, "estimates")).first()

    def settle(rows):
        while True:
            centre, spread = z[rows].mean(0), np.cov(z[rows].T, bias=True)
            d2 = np.einsum("ij,jk,ik->i", z - centre, np.linalg.inv(spread), z - centre)
            closest = np.sort(np.argsort(d2, kind="stable")[:30])
            if np.array_equal(closest, rows):
                return np.linalg.slogdet(spread)[1]
            rows = closest

    best = min(settle(rows) for rows in [np.arange(30), *(np.sort(rng.choice(40, 30, replace=False)) for _ in range(300))])
    assert best - 1e-6 <= got.log_det < best + 0.2 < np.linalg.slogdet(np.cov(z.T))[1] - 2
    assert np.allclose([got[f"m_{i}"] for i in range(4)], cloud.mean(0), atol=0.3)


def test_junk_in_a_rare_language_is_rejected_too(spark):
    texts = [prose(i, 120) for i in range(30)] + ["## ".join(prose(i, 120).split()) for i in range(30, 33)] + ["Other"]
    got = {r.doc_id: (r.kept, r.distance) for r in judge_quality(docs(spark, texts).withColumn("lang", F.lit("xx"))).collect()}
    assert {i for i, (kept, _) in got.items() if not kept} == {30, 31, 32, 33}
    assert judge_quality(docs(spark, ["too short"])).first().distance is None


@pytest.mark.parametrize("centres", [8, 1])
def test_near_duplicates_match_brute_force(spark, centres):
    rng = random.Random(5)
    texts = list(ODD)
    for group in range(12):
        base = prose(group, 150).split()
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.choice([0, 2, 6, 9, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 2]) for i in range(max(len(w) - 1, 1))} if w else set()
            for w in ((t or "").lower().split() for t in texts)]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    got = near_duplicates(docs(spark, texts), NearDuplicateSettings(shingle_words=2, centres=centres)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


def test_contamination_matches_brute_force(spark):
    items = [prose(100, 30), prose(101, 13), "only five short words here", None, "...", prose(100, 30)]
    texts = [*ODD, items[0], prose(1, 40) + " " + items[1].upper() + ", " + prose(2, 300), "x only FIVE short-words here y",
             " ".join(items[0].split()[:12]), prose(3, 50) + " " + " ".join(items[0].split()[5:25]), prose(4, 400)]
    windows = {}
    for item, text in enumerate(items):
        words = (text or "").replace(".", " ").split()
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in contamination(docs(spark, texts), bench).collect()}
    for i, text in enumerate(texts):
        words = (text or "").lower().replace(",", " ").replace("-", " ").split()
        hit, found = set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_lines_of_many_sites_stay_in_one_document_only(spark):
    sites = [f"site{i}" for i in range(12)]
    texts = [f"{prose(i, 30)}\nShared footer\n{prose(i + 50, 20)}" for i in range(12)] + [None, "", "Shared footer"]
    got = {r.doc_id: r for r in remove_boilerplate(docs(spark, texts, sites), LineRules(min_sites=10)).collect()}
    assert "Shared footer" in got[0].text
    assert all(got[i].text == texts[i].replace("Shared footer\n", "") and got[i].removed_lines == 1 for i in range(1, 12))
    assert [got[i].text for i in (12, 13, 14)] == texts[12:]  # a text that is all boilerplate is left alone


def test_lines_of_many_sites_go_even_if_most_of_a_text(spark):
    sites = [f"site{i}" for i in range(12)]
    passage = prose(99, 60)
    texts = [f"{passage}\nOwn {i}" for i in range(12)] + [f"{prose(98, 9)}\n{prose(97, 9)}"] * 12
    got = {r.doc_id: r.text for r in remove_boilerplate(docs(spark, texts, sites), LineRules(min_sites=10)).collect()}
    assert [got[i] for i in range(12)] == [texts[0], *[f"Own {i}" for i in range(1, 12)]]
    assert [got[i] for i in range(12, 24)] == texts[12:]  # whole copies


def test_archives_round_trip_with_segments_and_revisits(spark):
    html = ["<p>long é</p>" * 60, None, "", "WARC/1.1\r\n\r\nnot a record", "short", "short", "<p>long é</p>" * 60]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    path = scratch_path(spark, "archives")
    write_archives(pages, path, ArchiveSettings(segment_bytes=100, chunk_bytes=33))
    records = read_archives(spark, path)
    payloads = {r.record_id.split(":")[2]: r.payload for r in records.where("type = 'response'").collect()}
    got = {r.page_id: r for r in archive_index(records).collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        first = next(k for k, other in enumerate(html) if (other or "") == (h or ""))
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == (
            len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
            "response" if first == i else "revisit", None if first == i else first)
        assert payloads[str(first)] == raw


def test_repeated_rows_and_reused_ids_are_archived_each(spark):
    long, other = "<p>long</p>" * 50, "<p>else</p>" * 50
    rows = [(1, "http://h/", long, 3), (1, "http://h/", long, 3), (1, "http://h/", other, 3), (2, None, long, 3), (2, None, "s", 3), (2, None, "s", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    path = scratch_path(spark, "archives")
    write_archives(pages, path, ArchiveSettings(segment_bytes=100))
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in archive_index(read_archives(spark, path)).collect())
    assert got == [(1, 550, "response", None)] * 3 + [(2, 1, "response", None)] * 2 + [(2, 550, "revisit", 1)]
    write_archives(pages.limit(0), empty := scratch_path(spark, "archives"))
    assert read_archives(spark, empty).count() == 0


def test_main_text_leaves_out_page_furniture(spark):
    page = ('<html><head><title>T</title><style>p{{}}</style></head><body><header>Top</header><ul class="main-menu"><li>Menu</ul>'
            '<div class="post-{0}"><h2>Head &amp; tail</h2><p>First\n  part<br>goes on<p>{1}</p><form>Search</form></div>'
            '<div id="comments"><p>I disagree with all of this at great length, every single word.</p></div>'
            '<aside>Side</aside><script>var t="</p>";</script><footer>End</footer></body></html>')
    rows = [(i, "http://a.b/x", page.format(i, "Second part. " * (20 * (i > 0)))) for i in range(5)]
    rows += [(5, None, None), (6, "http://c.d/", ""), (7, "http://c.d/", "plain < text")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Head & tail\n\nFirst part goes on"
    assert got[1] == "Head & tail\n\nFirst part goes on\n\n" + ("Second part. " * 20).strip()
    assert (got[5], got[6], got[7]) == ("", "", "plain < text")


def test_article_text_in_boxes_named_like_furniture_stays(spark):
    # Class names made up to hold words such as share and comment.
    kept, lost = ["market-share", "comment-on-policy", "noticeOfWorks", "adoption"], ["social-share", "comments", "topAd", "related-posts", "ad x1"]
    boxes = "".join(f'<div class="{name}"><p>In {name}.</p></div>' for name in kept + lost)
    pages = spark.createDataFrame([(1, "http://a.b/", f"<article><h1>T</h1>{boxes}</article>", "t")], "page_id long, url string, html string, text string")
    assert extract_text(pages).first().text == "\n\n".join(["T", *[f"In {name}." for name in kept]])


@pytest.mark.parametrize("odd", ["<div>x", "<b>", "<a ", "<!--", '<a href="', "</", "<ul><li>x", "<i><div><b></i>", "<a href=//x.y "])
def test_odd_pages_take_seconds(spark, odd):
    page = "<article><p>Text</p></article>" + odd * (1_000_000 // len(odd))
    pages = spark.createDataFrame([(1, "http://a.b/", page)], "page_id long, url string, html string")
    began = time.monotonic()
    assert extract_text(pages).first().text.startswith("Text")
    assert filter_urls(pages, []).first().verdict == "allow"
    assert time.monotonic() - began < 60


@pytest.mark.parametrize("outer", ["article", "main", 'div class="post"'])
def test_main_text_of_a_page_in_sections_is_whole(spark, outer):
    parts = ["<section><h2>Part</h2><p>{0}</p></section>", '<div class="part"><div class="text"><p>{0}</p></div></div>']
    rows, want = [], []
    for i in range(10):
        part, n = parts[i // 5], 1 if i % 5 == 0 else 6  # one page of each host has a single short section
        texts = [prose(10 * i + k, 4 if n == 1 else 80) for k in range(n)]
        rows.append((i, f"http://h{i // 5}/", f"<body><div><a href=/>Home</a></div><{outer}><h1>Title {i}</h1><p>Intro</p>"
                     f"{''.join(map(part.format, texts))}</{outer.split()[0]}><div><a href=/>Next</a></div></body>"))
        want.append("\n\n".join([f"Title {i}", "Intro", *[f"Part\n\n{t}" if i < 5 else t for t in texts]]))
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(10)] == want


def test_license_wording_is_matched_whatever_its_dress(spark):
    known = spark.createDataFrame([("X", "Copyright (c) 1999 A\nYou may copy this licence, freely."), ("N", "...")],
                                  "license_id string, text string")
    texts = [*ODD, "Copyright 2020 B\nYOU MAY COPY\nthis license freely", "intro\nYou may copy this License: freely!",
             "You may not copy this license freely"]
    got = {r.doc_id: (r.licenses, r.whole_text) for r in license_matches(docs(spark, texts), known).collect()}
    n = len(ODD)
    assert (got[n], got[n + 1], got[n + 2]) == ((["X"], True), (["X"], False), ([], False))
    assert all(got[i] == ([], False) for i in range(n))


def test_full_license_texts_are_found_also_inside_documents(spark):
    known = {}
    for r in known_licenses(spark).collect():
        known[r.license_id] = max(known.get(r.license_id, ""), r.text, key=len)
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MIT", "MPL-2.0"]
    commented = ["\n".join(f" * {line}" for line in textwrap.wrap(known[n], 50)) for n in ("MIT", "BSD-2-Clause")]
    texts = [known[n] for n in names] + [f"/* Parser\n{c}\n */\nint main() {{}}" for c in commented]
    got = {r.doc_id: (r.licenses, r.whole_text) for r in license_matches(docs(spark, texts), known_licenses(spark)).collect()}
    assert [got[i] for i in range(len(texts))] == [([n], True) for n in names] + [(["MIT"], False), (["BSD-2-Clause"], False)]


def test_known_texts_inside_documents_match_a_plain_search(spark):
    rng = random.Random(8)
    alphabet = ["aa", "bb", "cc"]  # few words, so that starts and ends of the known texts often stand alone
    lines = lambda n: "\n".join(" ".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(n))
    known = [(f"L{i}", lines(2 + i % 3)) for i in range(12)] + [("two", "aa\nbb"), ("none", " \n--")]
    texts = [*ODD, *[lines(rng.randint(1, 12)).upper() for _ in range(60)], known[0][1], "zz " + known[1][1].replace("\n", ", ") + " zz"]
    rows = license_matches(docs(spark, texts), spark.createDataFrame(known, "license_id string, text string")).collect()
    flat = lambda text: f" {' '.join((text or '').lower().replace(',', ' ').split())} "
    assert {r.doc_id: r.licenses for r in rows} == {
        i: sorted({name for name, text in known[:-1] if flat(text) in flat(t)}) for i, t in enumerate(texts)}
    assert license_matches(docs(spark, ["x"]).where("false"), known_licenses(spark)).count() == 0


def test_urls_follow_rules_then_links(spark):
    rows = [(0, "HTTP://Good.com/a?b", '<a href="//mid.org/x">'), (1, "http://mid.org", ""), (2, "http://spam.org/z#/q", "<a href=http://bad.net/>"),
            (3, "http://bad.net/1", None), (4, None, None), (5, "no scheme", ""), (6, "http://notgood.com/", "")]
    rules = [UrlRule("allow", "good.com"), UrlRule("block", "net")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {0: ("good.com", "/a", "good.com/", "allow"), 1: ("mid.org", "", None, "allow"),
                   2: ("spam.org", "/z", None, "block"), 3: ("bad.net", "/1", "net/", "block"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("notgood.com", "/", None, "allow")}


def test_unrelated_listed_hosts_change_no_verdict(spark):
    rows = [(0, "http://far.org/", "<a href=http://near.org/>"), (1, "http://near.org/", "<a href=http://bad.net/>"),
            (2, "http://bad.net/", ""), (3, "http://good.com/", "<a href=http://both.org/>"),
            (4, "http://both.org/", "<a href=http://bad.net/><a href=http://h1.org/>")]
    more = {kind: spark.range(10, 20_010).selectExpr("id page_id", f"concat('http://x', id, '.{kind}/') url", "'' html")
            for kind in ("net", "com")}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [UrlRule("allow", "com"), UrlRule("block", "net")]
    few, blocked, allowed = ({r.page_id: (r.verdict, r.trust, r.distrust) for r in filter_urls(p, rules).where("page_id < 10").collect()}
                             for p in (pages, pages.union(more["net"]), pages.union(more["com"])))
    assert few[0][0] == few[1][0] == "block"
    for other in (blocked, allowed):
        assert {i: v[0] for i, v in other.items()} == {i: v[0] for i, v in few.items()}
        assert all(other[i][1:] == pytest.approx(few[i][1:]) for i in few)


def test_classifier_learns_held_out_labels(spark):
    texts = [prose(i, 60) + (" vile rotten" if i % 5 == 0 else "") for i in range(400)]
    texts = ["## ".join(t.split()) if i % 4 == 1 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 5 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    got = classify_documents(docs(spark, texts), labels, CoTraining(least_documents=3)).where("doc_id >= 300").collect()
    right = [(r.quality >= 0.5) == (r.doc_id % 4 != 1) and (r.toxic >= 0.5) == (r.doc_id % 5 == 0) for r in got]
    assert len(got) == 100 and sum(right) >= 95


def test_words_are_learned_from_documents_that_only_the_page_view_knows(spark):
    # Made-up junk: "vile" in the labelled documents, "rotten" in all others of the same source.
    def row(i, junk, word, source):
        return i, f"{prose(i, 60)} {word if junk else prose(-i, 1)}", "en", source

    rows = [row(i, i % 2, "vile", "farm" if i % 2 else "press") for i in range(200)]
    rows += [row(i, i % 2, "rotten", "farm" if i % 2 else "press") for i in range(200, 1000)]
    rows += [row(i, i % 2, "rotten", None) for i in range(1000, 1100)] + [(None, None, None, None)]
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)] + [(None, 1, 1), (201, None, 0)], "doc_id long, quality int, toxic int")
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")

    def right(settings):
        got = classify_documents(documents, labels, settings).collect()
        assert len(got) == len(rows)
        unseen = sorted((r for r in got if (r.doc_id or 0) >= 1000), key=lambda r: r.quality)
        return sum(r.doc_id % 2 == (place < 50) for place, r in enumerate(unseen))

    assert right(CoTraining(least_documents=3)) >= 90
    assert right(CoTraining(least_documents=3, rounds=0)) < 70
    assert classify_documents(documents.where("false"), labels).count() == 0
    assert {(r.quality, r.toxic) for r in classify_documents(documents, labels.where("false")).collect()} == {(0.5, 0.5)}


@pytest.mark.parametrize("operator", [judge_quality, near_duplicates, remove_boilerplate])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(docs(spark, ["x"]).where("false")).count() == 0


def test_a_very_long_benchmark_text_is_found_in_seconds(spark):
    long = " ".join(f"w{i * 7919 % 100_003}" for i in range(100_000))
    benchmark = spark.createDataFrame([(1, long), (2, "other words")], "item_id long, text string")
    copies = docs(spark, [long, f"{prose(1, 500)} {long[:600_000]}", "clean text here"])
    began = time.monotonic()
    got = {r.doc_id: (r.n_hit, r.items) for r in contamination(copies, benchmark).collect()}
    assert time.monotonic() - began < 60
    within = len(long[:600_000].split())
    assert got[0] == (100_000, ["1"]) and got[1][0] in (within, within - 1) and got[1][1] == ["1"] and got[2] == (0, [])
