"""Text operators against plain versions of what they compute, on small made-up rows."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordergrid.llm import decontamination, fingerprints, html_text, language_id, license_scan, personal_data, quality, queries, sentencepieces, simhash_dedup, token_blocks
from ordergrid.llm.phrase_index import PhraseIndex

WORDS = "the river runs past old stone mills and under seven narrow bridges before it meets a wide grey sea".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i, 60) for i in range(6)] + [prose(1, 60), None, "", "  ", "Ünï 日本 🙂\n\tx", prose(9, 30_000)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, simhash string")


def test_phrase_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(3)
    for _ in range(50):
        text = rng.integers(1, 4, rng.integers(3, 60))
        text[0] = 3
        phrases = rng.integers(1, 4, (5, rng.integers(1, 4)))
        found = zip(*(x.tolist() for x in PhraseIndex(text, 4).find(phrases)), strict=True)
        n = phrases.shape[1]
        assert sorted(found) == [(p, i) for p in range(5) for i in range(len(text) - n + 1) if (text[i : i + n] == phrases[p]).all()]


@pytest.mark.parametrize("block_megabytes", [16, 0.0002])
def test_passages(spark, block_megabytes):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
    rows = [(1, "start " + passage.upper() + " end"), (2, passage.replace("seven", "7")), (3, None), (4, "short-item!"), (5, "short " + passage)]
    items = [("a", passage), ("b", "Short item"), ("a", passage), (None, None), ("c", "absent words " * 20)]
    found = decontamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string"), block_megabytes=block_megabytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in found.collect()}
    assert got == {1: (16, 14, ["a"]), 2: (14, 0, []), 3: (0, 0, []), 4: (2, 2, ["b"]), 5: (15, 14, ["a"])}


def test_anchors_bring_all_close_fingerprints_together():
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(150)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values]
    signed = np.array(values, np.uint64).view(np.int64)
    anchor, value, home = simhash_dedup.anchors(signed, 2)
    at = {}
    for a, v, h in zip(anchor.tolist(), value.tolist(), home.tolist(), strict=True):
        at.setdefault(v, (set(), set()))[0].add(a)
        if h:
            at[v][1].add(a)
    for v, w in zip(signed[:150].tolist(), signed[150:].tolist(), strict=True):
        assert at[v][1] <= at[w][0] and at[w][1] <= at[v][0]


def test_near_duplicates_match_pairwise_comparison(spark, docs):
    found = {r.doc_id: (r.simhash, r.component_id) for r in simhash_dedup.near_duplicates(docs).collect()}
    group = {i: i for i in found}
    for _ in found:
        for i, (a, _c) in found.items():
            for j, (b, _c) in found.items():
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    assert {i: c for i, (_, c) in found.items()} == group
    assert found[7][0] == found[8][0] == found[9][0] == 0
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_copies_with_repeated_ids(spark):
    rows = [(1, prose(1, 60)), (1, prose(1, 60)), (2, prose(2, 60)), (3, prose(2, 60)), (3, prose(3, 60))]
    kept = simhash_dedup.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2], rows[4]]


def test_long_runs_are_linked_as_short_ones(monkeypatch):
    values = np.unique(np.array([1 << a | 1 << b for a in range(20) for b in range(20)], np.int64))
    rows = np.zeros(len(values), np.int64), values, np.ones(len(values), bool)
    short = simhash_dedup._close_pairs(*rows, 2)
    monkeypatch.setattr(simhash_dedup, "PAIRWISE_RUN", 10)
    pairs = [{tuple(sorted(p)) for p in zip(*(x.tolist() for x in side), strict=True)} for side in (short, simhash_dedup._close_pairs(*rows, 2))]
    assert pairs[0] == pairs[1]


def test_quality_parts_prose_from_junk(spark):
    good = [(i, prose(i, 80).capitalize() + ".") for i in range(60)]
    junk = [(100 + i, prose(i, 80).upper().replace(" ", "!! ")) for i in range(10)] + [(200 + i, prose(i, 80).replace(" ", " | ")) for i in range(10)]
    rows = quality.score_quality(spark.createDataFrame([*good, *junk, (300, None)], "doc_id long, text string")).collect()
    assert all((r.quality > 0.5) == (r.doc_id < 100) for r in rows) and len(rows) == 81


def test_personal_data(spark):
    # made-up contacts and a public test card number
    text = "Mail ann.b@mail.example.org or +1 (843) 555-7672, host 10.0.0.7, card 4111 1111 1111 1111."
    assert [text[s:e] for _, s, e in personal_data.pattern_spans(text)] == ["ann.b@mail.example.org", "10.0.0.7", "4111 1111 1111 1111", "+1 (843) 555-7672"]
    df = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(df, redacted=True).collect()}
    assert rows[1].text == "Mail <email> or <phone>, host <ip>, card <card>."
    assert rows[2].pii_spans == [] and rows[3].text == "clean"


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # made-up contacts and a public test card number
    texts = ["a@mail.example.org, b@mail.example.org, 10.0.0.7", "4111 1111 1111 1111 or +1 (843) 555-7672", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"email:0:18,email:20:38,ip:40:48").hexdigest()


def test_pieces_match_the_library_and_cover_the_text(docs):
    model = sentencepieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    for r in sentencepieces.encode_pieces(docs, model, decode=True).collect():
        text = r.text or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        assert r.piece_starts[1:] == r.piece_ends[:-1] and (r.piece_ends or [0])[-1] == len(text.encode())


def test_token_files_give_back_all_ids(spark, docs, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, start = Tokenizer.from_str(definition), 0
    token_blocks.write_token_blocks(token_blocks.tokenize(docs, definition, 1), str(tmp_path / "t"), 49_408)
    back = {r.doc_id: r for r in token_blocks.read_token_blocks(spark, str(tmp_path / "t")).collect()}
    for r in docs.orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert (back[r.doc_id].start, back[r.doc_id].ids) == (start, ids)
        start += len(ids)


def test_main_text_without_an_article_element():
    assert html_text.main_text('<div class="elementor-widget"><p>long text</p></div><footer>Imprint</footer>') == "long text"
    links = "<ul><li><a>one</a></li><li><a>two</a></li></ul>"
    page = f"{links}<div><h1><a href=x>A linked title</a></h1><p>The first paragraph.</p>{links}<p>The second paragraph.</p></div>{links}"
    assert html_text.main_text(page).split("\n\n") == ["A linked title", "The first paragraph.", "one", "two", "The second paragraph."]


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<!-- ", "<a class='", '<p title="', "<!x", "<b>", "<html "])
def test_pages_of_unclosed_tags_take_little_time(piece):
    page, start = piece * (1_000_000 // len(piece)), time.process_time()
    assert html_text.main_text(page) == ""
    language_id.MARKUP.sub(b" ", page.encode())
    assert time.process_time() - start < 5


def test_language_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, host string")
    docs = spark.createDataFrame([("en", "the river"), ("fr", "la rivière")], "lang string, text string")
    assert language_id.identify_languages(pages, docs).collect() == []


def test_close_texts_count_every_row_in_reach(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(62) for _ in range(20)]
    values += [v ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) for v in values] + values[:3] * 4
    found = fingerprints.close_texts(spark.createDataFrame([(v,) for v in [*values, None]], "fingerprint long")).collect()
    assert {r.fingerprint: r.n_close for r in found} == {v: sum((v ^ w).bit_count() <= 3 for w in values) - 1 for v in values}


def test_main_text_leaves_the_rest_of_the_page_out():
    page = """<html><head><title>T</title><script>"<p>"</script></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A  &amp; B</h1><p>First <b>bold</b><br>line.<p>Second.</article><div id=comments><p>Nice!</p></div><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst bold line.\n\nSecond."
    assert html_text.main_text("") == ""


@pytest.mark.parametrize(
    "page",
    [
        '<html class="no-ads"><body class="sidebar has-menu">{menu}<article><p>{text}</article>{aside}</body></html>',
        '<body class="sidebar">{menu}<div><p>{text}</div>{aside}',
        '<body><form id="form1" action="/">{menu}<article><p>{text}</article>{aside}</form>',
        '<body><form id="form1" action="/">{menu}<div><p>{text}</div>{aside}</form>',
        '<body>{menu}<div class="widget"><div role="main"><p>{text}</div>{aside}</div>',
        '<body>{menu}<div class="page has-sidebar"><div><p>{text}</div>{aside}</div>',
        '<body>{menu}<main class="form"><p>{text}</main>{aside}',
    ],
)
def test_marked_wrappers_keep_their_content(page):
    text = prose(4, 60)
    around = {"menu": "<nav><a href=x>Home</a></nav>", "aside": "<aside><article><p>Read this too</article></aside><div id=comments><article>Nice!</article></div>"}
    assert html_text.main_text(page.format(text=text, **around)) == text


@pytest.mark.parametrize("start", ["<body>", "<div>", "<noscript><body>", "<img src=x>", "", "</head><body>", "<style>p {}</style></head>"])
def test_head_without_end_tag(start):
    text = prose(5, 60)
    assert html_text.main_text(f"<html><head><meta charset=utf-8><title>T</title><noscript>Off</noscript>{start}{text}") == text


def test_licenses(spark):
    rows = [(1, prose(1, 50) + " Released under the MIT License. " + prose(2, 50)), (2, prose(3, 90)), (3, None), (4, "Licensed under the Apache License, Version 2.0.")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (4, "Apache-2.0")}
    twice = spark.createDataFrame([*rows, *rows], "doc_id long, text string")
    assert license_scan.scan_licenses(twice).count() == 4 and license_scan.scan_licenses(twice.limit(0)).isEmpty()


def test_licenses_of_one_family_and_common_ones(spark):
    header = "This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation{} version {} of the License, or (at your option) any later version."
    texts = {
        header.format(";", "General", "; either", "2"): "GPL-2.0",
        header.format(":", "General", ", either", "3"): "GPL-3.0",
        header.format(":", "Affero General", ", either", "3"): "AGPL-3.0",
        header.format(":", "Lesser General", ", either", "3"): "LGPL-3.0",
        "It is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Distributed under the ISC License.": "ISC",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "We compared the GNU General Public License, version 3 with others.": None,
    }
    rows = [(i, f"{prose(i, 40)}. {t} {prose(i + 50, 40)}") for i, t in enumerate(texts)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, name in enumerate(texts.values()) if name]


def test_fingerprints_and_radius_search(spark, docs):
    prints = fingerprints.text_fingerprints(docs, ["doc_id"])
    by_id = {r.doc_id: r.fingerprint for r in prints.collect()}
    assert len(by_id) == 12 and by_id[1] == by_id[6] and by_id[7] == by_id[8] == 0
    values = [v for v in by_id.values()] + [v ^ 0b10110 for v in by_id.values()] + [v ^ 0b11110 for v in by_id.values()]
    index = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {tuple(r) for r in fingerprints.within_radius(prints, index, 3).collect()}
    assert found == {(a, b) for a in by_id.values() for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_languages(spark):
    texts = {"en": "the cat and the dog were in the house with them", "de": "der hund und die katze waren mit ihnen in dem haus"}
    labelled = spark.createDataFrame([(lang, t) for lang, t in texts.items()] * 5, "lang string, text string")
    pages = [(i, f"http://{lang}.example.org/{i}", f'<html lang="{lang}"><p>{t}') for i, (lang, t) in enumerate(texts.items())] + [(7, None, None)]
    found = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled)
    got = {r.page_id: r.language for r in found.collect()}
    assert got[0] == "en" and got[1] == "de" and len(got) == 3
