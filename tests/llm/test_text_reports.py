"""Phrases, filter audits, sentence pieces and the pipeline's stages against plain versions, on made-up rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lorekeep.llm.collocations import mine_collocations
from lorekeep.llm.contamination import find_contamination, greedy_tiles
from lorekeep.llm.filter_audit import audit_filters, text_failures
from lorekeep.llm.language_id import identify_languages
from lorekeep.llm.license_scan import scan_licenses
from lorekeep.llm.line_quality import clean_lines
from lorekeep.llm.piece_bpe import PieceEncoder, decode_pieces, encode_pieces

SCHEMA = "doc_id long, text string, lang string"


def phrases_by_counting_all(rows, top, least):
    total, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = set()
    for lang, f in counts.items():
        often = {phrase for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = {part for phrase in often if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * f[phrase] >= f[part]}
        scored = []
        for phrase in often - inside:
            cuts = [(10**6 * f[phrase] ** 2 // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -f[phrase], " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.mark.parametrize("top", [2, 7, 1000])
def test_collocations_equal_a_count_of_everything(spark, top):
    rnd = random.Random(3)
    words = ["al", "Be", "cé", "de", "ek", "fo", "gu", "hi"]
    fixed = ["red fox ran", "old mill", "al al al"]
    rows = [(i, " ".join(rnd.choice([*words, *fixed]) + rnd.choice(["", "", "", ".", ",", "\n", "\t"]) for _ in range(60)),
             rnd.choice(["xx", "yy", None])) for i in range(60)]
    rows += [(90, None, "xx"), (91, "", "zz"), (92, "once only", "zz"), *rows[:4], (93, "far away " * 3000, "xx")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("phrase", F.lit("x")).repartition(4)
    got = {tuple(r) for r in mine_collocations(docs, top=top, least=5).collect()}
    assert got == phrases_by_counting_all([row[1:] for row in rows], top, 5)
    assert mine_collocations(docs.limit(0)).count() == 0


def audit_by_running_all_orders(documents, names):
    found, shares = {}, Counter()
    for part in {d[0] for d in documents}:
        own = [d for d in documents if d[0] == part]
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in d[1] for d in own)
                found[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(d[1] == {name} for d in own),
                                                     sum(d[2] for d in gone), sum(d[3] for d in gone)]
                shares[part, name] += len(gone)
    return {(*key, *row, shares[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_filter_audit_equals_running_every_order(spark):
    rnd = random.Random(4)
    documents = [(rnd.choice(["p", "q"]), {n for n in "XYZ" if rnd.random() < 0.3}, rnd.random() < 0.5, rnd.random() < 0.1)
                 for _ in range(300)] + [("", set(), False, False)]
    keys = rnd.sample(range(-9000, 90_000), len(documents))
    rows = [(key, part or None, *[n in fails for n in "XYZ"], good or None, toxic)
            for key, (part, fails, good, toxic) in zip(keys, documents, strict=True)]
    judged = spark.createDataFrame([*rows, *rows[:5], (None, "p", True, True, True, True, True)],
                                   "doc_id long, part string, X boolean, Y boolean, Z boolean, good boolean, toxic boolean")
    judged = judged.withColumn("id", F.lit("x")).withColumn("filter", F.lit("y"))
    got = [tuple(r) for r in audit_filters(judged, "XYZ").collect()]
    assert set(got) == audit_by_running_all_orders(documents, "XYZ") and len(got) == len(set(got))
    assert audit_filters(judged.limit(0), "XYZ").count() == 0


def test_text_failures(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words), "a"), (2, "\n" + "\t ".join(words[:99]), "a"), (3, " ".join(words[:79] * 2), "a"), (4, "ABC abcdefghij", None),
            (5, "50 %", "a"), (6, None, "a"), (7, "", "b"), (8, " ".join(words), "b"), (9, "word " * 50_000, "b")]
    got = {r.doc_id: "".join(n for n in "ABCDE" if r[n]) for r in text_failures(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: "", 2: "A", 3: "B", 4: "AC", 5: "AD", 6: "A", 7: "AE", 8: "E", 9: "B"}


@pytest.fixture(scope="module")
def pieces():
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return library, path


ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\nb\tc", "ﬁ ① ½ が が", "ＡＢ ​👍", "▁ mark▁", "</s><s>", "é" * 70, "word " * 20_000]


def test_pieces_equal_the_library_and_keep_their_bytes(spark, pieces):
    library, path = pieces
    whole = library.SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate([*ODD_TEXTS, ODD_TEXTS[3]])), "doc_id long, text string").withColumn("ids", F.lit("x"))
    for row in decode_pieces(encode_pieces(docs, path), path).collect():
        text = row.text or ""
        assert row.ids == whole.encode(text, add_eos=True)
        assert row.decoded == whole.decode(row.ids)
        surfaces = [text.encode()[a:b].decode() for a, b in zip(row.starts, row.ends, strict=True)]
        assert surfaces[:-1] == [p.surface for p in whole.encode(text, return_type="proto").pieces]
    assert encode_pieces(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("squeeze", [False, True])
def test_longest_entries_of_a_character_map(pieces, squeeze):
    library, path = pieces
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    with open(path, "rb") as file:
        model = ModelProto.FromString(file.read())
    rules = library.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = "nmt_nfkc", squeeze
    whole = library.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [text or "" for text in ODD_TEXTS]
    ids, starts, ends, text_ends = PieceEncoder(model.SerializeToString()).encode(texts, add_end=False)
    for text, first, end in zip(texts, [0, *text_ends], text_ends, strict=False):
        assert ids[first:end].tolist() == whole.encode(text)
        surfaces = [text.encode()[a:b].decode() for a, b in zip(starts[first:end], ends[first:end], strict=True)]
        assert surfaces == [p.surface for p in whole.encode(text, return_type="proto").pieces]


def tiles_by_trying_all(item, text, least):
    """Plain greedy tiling: mark the longest free match again and again."""
    free_item, free_text, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free_item[i + n] and free_text[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        length, i, j = best[0], -best[1], -best[2]
        if length < least:
            return covered
        free_item[i:i + length] = [False] * length
        free_text[j:j + length] = [False] * length
        covered += length


def test_leaks_equal_plain_tiling_of_whole_texts(spark):
    rnd = random.Random(6)
    items = [[rnd.choice("abcdefgh") for _ in range(rnd.randint(3, 14))] for _ in range(12)]
    texts = [[w for _ in range(5) for w in [*rnd.choice(items)[:rnd.randint(2, 14)], *rnd.choices("abxyz", k=rnd.randint(0, 30))]]
             for _ in range(25)]
    rows = lambda table: [(i, " ".join(words)) for i, words in enumerate(table)]
    found = find_contamination(spark.createDataFrame(rows(texts), "doc_id long, text string"),
                               spark.createDataFrame(rows(items), "item_id long, text string"), min_coverage=0.6, min_tile=3)
    want = {(d, i): c / len(item) for d, text in enumerate(texts) for i, item in enumerate(items)
            if (c := tiles_by_trying_all(item, text, min(3, len(item)))) >= 0.6 * len(item)}
    assert {(r.doc_id, r.item_id): r.coverage for r in found.collect()} == want


def test_no_leak_runs_across_words_left_out(spark):
    item = "one two three four five six seven eight nine ten"
    text = "one two three four five " + "z " * 40 + "six seven eight nine " + "z " * 40 + "ten"
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.coverage for r in find_contamination(docs, items, min_coverage=0.1).collect()] == [0.5]


def test_long_items_are_tiled_in_one_go():
    words = np.random.default_rng(1).integers(0, 1 << 60, 40_000).astype(np.uint64)
    turned = np.concatenate([words[25_000:], words[:25_000]])
    assert greedy_tiles(words, turned, 5) == [(0, 15_000, 25_000), (25_000, 0, 15_000)]


def test_numbers_are_not_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ①"), (2, "½ a")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, {"aa": b"a b c"}).collect()}
    assert got == {1: "und", 2: "aa"}


def test_sentences_end_in_every_script(spark):
    texts = ["今天天气很好。", "「你好吗？」", "यह एक वाक्य है।", "كيف حالك؟", "No end here"]
    got = {r.text: r.enough_left for r in clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {**dict.fromkeys(texts[:-1], True), texts[-1]: False}


def test_each_license_gets_its_own_label(spark):
    notices = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "This program is released under the GNU General Public License": "",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
        "This program is licensed under the GNU General Public License, version 2": "gpl-2",
        "This work is licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
        "This work is licensed under the GNU Affero General Public License, version 3": "agpl-3",
        "Released under the BSD License": "bsd",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {r.text: r.labels for r in scan_licenses(docs).collect()} == notices


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    rnd = random.Random(7)  # two invented languages
    syllables = {"aa": ["lo", "mi", "rea", "tun"], "bb": ["krz", "vop", "szy", "dg"]}
    write = lambda lang, n: " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(n))
    item, passage = write("aa", 12), write("bb", 60)
    rows = [(i, write(lang, 80), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(50, rows[2][1], "aa"), (51, rows[2][1] + " lo", None), (52, None, "aa"), (53, "12 ½", "bb"), (54, "", None), rows[3],
             (60, f"{write('aa', 40)} {item} {write('aa', 40)}", "aa"), (61, f"{write('bb', 50)} � {passage}", "bb"),
             (62, f"{passage} {write('bb', 50)}", "bb")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("source", F.lit(None).cast("string")).withColumn("n_chars", F.length("text").cast("long"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = {r.doc_id: r.text for r in docs.collect()} if "text" in docs.columns else {r.doc_id: r.decoded for r in docs.collect()}
    clean = set(range(40)) | {61, 62}
    assert set(kept["language"]) == clean | {50, 51, 60}
    assert set(kept["near copies"]) == clean | {60}
    assert passage not in kept["repeated passages"][61] + kept["repeated passages"][62] and "�" in kept["repeated passages"][61]
    assert kept["repeated passages"][5] == rows[5][1]
    assert set(kept["benchmark leaks"]) == set(kept["tokens"]) == clean


def test_pipeline_encodes_and_decodes_one_after_the_other(spark, capsys):
    docs = spark.createDataFrame([(1, "It's a text", "aa", None, 11)], "doc_id long, text string, lang string, source string, n_chars long")
    corpus_pipeline.encode_documents(spark, docs, "").explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # each one is a Python process more for every task
