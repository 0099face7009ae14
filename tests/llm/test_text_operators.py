"""Each corpus operator against its plain version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lorekeep.llm import repeats
from lorekeep.llm.byte_repeats import remove_repeated_bytes
from lorekeep.llm.chat_format import format_conversations, read_back
from lorekeep.llm.contamination import find_contamination
from lorekeep.llm.language_id import identify_languages, language_samples
from lorekeep.llm.license_scan import scan_licenses
from lorekeep.llm.line_quality import clean_lines, corpus_boilerplate, text_measures
from lorekeep.llm.near_copies import _together, group_near_copies, linked_groups
from lorekeep.llm.shard_packing import best_fit_decreasing, pack_into, pack_shards
from lorekeep.llm.word_bpe import WORDS_AT_ONCE, WordTable, decode_ids, encode_texts
from lorekeep.llm.word_repeats import SuffixAutomaton, remove_repeated_words
from tests.llm import brute

SCHEMA = "doc_id long, text string"


def made_up_texts(seed: int = 5) -> dict[int, str | None]:
    """Invented texts: shared passages, near and exact copies, repeats inside a text, nulls, blanks, one long text."""
    rnd = random.Random(seed)
    vocabulary = ["alba", "béo", "cor", "dun", "ek", "fól", "gri", "hum", "Ip", "jot"]

    def words(n: int) -> list[str]:
        return [rnd.choice(vocabulary) + rnd.choice(["", "", "x", "yz", "."]) for _ in range(n)]

    passage, base = words(30), words(120)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one two", 5: "one two"}
    for doc in range(6, 30):
        own = words(rnd.randint(5, 80))
        if doc % 3 == 0:
            own[2:2] = passage[rnd.randint(0, 5):]
        texts[doc] = rnd.choice([" ", "\n", "  "]).join(own)
    for doc in range(30, 50):
        copy = base.copy()
        for _ in range(rnd.randint(0, 4)):
            copy[rnd.randrange(len(copy))] = "edit" + str(rnd.randint(0, 3))
        texts[doc] = " ".join(copy)
    texts[50] = " ".join(["same"] * 90)
    texts[51] = " ".join(words(4000) + passage)
    texts[52] = texts[6]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like results must neither clash nor reach them.
    rows = spark.createDataFrame(list(made_up_texts().items()), SCHEMA)
    return rows.repartition(5).withColumn("size", F.lit("x")).withColumn("spans", F.lit("y")).withColumn("n", F.lit(1))


def as_set(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.mark.parametrize(("hot_runs", "common"), [(20_000, 1000), (2, 3)])
def test_repeated_words_match_brute_force(docs, monkeypatch, hot_runs, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHORS", common)
    found = remove_repeated_words(docs, min_words=8, gram=4, shard_words=200, hot_runs=hot_runs)
    got = as_set(found, "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256))
    assert got == brute.repeated_words(made_up_texts(), 8)


@pytest.mark.parametrize(("hot_runs", "common"), [(20_000, 1000), (2, 3)])
def test_repeated_bytes_match_brute_force(docs, monkeypatch, hot_runs, common):
    monkeypatch.setattr(repeats, "COMMON_ANCHORS", common)
    found = remove_repeated_bytes(docs, min_bytes=40, gram=16, batch_bytes=500, shard_bytes=3000, hot_runs=hot_runs)
    got = as_set(found, "doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long"), F.sha2("kept", 256))
    assert got == brute.repeated_bytes(made_up_texts(), 40)


def test_named_columns_follow_the_cut(spark):
    passage = "0123456789" * 5
    rows = [(1, "a" + passage, "x"), (2, passage + "b", None), (3, None, "z")]
    found = remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_bytes=50,
                                  carry=["source"]).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.source) for r in found) == [(1, b"a", "x"), (2, b"b", None), (3, b"", "z")]


def test_automaton_knows_the_longest_match_elsewhere():
    automaton = SuffixAutomaton()
    first, second = automaton.add(list("abcab")), automaton.add(list("xbca"))
    assert automaton.matched(first).tolist() == [1, 2, 2, 3, 2]
    assert automaton.matched(second).tolist() == [0, 1, 2, 3]


@pytest.mark.parametrize(("cluster_sets", "crowd"), [(3000, 100), (6, 3)])
def test_near_copies_match_brute_force(docs, cluster_sets, crowd):
    found = group_near_copies(docs, shingle_words=4, percent=85, cluster_sets=cluster_sets, crowd=crowd, common=20)
    assert as_set(found, "doc_id", "n_shingles", "component_id") == brute.near_copies(made_up_texts(), 4, 85)


def test_sets_in_many_clusters_meet_once(spark):
    crowds = [(cluster, same) for cluster in range(100, 120) for same in range(8)]
    found = _together(spark.createDataFrame([*crowds, (7, 50), (7, 51)], "cluster long, same long"), cluster_sets=100)
    assert sorted(r.same for r in found.collect()) == [*range(8), 50, 51]
    assert found.select("cluster").distinct().count() == 2


def test_known_groups_stay_together_and_find_new_members():
    sets = [np.arange(low, low + 20, dtype=np.uint64) for low in (0, 100, 1, 300)]
    groups = linked_groups(sets, [5, 5, 6, 7], (85, 100))
    assert groups[0] == groups[1] == groups[2] != groups[3]


def test_measures_match_brute_force(docs):
    texts = made_up_texts() | {60: "a | b # c\na | b # c\n\n x<y>"}
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(60, texts[60])], SCHEMA))
    got = as_set(text_measures(more), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {(key, *brute.text_measures(text)) for key, text in texts.items()}


def test_failing_lines_go_and_spoilt_texts_are_rejected(spark):
    rows = [(1, "A whole sentence stands here.\nHome | News | About |"), (2, "Home | News | About |\nOk."), (3, None),
            (4, "Please accept cookies now.\nThe rest of this text is quite long and stays as it is.")]
    got = {r.doc_id: (r.clean_text, r.enough_left) for r in clean_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("A whole sentence stands here.", True), 2: ("Ok.", False), 3: ("", False),
                   4: ("The rest of this text is quite long and stays as it is.", True)}


def test_lines_of_many_unrelated_documents_are_boilerplate(spark):
    """Made-up pages share a footer; copies of one page and a repeated line of one text make no boilerplate."""
    pages = [f"Text number {n} is only here.\n\n  Our shop is open all day.\r" for n in range(5)]
    copies = ["The same first line.\nThe same second line."] * 6
    texts = [*pages, *copies, "\n".join(["Again and again."] * 9), None, "Our shop is open all day.", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("_lower", F.lit(7)).withColumn("_words", F.lit(8))
    found = corpus_boilerplate(docs, least=5)
    assert len(found) == 1 and corpus_boilerplate(docs, least=6) == [] and corpus_boilerplate(docs.where("false"), least=1) == []
    got = {r.doc_id: r for r in clean_lines(text_measures(docs), boilerplate=found).collect()}
    assert [got[n].clean_text for n in range(5)] == [f"Text number {n} is only here." for n in range(5)]
    assert got[5].clean_text == copies[0] and not got[13].enough_left and {(r._lower, r._words) for r in got.values()} == {(7, 8)}


def test_conversations_come_back_whole(spark):
    # Made-up turns, full of the template's own marks.
    turns = [(1, 0, "user", "\\### user: </turn> ok"), (1, 1, "assistant", "####</turn></turn>\\"), (1, 2, "assistant", None),
             (1, 3, "assistant", "<"), (1, 4, "us:\ner", "/turn>\\\\#"), (2, 0, None, ""), (2, 0, None, ""), (3, 5, "assistant", "###")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned, r.formatted.count("### ")) for r in read_back(formatted).collect()}
    assert got[1] == ([(role or "", text or "") for _, _, role, text in turns[:5]], "####</turn></turn>\\<", 3)
    assert got[2] == ([("", ""), ("", "")], "", 1)
    assert got[3] == ([("assistant", "###")], "###", 1)


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, None if i % 50 == 0 else f"text {i // 3} " * (1 + i % 7 // 6)) for i in range(900)]
    rows += [(1000 + i, "a text that a third of all rows share") for i in range(450)]
    packed = pack_shards(spark.createDataFrame(rows, SCHEMA), n_shards=4, parcels=64, rows_per_chunk=50).collect()
    assert sorted(r.doc_id for r in packed) == sorted(i for i, _ in rows)
    sizes = [sum(r["size"] for r in packed if r.shard == shard) for shard in range(4)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    for shard in range(4):
        slots = sorted(r.slot for r in packed if r.shard == shard)
        assert slots == list(range(len(slots)))
    together = {}
    for r in packed:
        if r.doc_id < 1000:
            together.setdefault(dict(rows)[r.doc_id], set()).add(r.shard)
    assert all(len(shards) == 1 for shards in together.values())


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing([5, 7, 3, 2, 3], 10) == [1, 0, 0, 1, 1]
    assert best_fit_decreasing([6, 5, 4, 3], 10) == [0, 1, 0, 1]
    assert pack_into([], 3) == []
    with pytest.raises(ValueError):
        best_fit_decreasing([11], 10)


def test_benchmark_items_are_found_in_any_order(spark):
    # Invented benchmark items.
    first, second = "one red fox sat by the old mill", "then nine grey geese flew over the wide lake"
    items = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, "tiny item"), (4, "")], "item_id int, text string")
    rows = [(1, f"Well. {second}; and, so on, {first.upper()}!"), (2, f"only {first} here"), (3, "a tiny item."), (4, None),
            (5, "tiny but no item"), (6, "z " * 5000 + first + " x " + second)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_bytes in (16_000_000, 40):
        found = find_contamination(docs, items, min_coverage=0.6, block_bytes=block_bytes)
        assert as_set(found, "doc_id", "item_id", "n_tiles") == {(1, 1, 2), (3, 3, 1), (6, 1, 2)}
    assert find_contamination(docs, items.limit(0)).count() == 0


def test_languages_are_told_apart(spark):
    # Two invented languages with their own syllables.
    rnd = random.Random(1)
    syllables = {"aa": ["lo", "mi", "rea", "tun"], "bb": ["krz", "vop", "szy", "dg"]}
    rows = [(i, " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(rnd.randint(5, 60))), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 - 7", "bb"), (902, "lomirea", None)],
                                 "doc_id long, text string, lang string")
    samples = language_samples(docs.where("doc_id % 4 <> 2"))
    got = {r.doc_id: r for r in identify_languages(docs, samples).collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows)
    assert [(got[i].lang_pred, got[i].accepted) for i in (900, 901)] == [("und", False)] * 2
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_license_notices(spark):
    rows = [(1, "x y\nReleased UNDER the MIT-License. under the mit license"), (2, None),
            (3, "Work licensed under the GNU General Public License, version 3, by us"), (4, "a license for the public")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 3, 7, "mit")
    assert (got[2].n_words, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert (got[3].base_labels, got[3].labels, got[3].matched_lines) == ("", "gpl-3", [0])
    assert got[4].labels == ""


def test_wrapped_license_notices(spark):
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n"
           "License, v. 2.0. If a copy of the MPL was not distributed with this\n"
           "file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    gpl = ("This program is free software: you can redistribute it and/or modify\n"
           "it under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n"
           "(at your option) any later version.")
    words = "This Source Code Form is subject to the terms of the Mozilla Public License v 2 0".split()
    rows = [(1, mpl), (2, gpl), (3, "Intro.\n\n# " + mpl.replace("\n", "\n#\n# ")), (4, "\n".join(words)),
            (5, "\n".join(" ".join([w, *["filler\n"] * 20]) for w in words)), (6, f"{gpl}\n\n{mpl}"),
            (7, "Das Haus mit Garten.\nLicensed under the Apache License, Version 2.0."),
            (8, "Subject to the terms of this source code form, the Mozilla Public License v.\n2.0")]
    got = {r.doc_id: (r.labels, r.matched_lines, round(r.score, 3))
           for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: ("mpl-2", [0, 1], 1.0), 2: ("gpl-3", [0, 1, 2], 0.833), 3: ("mpl-2", [2, 4], 1.0),
                   4: ("mpl-2", list(range(17)), 1.0), 5: ("", [], 0.0), 6: ("gpl-3,mpl-2", [0, 1, 2, 5, 6], 1.0),
                   7: ("apache-2", [1], 1.0), 8: ("mpl-2", [0, 1], 0.938)}


def test_token_ids_equal_those_of_the_whole_text(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    odd = {70: "It's <|endoftext|>É é   x y 12a ΑΣ\x1cz", 71: "\x85"}
    texts = made_up_texts() | odd
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(odd.items()), SCHEMA))
    for row in decode_ids(encode_texts(more, path), path).collect():
        ids = whole.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_new_words_are_encoded_a_few_at_a_time():
    asked = []

    class Lengths:
        """A stand-in for a tokenizer: a word's ids are its length and its number."""

        def encode_batch_fast(self, words, add_special_tokens):
            asked.append(len(words))
            return [SimpleNamespace(ids=[len(w), int(w)] if w != "0" else []) for w in words]

    numbers = [*range(2 * WORDS_AT_ONCE + 5), 7, 0]
    table = WordTable(Lengths())
    for _ in range(2):  # the second time all words are known
        ids, ends = table.encode([[b"%d" % n for n in numbers], [], [b"12"]])
        assert ids.tolist() == [i for n in [*numbers, 12] if n for i in (len(str(n)), n)]
        assert ends.tolist() == [len(ids) - 2, len(ids) - 2, len(ids)]
    assert asked == [WORDS_AT_ONCE, WORDS_AT_ONCE, 5]


@pytest.mark.parametrize("operator", [remove_repeated_words, remove_repeated_bytes, group_near_copies, pack_shards,
                                      text_measures, clean_lines, scan_licenses])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
