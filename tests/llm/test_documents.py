"""Near-duplicates, languages, tokens, pieces, licenses and mixing over small made-up texts."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from promptlens.llm import sentence_pieces
from promptlens.llm.language import UNKNOWN, identify_languages, in_known_language, train_language_model
from promptlens.llm.licenses import find_licenses, notice_table
from promptlens.llm.mixing import fill_quota, mix_sources, mixed_documents, shard_quotas, source_targets
from promptlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from promptlens.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from promptlens.llm.token_counts import TokenCounter, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, bands string, id int"
ODD_TEXTS = ["", None, " ", "a", "  a\t\n b  ", "x y 　z\x1c", "don't WE'LL", "½ ٣ 1²", "a" * 3000,
             "<|endoftext|> b<|endoftext|>", "\U0001f642é́ 漢字", "\x00\x01 \x1f", "=====----    "]


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_groups(texts, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicate_groups_match_all_pairs(spark, percent):
    rng = random.Random(percent)
    texts = [*ODD_TEXTS, "one two", "One  TWO", "one two three four five", "one two three four five six"]
    for _ in range(12):  # chains of edits: neighbours are similar, ends are not
        text = words(rng, 60).split()
        for _ in range(8):
            texts.append(" ".join(text))
            text[rng.randrange(len(text))] = words(rng, 1)
    texts += [texts[-1]] * 3
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(frame(spark, texts), percent=percent).collect()}
    assert got == brute_groups(texts, percent)


def test_near_duplicates_of_nothing_and_without_id(spark):
    assert near_duplicate_groups(frame(spark, [])).collect() == []
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")],
                                 "doc_id long, text string")
    assert sorted(((r.doc_id or 0), r.kept) for r in near_duplicate_groups(docs).collect()) == [(0, True), (1, True), (1, True), (2, False)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [1]
    apart = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (5, "g h i j k l"), (5, "m n o p q r"), (6, None), (6, None)],
                                  "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text or "") for r in drop_near_duplicates(apart).collect()) == [
        (0, "a b c d e f"), (5, "g h i j k l"), (5, "m n o p q r"), (6, ""), (6, "")]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"de": "aeinrstuhß", "en": "aeonthirsw", "fr": "aeéèuoiqls"}
    langs = {i: sorted(letters)[i % 3] for i in range(150)}
    texts = [words(rng, rng.randint(8, 60), letters[langs[i]]) for i in range(150)]
    docs = frame(spark, texts, langs)
    model = train_language_model(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert sum(found[i].lang_pred == langs[i] for i in range(90, 150)) >= 58
    assert all(0 <= r.score <= 1 for r in found.values())
    odd = identify_languages(frame(spark, ["", None, "12 34 !", "　"]), model).collect()
    assert {(r.lang_pred, r.score, r.ambiguous) for r in odd} == {(UNKNOWN, 0.0, True)}


def test_documents_without_id_pass_all_stages(spark):
    rng = random.Random(9)
    letters = {"de": "aeinrstuhß", "en": "aeonthirsw"}
    texts = [(i, words(rng, 40, letters["de" if i % 2 else "en"]), "de" if i % 2 else "en") for i in range(80)]
    model = train_language_model(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(None, t, "a") for _, t, _ in texts[:20]] + [(None, "12 34 !", "a")],
                                 "doc_id long, text string, source string")
    known = in_known_language(docs, model)
    assert known.columns == docs.columns and known.count() == 20
    assert sorted(r.text for r in mixed_documents(known).collect()) == sorted(t for _, t, _ in texts[:20])


def test_languages_with_few_labels(spark):
    docs = frame(spark, ["some text", "more"], {0: "en"})
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(docs)).collect()} == {"en"}
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(docs.where("lang = 'xx'"))).collect()} == {UNKNOWN}


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_and_random_texts():
    rng = random.Random(4)
    chars = [" ", " ", "\n", "\t", "\x1c", "\x85", " ", "a", "b", "'", "s", "t", "é", "一", "0", ".", " ", "\U0001f600"]
    return ODD_TEXTS + ["".join(rng.choices(chars, k=50)) for _ in range(300)] + [words(rng, 40) for _ in range(50)]


def test_token_counts_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library, texts = Tokenizer.from_str(definition), odd_and_random_texts()
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(frame(spark, texts), definition, limit=20).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 20), text
    with pytest.raises(ValueError):
        TokenCounter('{"model": {"type": "Unigram", "merges": []}}')


def test_pieces_equal_the_sentencepiece_library_and_decode(spark):
    import sentencepiece
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, texts = sentencepiece.SentencePieceProcessor(model_proto=model), odd_and_random_texts()
    encoded = encode_pieces(frame(spark, texts), model)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(rows[i].pieces == library.encode(t or "") and rows[i].restored for i, t in enumerate(texts))
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert PieceCodec(model).decode([]) == ""


def test_repeated_rows_and_empty_tables(spark):
    """Each row of a table is answered alike, however often it is there; licenses are listed once per document."""
    rng = random.Random(9)
    learnt = frame(spark, [words(rng, 30, "abcdef" if i % 2 else "uvwxyz") for i in range(40)], {i: "ab"[i % 2] for i in range(40)})
    model = train_language_model(learnt)
    with open(tokenizer_path("byte_bpe_50k.json")) as f:
        vocabulary = f.read()
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    docs = frame(spark, [*ODD_TEXTS, "Released under the MIT License. " + words(rng, 9), words(rng, 30_000)])
    for answer in (lambda d: identify_languages(d, model), lambda d: count_tokens(d, vocabulary), lambda d: encode_pieces(d, pieces)):
        once = sorted(map(str, answer(docs).collect()))
        assert len(once) == len(ODD_TEXTS) + 2
        assert sorted(map(str, answer(docs.union(docs)).collect())) == sorted(once * 2)
        assert answer(docs.limit(0)).collect() == []
    licenses = lambda d: find_licenses(d, notice_table(spark)).collect()
    assert len(licenses(docs)) == 1 and licenses(docs.union(docs)) == licenses(docs) and licenses(docs.limit(0)) == []


def test_license_notices(spark):
    rng = random.Random(6)
    notice = "This work is licensed under the GNU General Public License, version 3."
    texts = [f"{words(rng, n)}\n{notice} {words(rng, 30)}" for n in range(40)]
    texts += [notice.upper(), "RELEASED under the (MIT) License", "released under the new license", words(rng, 300), None, "", "a b"]
    got = {(r.doc_id, r.license, r.word) for r in find_licenses(frame(spark, texts), notice_table(spark)).collect()}
    assert got == {(n, "GPL-3.0-only", n) for n in range(40)} | {(40, "GPL-3.0-only", 0), (41, "MIT", 0)}
    assert find_licenses(frame(spark, []), notice_table(spark)).collect() == []


def test_real_license_notices(spark):
    gnu = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
           "the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
    apart = "and some other words stand here between both of them"
    known = [
        ("This project is licensed under the MIT License", {"MIT"}), ("SPDX-License-Identifier: MIT", {"MIT"}),
        ("// SPDX-License-Identifier: GPL-2.0+", {"GPL-2.0-or-later"}), ("SPDX-License-Identifier: GPL-2.0", {"GPL-2.0-only"}),
        (gnu.format("program", "General Public License", 3), {"GPL-3.0-or-later"}),
        (gnu.format("library", "Lesser General Public License", 2.1), {"LGPL-2.1-or-later"}),
        (gnu.format("program", "Affero General Public License", 3), {"AGPL-3.0-or-later"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
         "following conditions are met:", {"BSD-3-Clause"}),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
        ("under CC0", {"CC0-1.0"}), ("under GPLv2 or later", {"GPL-2.0-or-later"}),
        (f"under the MIT License {apart} under GPLv3", {"MIT", "GPL-3.0-only"}), ("mit license to go under", set())]
    known += [(text, {license}) for license, text in notice_table(spark).collect() if len(text) > 5000]
    got = {}
    for r in find_licenses(frame(spark, [f"So it is. {t}" for t, _ in known]), notice_table(spark)).collect():
        got.setdefault(r.doc_id, set()).add(r.license)
    assert [got.get(i, set()) for i in range(len(known))] == [want for _, want in known]


def test_source_targets_share_what_full_sources_leave():
    assert source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert source_targets([10, 190, 0], [5, 2, 1]) == pytest.approx([30, 170, 0])
    assert source_targets([], []) == []


def test_shards_share_every_quota_exactly():
    import numpy as np
    quotas = np.array([100, 7, 0, 33])
    parts = [shard_quotas(quotas, s, 6) for s in range(6)]
    assert (sum(n for _, n in parts) == quotas).all()
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(parts, parts[1:]))
    assert {int(n.sum()) for _, n in parts} <= {23, 24}


def test_mix_reaches_its_targets_and_repeats(spark):
    rng = random.Random(8)
    texts = [words(rng, rng.randint(1, 30)) for _ in range(400)] + [None, ""]
    docs = frame(spark, texts, sources={i: "abcd"[min(i % 7, 3)] for i in range(380)})
    rows = mix_sources(docs, shard_words=500).collect()
    assert sorted((r.doc_id, r.shards) for r in rows) == sorted((r.doc_id, r.shards) for r in mix_sources(docs, shard_words=500).collect())
    taken, target = {}, {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").split()) and len(r.shards) <= 3
        taken[r.source] = taken.get(r.source, 0) + r["size"] * len(r.shards)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target) and sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixed_documents(docs, shard_words=500)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in rows)
    assert mix_sources(frame(spark, [])).collect() == []


def test_quotas_of_small_sources_come_near_the_best_choice():
    rng = random.Random(8)
    assert [sum(1 for _ in fill_quota(np.array([1000]), t)) for t in (1875, 750, 375)] == [2, 1, 0]
    assert fill_quota(np.array([0, 5, 0]), 15) == [0, 1, 2] * 3
    for _ in range(300):
        sizes = np.array([rng.choice([0, rng.randint(1, 50), 400]) for _ in range(rng.randint(1, 5))])
        if not sizes.sum():
            continue
        target = rng.random() * 3 * sizes.sum()
        taken = fill_quota(sizes, target)
        assert max(map(taken.count, range(len(sizes)))) <= 3
        missed = abs(sizes[taken].sum() - target)
        best = min(abs(sum(s * n for s, n in zip(sizes, ns)) - target) for ns in itertools.product(range(4), repeat=len(sizes)))
        assert abs(best - missed) < 1e-6
    for _ in range(50):
        sizes = np.array([rng.randint(1, 1000) for _ in range(rng.randint(9, 300))])
        target = rng.random() * 2.9 * sizes.sum()
        taken = fill_quota(sizes, target)
        assert max(map(taken.count, range(len(sizes)))) <= 3 and abs(sizes[taken].sum() - target) <= 500


def test_shards_keep_their_size_as_sources_grow(spark):
    rng = random.Random(9)
    texts = [words(rng, 20) for _ in range(3000)]
    mix = mix_sources(frame(spark, texts, sources={i: "abc"[i % 3] for i in range(3000)}), blocks=4, shard_words=2000)
    shards = Counter()
    for r in mix.collect():
        for shard in r.shards:
            shards[shard] += r["size"]
    assert len(shards) == 30 and max(shards.values()) < 1.7 * 2000


def test_frequent_words_are_split_once_however_many_rare_ones_pass(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 40)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    split, rng, plain = [], random.Random(5), codec.split_words
    monkeypatch.setattr(codec, "split_words", lambda new: split.extend(new) or plain(new))
    for _ in range(30):
        text = "often " + words(rng, 15)
        assert codec.encode([text])[0].tolist() == codec.model.encode(text)
        assert len(codec.known) + len(codec.older) <= 80
    assert split.count("\u2581often") == 1


def test_only_pieces_are_merged_to_split_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    merged, rng, plain = [], random.Random(6), codec.merged
    codec.merged = lambda text, *longest: merged.append(text) or plain(text, *longest)
    texts = [words(rng, 50) for _ in range(40)] + ["Überraschung, 12 naïve cafés; strawberries undoubtedly"]
    assert [ids.tolist() for ids in codec.encode(texts)] == codec.model.encode(texts)
    assert merged and set(merged) <= set(codec.ids)


def test_pieces_stay_apart_where_merging_their_text_leaves_both():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        codec = PieceCodec(f.read())
    rng, seen = random.Random(7), Counter()
    for n in range(60):
        texts = sorted({"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)}, key=len)
        ranks = range(len(texts)) if n % 2 else rng.sample(range(len(texts)), len(texts))  # long pieces last, or anywhere
        codec.scores, codec.halves = {text: -float(rank) for text, rank in zip(texts, ranks)}, {}
        for left, right in itertools.product([*"abc", *texts], repeat=2):
            apart = codec.merged(left + right) == [left, right]
            assert codec._stay_apart(left, right) == apart
            seen[apart, bool(codec._halves(left) and codec._halves(right))] += 1
    assert len(seen) == 4 and min(seen.values()) > 100
