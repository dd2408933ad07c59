"""Alignment of two tokenizers against all token pairs of small made-up texts."""

import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from promptlens.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, tokenizer_file
from promptlens.llm.token_counts import byte_letters
from promptlens.llm.token_alignment import TokenAligner, align_tokens, link_support

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "▁mark", "line\nbreak\ttab", "<|endoftext|> <s> </s> <unk>", "<0x41>",
             "漢字 \U0001f642 é é", "\x00 zero", "½ ２ ﬁ", "don't WE'LL", "a" * 5000, "word and number 12345 " * 1500]


def plain_answer(aligner, library, texts):
    docs, counts = [], Counter()
    letters = {letter: ord(byte) for byte, letter in byte_letters().items()}
    spelled = [bytes(map(letters.get, library.id_to_token(i))) if i != library.get_vocab_size() - 1 else b"" for i in range(library.get_vocab_size())]
    for text in texts:
        whole = f" {text}".encode()
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        spans = []
        for ids, raw in ((a, spelled), (b, aligner.b_bytes)):
            at, side = 0, []
            for i in ids:
                side.append((at, at + len(raw[i]), i))
                at += len(raw[i])
            spans.append(side)
        if not text or any(b"".join(raw[i] for i in ids) != whole for ids, raw in ((a, spelled), (b, aligner.b_bytes))):
            docs.append(([], [], [], ""))
            continue
        left, right = spans
        links, first = [], 0
        for s, e, i in left:
            while right[first][1] <= s:
                first += 1
            n = first
            while n < len(right) and right[n][0] < e:
                links.append((i, right[n][2]))
                n += 1
        groups, at = [], 0
        for end in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
            groups.append("|".join(",".join(str(i) for s, e, i in side if at <= s and e <= end) for side in spans)
                          if len(whole) < 3000 else "")
            at = end
        counts.update(links)
        docs.append((a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), groups, len(links), sum(counts[x] for x in links), sum(counts[x] == best[x[1]] for x in links))
            for a, b, links, groups in docs]


def test_links_and_groups_match_all_pairs(spark):
    rng = random.Random(1)
    parts = ["the", " quick", "est", " Brown", "FOX", " überall", "\n", " ", "12", ".5", " naïve", "’s", "…", " 東京", "ing", "-", "\t"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(80)]
    files = tokenizer_file(BYTE_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL)
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, "a", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n int").repartition(4)
    found = link_support(docs, *files).collect()
    library = Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    wanted = plain_answer(TokenAligner(*files), library, [*texts, "a"])
    got = sorted((r.doc_id, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.count_sum, r.n_best) for r in found)
    assert len(got) == len(rows)
    plain = align_tokens(docs, *files).where("doc_id = 4").first()
    assert plain.groups == got[5][4] and len(plain.link_a) == len(plain.link_b) == got[5][5]
    for (doc, n_a, n_b, n_groups, groups, *sums), (wa, wb, wanted_groups, *wanted_sums) in zip(
            got, [wanted[i] for i in sorted([*range(len(texts)), 3])]):
        assert (n_a, n_b, *sums) == (wa, wb, *wanted_sums), texts[doc]
        if len(texts[doc] or "") < 2900:
            assert groups == wanted_groups
        assert n_groups == (groups.count(";") + 1 if n_a else 0)


def test_no_documents(spark):
    files = tokenizer_file(BYTE_TOKENIZER).decode(), tokenizer_file(PIECE_MODEL)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert link_support(none, *files).collect() == []
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_a, r.n_links, r.count_sum) for r in link_support(blank, *files).collect()) == [
        (1, 0, 0, 0), (2, 0, 0, 0)]
