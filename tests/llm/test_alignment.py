"""Token alignment against a plain version that compares all pairs of tokens.

The texts are made up for these tests.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

from closingbook.llm import alignment, packed

TEXTS = [None, "", " ", "\n", "The cat sat.", "The cat sat.", "unbelievable 12345 naïve — fein", "é漢🙂漢字かな交じり文", "a▁b", "\0a", "two  \n\n x\r\n",
         "<|endoftext|> <s> </s> <unk> <0x41>", "x" * 3000, "🙂" * 300, "1234567890" * 50, "the word " * 500]


def plain(text: str | None) -> tuple[int, int, list, list]:
    """Token counts, groups and linked pairs by definition, with the byte-level side encoded by its own library."""
    from tokenizers import Tokenizer

    a_path, b_path = alignment.default_tokenizers()
    library = Tokenizer.from_file(a_path)
    library.encode_special_tokens = True
    ids = [library.encode(" " + (text or ""), add_special_tokens=False).ids, alignment.tokenizer(b_path).model.encode(text or "")]
    written = [[alignment.tokenizer(p).bytes[i] for i in side] for p, side in zip((a_path, b_path), ids)]
    if not text or any(b"".join(side) != b" " + text.encode() for side in written):
        return 0, 0, [], []
    a_ends, b_ends = (np.cumsum([len(w) for w in side]).tolist() for side in written)
    groups, links, i, j = [], [], 0, 0
    for cut in sorted(set(a_ends) & set(b_ends)):
        to_i, to_j = a_ends.index(cut) + 1, b_ends.index(cut) + 1
        groups.append(",".join(map(str, ids[0][i:to_i])) + "|" + ",".join(map(str, ids[1][j:to_j])))
        links += [(ids[0][p], ids[1][q]) for p in range(i, to_i) for q in range(j, to_j)
                  if max(a_ends[p] - len(written[0][p]), b_ends[q] - len(written[1][q])) < min(a_ends[p], b_ends[q])]
        i, j = to_i, to_j
    return len(ids[0]), len(ids[1]), groups, links


def test_alignment_equals_all_pairs(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, links string")
    want = {i: plain(t) for i, t in enumerate(TEXTS)}
    counts = Counter(link for *_, links in want.values() for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    found = alignment.align(docs)
    assert {r.doc_id: r.groups for r in found.collect()} == {i: ";".join(w[2]) for i, w in want.items()}
    # One table for all pairs, and many small ones.
    for pairs in (16_000_000, 100):
        monkeypatch.setattr(packed, "TABLE_KEYS", pairs)
        got = alignment.score_links(found, alignment.size(alignment.default_tokenizers()[1])).collect()
        assert len(got) == len(TEXTS)
        for r in got:
            n_a, n_b, groups, links = want[r.doc_id]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(links))
            assert (r.n_best, r.count_sum) == (sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align(nothing), 100).count() == 0


def test_cuts_far_from_the_middle():
    draw = np.random.default_rng(1)
    for share in (0.001, 0.05, 0.5):
        common = np.flatnonzero(draw.random(5000) < share) * 3
        a, b = np.union1d(np.arange(0, 15000, 3) + 1, common), np.union1d(np.arange(0, 15000, 3) + 2, common)
        a, b = np.append(a, 20000), np.append(b, 20000)
        cuts = alignment.shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[cuts].tolist() == common.tolist()
