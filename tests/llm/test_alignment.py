import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from apportion.llm import alignment
from apportion.llm.alignment import MODEL_FILE, PAIR_BASE, align_tokens, inner_tokens, pair_counts, read_model, score_links
from apportion.llm.tokens import read_ranks

# Made up for the test: white space of every kind, special tokens as text, characters the piece tokenizer changes.
TEXTS = ["Grants were paid to 51 jurisdictions.", "two  spaces, three   spaces \n and a\t tab \n\n  end ", " first", "x ", " ", "\n",
         "<|endoftext|> and <s>plain</s> <0x41> text", "a ▁ sign", "naïve café 👩‍👩‍👧 日本語", "nul \x00 byte\r\nline", "a" * 5_000,
         "unbelievably internationalization antidisestablishmentarianism " * 40, "", None]


def plain_alignment(text):
    """Groups and links of one text, from every token's byte range."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, MODEL_FILE))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = printable + [b for b in range(256) if b not in printable]
    byte_of = {chr(b if k < len(printable) else 256 + k - len(printable)): b for k, b in enumerate(signs)}
    encoded, b_ids = bpe.encode(" " + text, add_special_tokens=False), pieces.encode(text)
    sides = [[(i, bytes(map(byte_of.get, token))) for i, token in zip(encoded.ids, encoded.tokens)],
             [(i, bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids]]
    ranges = []
    for side in sides:
        if b"".join(token for _, token in side) != (" " + text).encode():
            return "", []
        ranges.append([(i, len(b"".join(t for _, t in side[:k])), len(b"".join(t for _, t in side[:k + 1])))
                       for k, (i, _) in enumerate(side)])
    a, b = ranges
    links = [(i, j) for i, a_start, a_end in a for j, b_start, b_end in b if a_start < b_end and b_start < a_end]
    groups, start = [], 0
    for end in sorted({r[2] for r in a} & {r[2] for r in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in ranges))
        start = end
    return ";".join(groups), links


def test_groups_links_and_scores_match_every_byte_range(spark, monkeypatch):
    # A text of 5,000 equal letters is long for the plain version but not for the operator.
    rows = [(k, text, "x") for k, text in enumerate(TEXTS)] + [(0, TEXTS[0], "y"), (None, TEXTS[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").coalesce(2)
    aligned = align_tokens(docs, read_ranks(), read_model())
    plain = {text: plain_alignment(text) if text else ("", []) for text in TEXTS}
    counts = Counter(link for _, text, _ in rows for link in plain[text][1])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert {r.pair: r.links for r in pair_counts(aligned).collect()} == {a * PAIR_BASE + b: n for (a, b), n in counts.items()}

    texts = {k: text for k, text, _ in rows}
    for r in aligned.collect():
        groups, links = plain[texts[r.doc_id]]
        assert r.groups == groups and sum(r.times) == len(links)
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert dict(zip(r.pairs, r.times)) == Counter(a * PAIR_BASE + b for a, b in links)

    few = {}
    for frequent in (3, 1 << 20):
        monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
        few[frequent] = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in score_links(aligned, "doc_id").where("doc_id > 0").collect()}
    expected = {k: (len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                for k, text in enumerate(TEXTS) if k and (links := plain[text][1])}
    assert few[3] == few[1 << 20] == expected
    assert score_links(align_tokens(docs.limit(0), read_ranks(), read_model()), "doc_id").count() == 0


def test_inner_tokens():
    assert inner_tokens([], []) == ([], [])
    assert inner_tokens([1, 2, 3], [1, 2, 3]) == ([], [])
    assert inner_tokens([1, 3, 4, 9], [2, 4, 5, 9]) == ([0, 1], [0, 2])
    shared = list(range(1, 2_000, 2))
    assert inner_tokens(shared[:500] + [1_000] + shared[500:], shared) == ([500], [])
