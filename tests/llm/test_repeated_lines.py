import random
from collections import defaultdict

from apportion.llm.repeated_lines import drop_repeated_lines, repeated_line_bitmaps

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_drop(rows):
    """Texts without repeated lines, by a table of every line's documents."""
    def key(line):
        return line.strip(" \t\n\r\x0b\x0c").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(doc_id)
    kept = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if doc_id is None or len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        kept.append((doc_id, None if text is None else "\n".join(stay), len(lines) - len(stay)))
    return kept


def test_lines_of_earlier_documents_go(spark, many_tasks):
    # Made-up lines; one of them stands in most documents, so several tasks share it.
    draw = random.Random(4)
    lines = ["Terms of use apply to this page"] * 60 + [f"line number {k} of the test" for k in range(40)] + [
        "short", "", "ÉÉÉÉÉÉÉÉÉÉ upper accents", "éééééééééé upper accents", "日本語日本語日本語日", "日本語日本語日本語", "nine char"]
    rows = [(k, "\n".join(draw.choice(["", "  ", "\t"]) + draw.choice([line, line.upper()]) + draw.choice(["", "\r", " "])
                          for line in draw.choices(lines, k=draw.randint(0, 12)))) for k in draw.sample(range(-50, 2_000), 600)]
    rows += [(3_000, None), (3_001, ""), (3_002, "\n"), (None, lines[0]), (None, None), rows[0], (rows[1][0], "another text\n" + lines[0]),
             (3_003, "\n".join(f"  Line {k} of a long text" for k in range(30_000))), (3_004, "line 29999 of a long text\nline 7 of a long text\nnew")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, line string, high int").repartition(6)
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "line", "high", "n_dropped"]
    order = lambda row: tuple((value is not None, value) for value in row)
    assert sorted(((r.doc_id, r.text, r.n_dropped) for r in found.collect()), key=order) == sorted(plain_drop(rows), key=order)


def test_no_lines_and_other_lengths(spark):
    docs = spark.createDataFrame([(1, "same\nsame"), (2, "same\nother\nsame")], "key long, body string")
    assert drop_repeated_lines(docs.limit(0), id_col="key", text_col="body").count() == 0
    assert repeated_line_bitmaps(docs, id_col="key", text_col="body").count() == 0
    kept = drop_repeated_lines(docs, least=4, id_col="key", text_col="body").collect()
    assert {r.key: (r.body, r.n_dropped) for r in kept} == {1: ("same\nsame", 0), 2: ("other", 2)}
