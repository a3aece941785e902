"""The audit of filter orders, against filtering one document after the other."""

import random
from itertools import permutations

from carlot.llm import filter_audit

LETTERS = "ABCDE"


def plain_audit(docs):
    """Rows of the audit from ``(part, failed letters, good, toxic)``."""
    rows = {}
    for part in {d[0] for d in docs}:
        mine = [d[1:] for d in docs if d[0] == part]
        orders, shares = ["".join(p) for p in permutations(LETTERS)], dict.fromkeys(LETTERS, 0)
        for order in orders:
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                shares[letter] += len(gone)
                rows[part, order, step] = [len(left), len(gone), sum(letter in d[0] for d in mine) - len(gone),
                                           sum(d[0] == {letter} for d in mine), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for order in orders:
            for step, letter in enumerate(order, 1):
                rows[part, order, step].append(shares[letter])
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_equals_filtering_in_turn(spark):
    draw = random.Random(37)
    docs = [(draw.choice(["da", "de", ""]), {x for x in LETTERS if draw.random() < 0.3}, draw.randrange(2), draw.randrange(2))
            for _ in range(300)] + [("clean", set(), 1, 0)]
    masks = spark.createDataFrame([(p, sum(1 << LETTERS.index(x) for x in f), 1, g, t) for p, f, g, t in docs],
                                  "part string, mask int, docs long, good long, toxic long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_orders(masks, LETTERS).collect()}
    assert found == plain_audit(docs)


def test_audit_of_stored_documents(spark, tmp_path):
    varied = " ".join(f"w{k}" for k in range(200))
    texts = {1: varied, 2: varied, 3: varied.upper(), 4: varied + " #", 5: None, 6: "", 7: "same " * 300, 8: varied}
    lang = {5: None, 8: "da"}
    spark.createDataFrame([(k, lang.get(k, "en"), t, 0) for k, t in reversed(texts.items())],
                          "doc_id long, lang string, text string, docs int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(2, 1, 0), (3, None, 1), (77, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    # Only the first of equal texts counts as new, whatever part it is in.
    want = plain_audit([("en", set(), 0, 0), ("en", {"E"}, 1, 0), ("en", {"C"}, 0, 1), ("en", {"D"}, 0, 0), ("", {"A"}, 0, 0),
                        ("en", {"A", "E"}, 0, 0), ("en", {"B"}, 0, 0), ("da", {"E"}, 0, 0)])
    found = filter_audit.audit_filters(spark, str(tmp_path))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == want


def test_no_documents_give_an_empty_audit(spark):
    masks = spark.createDataFrame([], "part string, mask int, docs long, good long, toxic long")
    assert filter_audit.audit_orders(masks, LETTERS).count() == 0
