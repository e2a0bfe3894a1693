"""The audit of filters against applying them one after another in every order."""

import re
from itertools import permutations

import pytest

from emporion.llm import filter_audit

WORDS = " ".join(f"word{i}" for i in range(200))
# Made-up documents: id, language, text.
DOCS = [
    (5, "en", WORDS), (3, "en", WORDS), (9, "en", WORDS), (9, "en", WORDS), (None, "en", WORDS), (1, "de", WORDS + " # X"),
    (2, "de", None), (4, "de", ""), (6, None, " \n\t "), (7, None, "AB cd"), (8, "", "a a a a a"), (10, "de", WORDS + "\n" + WORDS + " " + WORDS),
    (11, "en", "É $5 " * 300), (12, "en", "\x1fA\x0bB C "), (13, "en", WORDS.upper()), (14, "en", WORDS.upper()), (15, "fr", "one & two"),
]
LABELS = [(5, 1, 0), (9, 1, 1), (9, 1, 1), (13, 0, 1), (14, None, 1), (99, 1, 1), (None, 1, 1), (10, 1, None), (4, 0, 0)]


def by_hand(docs, labels):
    first = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    rows = []
    for doc_id, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and first[text] < doc_id}
        own = [x for x in labels if doc_id is not None and x[0] == doc_id]
        rows.append((lang or "", fails, any(x[1] == 1 for x in own), any(x[2] == 1 for x in own)))
    found = {}
    for part in {r[0] for r in rows}:
        own, total = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if r[1][name]]
                left = [r for r in left if not r[1][name]]
                total[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(r[1][name] for r in own) - len(gone),
                    sum(r[1][name] and sum(r[1].values()) == 1 for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (own_part, order, step), values in found.items():
            if own_part == part:
                values.append(total[order[step - 1]])
    return found


@pytest.mark.parametrize("docs", [DOCS, []], ids=["odd rows", "no rows"])
def test_every_order_equals_applying_the_filters(spark, tmp_path, docs):
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, lang string, text string, digest string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.filter_interactions(spark, str(tmp_path)).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == by_hand(docs, LABELS)
    assert len(got) == 600 * len({d[1] or "" for d in docs})


def test_very_long_text(spark, tmp_path):
    docs = spark.createDataFrame([(1, "en", "Word one " * 2_000_000)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit.text_checks(docs, labels, str(tmp_path)).first()
    assert (row.short, row.repetitive, row.shouting, row.symbols, row.copy) == (False, True, True, False, False)


def test_orders_are_numbered_alphabetically():
    assert [filter_audit.order_number(p, 4) for p in permutations(range(4))] == list(range(24))
