"""The filter audit equals filters that are applied one after the other in every order."""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict

from sluice.llm.filter_audit import audit_orders, failure_masks, removal_intervals

LABELS = "doc_id long, quality int, toxic int, source string"


def in_turn(documents, labels):
    """Apply the filters of every order to the documents of every language."""
    smallest = {}
    for r in documents:
        smallest[r.text or ""] = min(smallest.get(r.text or "", r.doc_id), r.doc_id)
    parts = defaultdict(list)
    for r in documents:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": smallest[text] < r.doc_id,
        }
        mine = [x for x in labels if x.doc_id == r.doc_id]
        parts[r.lang or ""].append(({f for f in fails if fails[f]}, any(x.quality == 1 for x in mine), any(x.toxic == 1 for x in mine)))
    result = {}
    for part, rows in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                total[f] += len(gone)
                failing = sum(f in r[0] for r in rows)
                result[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(r[0] == {f} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(total[order[step - 1]])
    return result


def test_equals_filters_applied_in_turn(spark, documents):
    extra = ["Loud WORDS here", "a # b", "word " * 300, " ".join(f"w{i}" for i in range(250)), "a # b"]
    more = spark.createDataFrame([(1000 + i, t, "xx") for i, t in enumerate(extra)], "doc_id long, text string, lang string")
    documents = documents.select("doc_id", "text", "lang").union(more)
    # Labels with gaps and a repeated id.
    labels = spark.createDataFrame([(i, i % 2 if i % 5 else None, int(i % 3 == 0), "s") for i in range(0, 40)] + [(1001, 1, 1, "s"), (1001, 0, 0, "s")], LABELS)
    got = {tuple(r)[:3]: list(r)[3:] for r in audit_orders(failure_masks(documents, labels), "ABCDE").collect()}
    assert got == in_turn(documents.collect(), labels.collect())
    assert len(got) == 3 * 120 * 5


def test_no_documents_no_rows(spark, nothing):
    assert audit_orders(failure_masks(nothing, spark.createDataFrame([], LABELS)), "ABCDE").count() == 0


def test_every_order_removes_a_mask_once():
    removed = Counter()
    for mask, _, begin, end in removal_intervals(4):
        removed.update((mask, rank) for rank in range(begin, end))
    assert removed == Counter({(mask, rank): 1 for mask in range(1, 16) for rank in range(24)})
