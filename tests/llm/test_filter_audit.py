"""Filter interactions against applying the filters one after another."""

import re
from itertools import permutations

from lakestrata.llm import filter_audit
from tests.llm.plain import WORD


def plain_audit(docs, labels):
    texts = [(i, r.text or "") for i, r in enumerate(docs)]
    first = {}
    for i, t in texts:
        key = (docs[i].doc_id is None, docs[i].doc_id or 0)
        first[t] = min(first.get(t, (key, i)), (key, i))
    failed = []
    for i, t in texts:
        words = WORD.findall(t)
        checks = [
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            bool(re.search(r"[#$%&*|]", t)),
            first[t][1] != i,
        ]
        failed.append({f for f, bad in zip("ABCDE", checks) if bad})
    out = {}
    for part in {r.source or "" for r in docs}:
        rows = [i for i, r in enumerate(docs) if (r.source or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(rows)
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                earlier = [i for i in rows if f in failed[i] and i not in left]
                left = [i for i in left if f not in failed[i]]
                shares[f] += len(gone)
                marks = [labels.get(docs[i].doc_id, (0, 0)) for i in gone]
                only = sum(failed[i] == {f} for i in rows)
                out[part, "".join(order), step] = [len(left), len(gone), len(earlier), only, sum(m[0] == 1 for m in marks), sum(m[1] == 1 for m in marks)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(shares[order[step - 1]])
    return out


def test_orders_of_any_number_of_filters():
    orders, removed_at = filter_audit.removal_steps(3)
    assert len(orders) == 6 and removed_at.shape == (8, 6)
    assert set(removed_at[0]) == {4} and set(removed_at[7]) == {1}
    assert [removed_at[0b101, i] for i, o in enumerate(orders.tolist()) if o == [1, 2, 0]] == [2]
