"""Brute-force reference for write-log application: one request at a time, in plain Python.

Used only by the tests to check the distributed fixpoint on small inputs.
"""

from __future__ import annotations

import json

VALID = ("insert", "save", "update", "remove")


def _obj(text):
    if text is None:
        return None
    t = text.strip()
    if not (t.startswith("{") and t.endswith("}")):
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _eq(doc_val, want):
    if want is None or doc_val is None:
        return False
    if _is_num(want):
        return _is_num(doc_val) and float(doc_val) == float(want)
    if isinstance(want, str):
        return isinstance(doc_val, str) and doc_val == want
    if isinstance(want, bool):
        return isinstance(doc_val, bool) and doc_val == want
    return json.dumps(doc_val, sort_keys=True) == json.dumps(want, sort_keys=True)


def _matches(doc_text, flt):
    d = _obj(doc_text)
    if d is None:
        return False
    return all(k in d and _eq(d[k], v) for k, v in flt.items())


def _valid(request_rows, keep):
    """The requests that can be applied, in order and each once."""
    seen = {}
    for r in sorted(request_rows, key=lambda r: r["req_id"]):
        op = r["op"]
        bad_body = op in ("insert", "save", "update") and _obj(r["body"]) is None
        bad_filter = op in ("update", "remove") and _obj(r["filter"]) is None
        if op in VALID and not bad_body and not bad_filter and keep(r):
            seen.setdefault(r["req_id"], r)
    return list(seen.values())


def apply(base_rows, request_rows, keep=lambda r: True, changes=None):
    """base_rows: (_id, _seq, doc); request_rows: dicts with req_id, op, doc_id, filter, body,
    just_one. Returns {_id: (_seq, doc)}; every change is added to the list ``changes``."""
    docs = {i: (s, d) for i, s, d in base_rows}
    id_base = 2**62  # ids for documents inserted without one come from a reserved range

    def change(r, i, action, new):
        seq, before = docs.get(i, (r["req_id"], None))
        if changes is not None:
            parsed = [None if d is None else _obj(d) for d in (before, new)]
            changes.append({"req_id": r["req_id"], "ts": r.get("ts"), "id": i, "seq": seq, "generated": i >= id_base, "action": action, "before": parsed[0], "after": parsed[1]})
        if new is None:
            del docs[i]
        else:
            docs[i] = (seq, new)

    for r in _valid(request_rows, keep):
        op = r["op"]
        if op in ("insert", "save"):
            did = r["doc_id"] if r["doc_id"] is not None else id_base + r["req_id"]
            if did not in docs:
                change(r, did, "inserted", r["body"])
            elif op == "save":
                change(r, did, "replaced", r["body"])
            continue
        flt = _obj(r["filter"])
        hits = [i for s, i in sorted((s, i) for i, (s, d) in docs.items() if _matches(d, flt))]
        if op == "update" and hits:
            d = _obj(docs[hits[0]][1])
            d.update(_obj(r["body"]))
            change(r, hits[0], "updated", json.dumps(d))
        elif op == "remove":
            for i in hits[:1] if r["just_one"] else hits:
                change(r, i, "deleted", None)
    return docs


def replay_by_hand(base_rows, request_rows):
    """Every document that each request wrote or deleted."""
    changes = []
    apply(base_rows, request_rows, changes=changes)
    return changes


def rounds_by_hand(base_rows, request_rows):
    """``round, requests, chain_req_id``, from the definition: each request looks at all changes before it."""
    changes = replay_by_hand(base_rows, request_rows)
    rounds, needs = {}, {}
    for r in _valid(request_rows, lambda r: True):
        req, flt = r["req_id"], _obj(r["filter"]) if r["op"] in ("update", "remove") else None
        needs[req] = set()
        for c in changes:
            if c["req_id"] >= req:
                break
            if flt is None:
                hit = c["id"] == r["doc_id"]
            else:
                hit = any(d is not None and all(k in d and _eq(d[k], v) for k, v in flt.items()) for d in (c["before"], c["after"]))
            if hit:
                needs[req].add(c["req_id"])
        rounds[req] = 1 + max((rounds[n] for n in needs[req]), default=0)
    result, last = [], None
    for number in range(max(rounds.values(), default=0), 0, -1):
        own = [q for q, n in rounds.items() if n == number]
        last = min(own if last is None else needs[last] & set(own))
        result.append((number, len(own), last))
    return result[::-1]


def number_or_none(doc, field):
    return float(doc[field]) if _is_num(doc.get(field)) else None


def string_or_none(doc, field):
    return doc[field] if isinstance(doc.get(field), str) else None
