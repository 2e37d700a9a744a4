"""Preference pairs and web archive derivatives against plain Python, with odd rows."""

import base64
import gzip
import hashlib
import json

from pyspark.sql import functions as F

from shardwise.llm import preferences, warc

TURNS = "array<struct<role:string,text:string>>"
#: Made-up conversations: equal ones, a longer one, different first turns, null and empty ones.
A, B, C = ("user", "hi 😀"), ("assistant", "hello"), ("user", "go on")
PAIRS = [
    (1, [A, B, C, ("assistant", "yes")], [A, B, C, ("assistant", "")]), (2, [A, B], [A, B]), (3, [A, B], [A, B, C]), (4, [A], [C, B]),
    (5, None, [A, B]), (6, [], None), (7, [A, B, A, B], [A, C, A, B]), (7, [A, B, A, B], [A, C, A, B]), (None, [("system", "s"), B], [("system", "s"), C]),
]


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_preference_pairs(spark):
    found = preferences.format_pairs(spark.createDataFrame([(*p, "own") for p in PAIRS], f"id bigint, chosen {TURNS}, rejected {TURNS}, prompt string")).collect()
    assert len(found) == len(PAIRS)
    for row, (key, chosen, rejected) in zip(sorted(found, key=lambda r: (r["id"] is None, r["id"])), PAIRS):
        chosen, rejected = chosen or [], rejected or []
        common = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))
        assert (row["id"], row["prompt_turns"], row["prompt"]) == (key, common, rendered(chosen[:common]))
        for side, turns in (("chosen", chosen), ("rejected", rejected)):
            assert row[side] == rendered(turns[common:])
            trained = [row[side][m["start"] : m["end"]] for m in row[f"{side}_mask"]]
            assert trained == [f"{text}<|im_end|>" for role, text in turns[common:] if role == "assistant"]


def test_turns_are_ordered_and_repeated_messages_count_once(spark):
    said = [(1, 2, "assistant", "b"), (1, 1, "user", "a"), (1, 2, "assistant", "b"), (1, 10, None, None), (2, 1, "user", None), (None, 1, "user", "x"), (3, None, "user", "x")]
    messages = spark.createDataFrame([(*s, "own") for s in said], "conv_id bigint, turn int, role string, text string, said string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in preferences.turns(messages).collect()}
    assert found == {1: [("user", "a"), ("assistant", "b"), ("user", "")], 2: [("user", "")]}
    assert preferences.turns(messages.limit(0)).count() == 0


HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=%s\r\nX-Own: a:b\r\n\r\n"
#: Made-up pages: one in another charset, odd markup, an unknown charset, no markup, no
#: body, heads without an end.
PAGES = {
    "a": (HEAD % b"latin-1", "<html lang=fr><head><title>Un \n titre</title><style>p{}</style></head><body><p>d\xe9j\xe0  vu<script>x()</script><a href='/b?c=1'>l</a></p>fin".encode("latin-1"), "déjà vul\nfin"),
    "b": (HEAD % b"utf-8", "<p>one<![odd part]>two</p><![CDATA[x]]><a href='http://[x'>three</a> &amp; 漢字".encode(), "onetwo\nthree & 漢字"),
    "c": (HEAD % b"no-such", b"plain \xff text", "plain � text"),
    "d": (HEAD % b"utf-8", b"", ""),
    "e": (b"", b"", ""),
    "f": (HEAD % b"utf-8", b"<html><head><title>T</title><style>p{}</style><p>text<p>more", "text\nmore"),
    "g": (HEAD % b"utf-8", b"<head><title>T</title><template><p>no</p></template> bare text <b>bold</b>", "bare text bold"),
}


def parse(member: bytes) -> tuple[dict, bytes]:
    head, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    assert version == "WARC/1.0" and block.endswith(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in lines), block[:-4]


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_records_refer_to_their_response(spark):
    rows = [(f"<urn:{k}>", "http://site.test/x\r\ny" if k == "a" else None, "2026-01-01T00:00:00Z", bytearray(head + body), "own") for k, (head, body, _) in PAGES.items()]
    rows += [rows[0], (None, "http://site.test/", None, bytearray(b"x"), "own"), ("<urn:none>", None, None, None, "own")]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary, text string")
    found = warc.derivatives(responses).collect()
    assert len(found) == 2 * (len(PAGES) + 1)
    for row in found:
        head, body, text = PAGES[row["refers_to"][5:-1]]
        fields, block = parse(row["member"])
        assert (fields["WARC-Type"], fields["WARC-Record-ID"], fields["WARC-Refers-To"]) == (row["warc_type"], row["record_id"], row["refers_to"])
        assert int(fields["Content-Length"]) == len(block) and fields["WARC-Block-Digest"] == sha1(block) and block.decode() == row["text"]
        assert row["payload_digest"] == sha1(body) and row["http_headers"].get("x-own") == ("a:b" if head else None)
        if row["warc_type"] == "conversion":
            assert row["text"] == text
        else:
            about = json.loads(row["text"])
            assert about["payload-digest"] == sha1(body) and about["http-headers"] == row["http_headers"]
            if row["refers_to"] == "<urn:a>":
                assert (about["title"], about["language"], about["outlinks"]) == ("Un titre", "fr", ["http://site.test/b?c=1"])
    assert len({r["record_id"] for r in found}) == 2 * len(PAGES)
    assert warc.derivatives(responses.filter(F.lit(False))).count() == 0
