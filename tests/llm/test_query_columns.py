"""Counts and checksums that the jobs over a table folder return, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from freightledger.llm import queries

KINDS = ("assign", "access", "hex")


def _sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def _lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text or ""))


def _write(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_held_out_ids(spark):
    rows = spark.range(-3, 200).toDF("doc_id").select("doc_id", queries.held_out().alias("held_out")).collect()
    assert [r.held_out for r in rows] == [zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows]


def _known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) by the three patterns."""
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
                     for name in ("password", "passwd", "secret", "token", "api_key", "apikey"))
    patterns = [(rf"""(?:{names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8), (r"AKIA[A-Z0-9]+", 0, 16), (r"[0-9a-f]+", 0, 32)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(patterns)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_secret_columns(spark, scratch):
    # Made-up credentials, put together at random.
    pieces = ["password", "PassWD", "apikey", "API_key", "token", "secret", "ſecret", "=", ":", "=", " ", '"', "'", "abcdefgh", "x.y",
              "0123456789abcdef", "0123456789abcdef", "AKIA", "ABCDEFGHIJKL", "é", "\U0001F600", "\n"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(pieces, k=14)) for _ in range(400)] + ["", None, "password=" + "a1" * 50_000]
    _write(spark, scratch, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in queries.secret_spans(spark, scratch).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        spans = _known_secrets(text or "")
        row = found[number]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3)), text
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == _sha256(",".join(listed)), text
        assert [s for s in row.spans.split(",") if s and not s.startswith("inferred")] == listed


def test_contamination_columns(spark, scratch):
    chance = random.Random(7)

    def passage(n: int) -> str:
        return " ".join(chance.choices("aa Bb cc É1 dd ee ff".split(), k=n))

    items = [(i, passage(n)) for i, n in [(2, 10), (10, 14), (100, 30), (7, 3), (8, 0)]] + [(9, None)]
    texts = [None, "", passage(50)]
    for _ in range(60):
        words = _words(chance.choice(items)[1])
        cut = chance.randrange(3)
        texts.append(f"{passage(5)}, {'-'.join(words[cut:])}! {passage(4)}")
    _write(spark, scratch, "documents", [(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    _write(spark, scratch, "benchmark", items, "item_id bigint, text string")
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, scratch).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words, hit, hitting = _words(text), set(), set()
        for item, content in items:
            parts = _words(content)
            size = min(10, len(parts))
            for start in range(len(parts) - size + 1 if parts else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == parts[start:start + size]:
                        hit.update(range(at, at + size))
                        hitting.add(str(item))
        row = found[number]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(hitting), bool(hit)), text
        assert row.items_sha256 == _sha256(",".join(sorted(hitting)))


@pytest.mark.parametrize("passages", [1, 4])
def test_repeated_string_columns(spark, scratch, passages):
    chance = random.Random(passages)
    shared = ["".join(chance.choices("abcdé", k=130)) for _ in range(passages)]
    texts = [None, ""] + ["".join(chance.choice(shared) if chance.random() < 0.6 else "".join(chance.choices("xyz", k=40))
                                  for _ in range(5)) for _ in range(30)]
    _write(spark, scratch, "documents", list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in queries.unrepeated_strings(spark, scratch).collect()}
    assert len(found) == len(texts)
    seen: set[bytes] = set()
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            piece = data[start:start + 100]
            if piece in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(piece)
        row = found[number]
        runs = len(re.findall(b"\1+", bytes(gone)))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), runs)
        assert row.kept_sha256 == _sha256(bytes(b for b, g in zip(data, gone) if not g))
