"""Token files, source audit and clustering against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from freightledger.llm import clusters, source_audit, token_files

RNG = random.Random(11)


def test_growing_numbers_round_trip():
    rng = np.random.default_rng(1)
    for count, spread in ((0, 1), (1, 1), (5, 3), (1000, 10), (1000, 10**6), (3000, 2**62), (700, 0)):
        values = np.sort(rng.integers(-spread - 1, spread + 1, count))
        made = token_files.GrowingNumbers(token_files.GrowingNumbers.encode(values))
        assert made.all().tolist() == values.tolist() == [made[i] for i in range(count)]
    # Far fewer bits than a table of 64-bit numbers.
    ends = np.cumsum(rng.integers(1, 400, 10_000))
    assert len(token_files.GrowingNumbers.encode(ends)) * 8 < 11 * len(ends)


# Made-up texts with white space, marks and added tokens in odd places.
ODD_TEXTS = [None, "", " ", "a\n\nb\tc\r\n d", "é ́x ÀÉ İİ ΟΔΟΣ ΑΣ", "x<|endoftext|>y <|startoftext|> Z",
             "don't DON'T 'S we 're", "\x1c\x1d a\x85b   c", "漢字 かな 12345", "z" * 3000, "word " * 5000]


def test_token_files_hold_all_ids(spark, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = ODD_TEXTS + ["".join(RNG.choice("aB \n'é1.́") for _ in range(40)) for _ in range(300)]
    rows = [(i * 3 - 20, text, 5) for i, text in enumerate(texts)]
    table = spark.createDataFrame(RNG.sample(rows, len(rows)), "doc_id bigint, text string, start int").repartition(5)
    files = token_files.write_token_files(table, f"{scratch}/tokens", path)
    found = token_files.read_token_files(spark, f"{scratch}/tokens").collect()
    start, expected = 0, {}
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected[i] = (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in found} == expected
    # One document is found without reading the others.
    first = files.orderBy("file").first()
    file = token_files.TokenFile(f"{scratch}/tokens/{first.file}")
    assert file.doc_ids[3] == -11 and zlib.crc32(file.document(3).astype("<u4").tobytes()) == expected[-11][2]
    file.close()


def test_token_files_of_repeated_and_missing_ids(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(7, "same"), (7, "same"), (7, "other words"), (None, "no id"), (None, None), (9, "last")]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string"), f"{scratch}/tokens", path)
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [7, 7, 7, 9, None, None]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/empty", path)
    assert token_files.read_token_files(spark, f"{scratch}/empty").count() == 0


def _audit(rows, least, top):
    langs = defaultdict(lambda: defaultdict(list))
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        langs[lang or ""][source or ""].append(Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)))
    out = []
    for lang, groups in langs.items():
        documents = Counter(term for texts in groups.values() for text in texts for term in text)
        kept = [term for term in documents if documents[term] >= least]
        counts = {source: sum(texts, Counter()) for source, texts in groups.items()}
        counts[None] = sum(counts.values(), Counter())

        def share(source):
            total = sum(counts[source][term] for term in kept)
            return {term: 1 + 10**9 * (counts[source][term] + 2) // (total + 2 * len(kept)) for term in kept}

        shares = {source: share(source) for source in counts}
        for source in groups:
            def apart(term, other):
                p, q = shares[source][term], shares[other][term]
                return (p - q) ** 2 // (p + q)
            pairs = sorted((-sum(apart(term, other) for term in kept), other.encode()) for other in groups if other != source)
            terms = sorted((-apart(term, None), term.encode()) for term in kept
                           if counts[source][term] and shares[source][term] > shares[None][term])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


def test_source_audit(spark):
    words = ["".join(RNG.choice("abcdÉß") for _ in range(RNG.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(RNG.choice(words[i % 40:]) for _ in range(RNG.randint(0, 40))) for i in range(200)]
    rows = [(RNG.choice(["xx", "yy"]), RNG.choice(["a", "b", "ü", "Z"]), RNG.choice(texts)) for _ in range(600)]
    rows += [("xx", "a", texts[0])] * 300 + [(None, None, "a b"), (None, "a", None), ("zz", "a", "1 2 3"), ("zz", "b", ""), ("one", "a", "é")]
    table = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, count int").repartition(4)
    found = source_audit.audit_sources(table)
    assert sorted(map(tuple, found.collect())) == _audit(rows, 10, 10)
    assert source_audit.audit_sources(table.limit(0)).count() == 0


def _clusters(rows, k, rounds, size):
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and np.isfinite(x) for x in v)]
    points = np.array([v for _, v in usable], np.int64).reshape(-1, size)
    order = sorted(range(len(usable)), key=lambda j: hashlib.sha256(f"2:{usable[j][0]}".encode()).hexdigest())
    centroids = points[order[:k]]

    def assign():
        apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
        return apart.argmin(1), apart.min(1)

    for _ in range(rounds):
        cluster, _ = assign()
        for j in set(cluster.tolist()):
            centroids[j] = points[cluster == j].sum(0) // (cluster == j).sum()
    cluster, distance = assign()
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
                  for (i, _), c, d in zip(usable, cluster, distance))


@pytest.mark.parametrize("spread, k, number", [(1.0, 7, 900), (0.004, 9, 300), (2e4, 5, 200), (1.0, 40, 12)])
def test_clusters(spark, spread, k, number):
    # The second spread makes many ties and empty clusters, the third needs whole 64-bit numbers.
    rng = np.random.default_rng(number)
    rows = [(i, (rng.normal(size=8) * spread).tolist()) for i in range(number)]
    rows += [(5000, None), (5001, []), (5002, [1.0]), (5003, [float("nan")] * 8), (5004, [float("inf")] * 8), (5005, [None] * 8)]
    rows += [(i + 6000, rows[3][1]) for i in range(40)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(3)
    found = clusters.cluster_vectors(table, k=k, size=8)
    assert sorted(map(tuple, found.collect())) == _clusters(rows, k, 5, 8)


def test_clusters_of_no_vectors(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_clusters_of_repeated_and_missing_ids(spark):
    rows = [(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [0.5, 0.25]), (2, [-3.0, 1.0])]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), k=2, size=2).collect()
    assert len(found) == 4 and len({r.centroid_sha256 for r in found}) <= 2
