"""Document operators against brute force on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from freightledger.llm import contamination, line_dedup, packing, repeated_strings, shingle_join, toxicity

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeéß") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def _text(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _edited(text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    first, second = _text(120), _text(80)
    texts = [first, first, _edited(first, 1), _edited(first, 2), _edited(first, 9), second.upper(), second,
             None, "", "  \n\t", "one", "ONE", "two words", _text(3000), first + "\n" + second,
             _text(30) + "\n" + second + "\n" + _text(10), "a  b \n c", "<|endoftext|>one  <|endoftext|> two<|endoftext|><|endoftext|>\n", *(_text(RNG.randint(1, 60)) for _ in range(25))]
    return [(i, text, 7) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Columns of other meaning carry names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id bigint, text string, entry int").repartition(3)


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _alike(x: set, y: set) -> bool:
    return bool(x) and 100 * len(x & y) >= 80 * len(x | y)


def test_near_duplicate_groups(documents, rows):
    sets = {i: _shingles(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            group[i] = min([group[i], *(group[j] for j in sets if j != i and _alike(sets[i], sets[j]))])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_region_join_recursion_loses_no_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 9, (30, shingle_join.SLICES))
    profiles = np.concatenate([np.maximum(0, base + rng.integers(-1, 2, base.shape) * (rng.random(base.shape) < 0.05))
                               for _ in range(12)]) + 1
    found = shingle_join.join_region(profiles, np.arange(len(profiles)), 80)
    near = shingle_join._may_link(profiles, profiles, 80)
    similar = {(i, j) for i in range(len(profiles)) for j in range(i + 1, len(profiles))
               if near[i, j] and shingle_join._profile_distance(profiles[[j]], profiles[i])[0] <= 0.2}
    assert similar and similar <= found


def test_repeated_lines(documents, rows):
    earlier, expected = [], {}
    for i, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            shingles = _shingles(line)
            if not any(_alike(shingles, other) for other in earlier):
                kept.append(line)
            earlier.append(shingles)
        expected[i] = None if text is None else "\n".join(kept)
    result = line_dedup.remove_repeated_lines(documents)
    assert result.columns == ["doc_id", "text", "entry", "removed_lines"]
    assert {r.doc_id: r.text for r in result.collect()} == expected


def test_lines_of_nearly_equal_hashes_stay(spark):
    # These lines agree in the first 42 bits of their hash.
    rows = [(1, "item 2513689"), (2, "item 827607"), (3, "item 827607"), (None, "item 827607\nalone"), (None, "alone")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == [
        ("1", "item 2513689"), ("2", "item 827607"), ("3", ""), ("None", ""), ("None", "alone")]


def test_a_text_of_millions_of_lines():
    data = b"\n".join(b"%d" % (i // 2) for i in range((1 << 22) + 10))
    lines = line_dedup.Lines(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    entries = lines.fingerprints()
    assert (lines.sizes() == 1).all() and lines.number[-1] == (1 << 22) + 9
    assert (entries[::2] == entries[1::2]).all() and len(np.unique(entries)) == (1 << 21) + 5


def test_repeated_strings(documents, rows):
    seen, expected = set(), {}
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                gone.update(range(start, start + 100))
            seen.add(data[start:start + 100])
        expected[i] = (len(data), bytes(b for at, b in enumerate(data) if at not in gone))
    found = repeated_strings.cut_repeated_strings(documents).collect()
    assert {r.doc_id: (r.n_bytes, bytes(r.kept)) for r in found} == expected


def test_repeated_strings_of_rows_without_own_id(spark):
    first, second, third = _text(60), _text(60), _text(60)
    rows = [(1, first), (1, first), (1, second + first), (None, second), (None, third + second), (None, third), (None, third),
            (2, third + third), (None, first)]
    expected = []
    for i, text in rows:
        data, gone = text.encode(), set()
        earlier = [t.encode() for j, t in rows if j is not None and (i is None or j < i)]
        for start in range(len(data) - 99):
            piece = data[start:start + 100]
            if data.find(piece) < start or any(piece in other for other in earlier):
                gone.update(range(start, start + 100))
        expected.append((str(i), len(data), bytes(b for at, b in enumerate(data) if at not in gone)))
    found = repeated_strings.cut_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in found.collect()) == sorted(expected)


def test_interval_expansion_finds_all_repeats():
    rng = random.Random(3)
    for _ in range(100):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 6))]
        length, seen, expected = rng.randint(3, 7), set(), set()
        for i, text in enumerate(texts):
            for start in range(len(text) - length + 1):
                piece = text[start:start + length]
                if piece in seen:
                    expected.add((i, start))
                seen.add(piece)
        assert set(repeated_strings.repeated_starts(texts, length)) == expected


def test_packing_round_trip(documents, rows):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(documents, 64).collect()
    found = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in pieces}
    expected = {}
    for i, text, _ in rows:
        ids, start, piece = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0, 0
        while start < len(ids):
            length = (len(ids) - start) % 64 or 64
            expected[i, piece] = (start, length, zlib.crc32(np.array(ids[start:start + length], "<u4").tobytes()))
            start, piece = start + length, piece + 1
    assert found == expected
    ends: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert len(ends) <= 1.05 * sum(r.length for r in pieces) / 64 + 1


def test_benchmark_passages(spark, documents, rows):
    items = [(1, " ".join(rows[0][1].split()[20:45])), (2, "one"), (3, None), (4, _text(12)), (None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    expected = {}
    for i, text, _ in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            for start in range(max(1, len(other) - 9) if other else 0):
                window = other[start:start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(own), len(hit), sorted(found))
    result = contamination.find_benchmark_passages(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.items) for r in result} == expected


def test_passages_in_greek_capitals(spark):
    # The last letter of a word has its own lower case, and the benchmark is cut into words first.
    passage = "ΟΔΟΣ.ΑΒ " + " ".join(f"ΛΟΓΟΣ{i}" for i in range(9))
    documents = spark.createDataFrame([(1, f"x {passage} y"), (1, f"x {passage} y"), (2, passage.lower())], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    for near in (8, None):
        found = contamination.find_benchmark_passages(documents, benchmark, near=near).collect()
        assert sorted((r.doc_id, r.n_hit) for r in found) == [(1, 11), (1, 11), (2, 0)]
    assert {r.n_hit for r in contamination.find_benchmark_passages(documents, benchmark.limit(0)).collect()} == {0}
    assert contamination.find_benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_terms_that_moved_apart_are_near(spark):
    # The third and seventh word are rare; one word of the second item is in no document.
    first, second = "a b rare1 c d e rare2 f g h", "a b rare3 c d e rare4 f g nowhere"
    common = " ".join("abcdefgh" * 200)
    rows, expected = [(0, common), (1, "x rare1 x x"), (2, "rare4")], {0: [], 1: [], 2: []}
    for item, one, other in (("1", "rare1", "rare2"), ("2", "rare3", "rare4")):
        for before in range(8):
            for distance in range(-6, 16):
                if distance:
                    gap = " x" * (abs(distance) - 1) + " "
                    rows.append((len(rows), "x " * before + (one + gap + other if distance > 0 else other + gap + one)))
                    expected[len(rows) - 1] = [item] if abs(distance - 4) <= 8 else []
    found = contamination.find_benchmark_passages(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame([(1, first), (2, second)], "item_id bigint, text string")).collect()
    assert {r.doc_id: r.near_items for r in found} == expected
    assert not any(r.n_hit for r in found)


def test_toxicity_separates_held_out_documents(spark):
    # Made-up insults, inflected so that most forms are seen once.
    texts = [(i, _text(40) + (" " + " ".join("grob" + RNG.choice(WORDS) for _ in range(3)) if i % 4 == 0 else ""))
             for i in range(1200)] + [(5000, None), (5001, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)] + [(None, 1)], "doc_id bigint, toxic int")
    scores = toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id bigint, text string"), labels).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    held_out = [r for r in scores if 1000 <= r.doc_id < 1200]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.95 * len(held_out)


@pytest.mark.parametrize("operator", [
    shingle_join.near_duplicate_groups, line_dedup.remove_repeated_lines, repeated_strings.cut_repeated_strings,
    packing.pack_documents])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
