"""Pseudonyms, secrets, chat pairs and vectors, on made-up rows with odd cases."""

from __future__ import annotations

import random
import re
import time
import zlib

import numpy as np
import pytest

from freightledger.llm import preferences, pseudonyms, secrets, vector_index

KEY = b"made up for the test"


def test_permutation_is_a_bijection_and_can_be_undone():
    for size in (1, 2, 7, 1000):
        images = [pseudonyms.permute(i, size, KEY, "x") for i in range(size)]
        assert sorted(images) == list(range(size))
        assert [pseudonyms.permute(i, size, KEY, "x", undo=True) for i in images] == list(range(size))


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data.
    text = "a 4111 1111 1111 1111, +1 (743) 555-3824, 10.20.30.40, some.one1@mail.example.com, 2024-02-29 999.1.1.1"
    rows = [(1, text, 3), (2, "again 4111 1111 1111 1111", 3), (3, None, 3), (4, "", 3)]
    made = {r.doc_id: r for r in pseudonyms.pseudonymise(
        spark.createDataFrame(rows, "doc_id int, text string, n_pseudonyms int"), KEY).collect()}
    assert [made[i].n_pseudonyms for i in (1, 2, 3, 4)] == [5, 1, 0, 0] and made[3].text is None
    card = made[2].text.removeprefix("again ")
    assert card in made[1].text and card != "4111 1111 1111 1111" and made[1].text.endswith("999.1.1.1")
    digits = card.replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonyms.replace_personal_data(made[1].text, KEY, undo=True)[0] == text


def test_only_valid_numbers_change():
    # Made-up numbers: an order number, a time stamp and a card with a wrong check digit.
    text = "order 4111111111111112, at 20240229123456789, card 4111 1111 1111 1113, day 2024-02-30, 300.1.1.1"
    assert pseudonyms.replace_personal_data(text, KEY) == (text, 0)


def test_long_texts_take_linear_time(spark):
    long = "aB3." * 250_000
    start = time.process_time()
    assert pseudonyms.replace_personal_data(long, KEY) == (long, 0)
    assert pseudonyms.replace_personal_data(f"..some.one@example.com {'7' * 1_000_000}", KEY)[1] == 1
    assert time.process_time() - start < 4
    empty = pseudonyms.pseudonymise(spark.createDataFrame([], "doc_id int, text string"), KEY)
    assert empty.columns == ["doc_id", "text", "n_pseudonyms"] and empty.count() == 0


def test_telephone_numbers_of_many_countries():
    # Invented telephone numbers, each with the part that stays.
    for number, kept in [("+45 12 34 56 78", "+45 "), ("+33 1 23 45 67 89", "+33 "), ("+41 44 668 18 00", "+41 "),
                         ("+44 (0)20 7946 0958", "+44 ("), ("+49 (30) 1234-5678", "+49 ("), ("+352 27 12 34 56", "+352 "),
                         ("+4512345678", "+45"), ("+1 743 555 3824", "+1 "), ("555 123 4567", ""), ("(555) 123 4567", "("),
                         ("(555)123-4567", "("), ("555-123-4567", "")]:
        made, count = pseudonyms.replace_personal_data(f"call {number}, or 7", KEY)
        new = made.removeprefix("call ").removesuffix(", or 7")
        digits = [(a, b) for a, b in zip(number, new, strict=True) if a.isdigit()]
        assert count == 1 and new.startswith(kept) and new != number, number
        assert all(b.isdigit() for _, b in digits) and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", number)
        assert re.search(pseudonyms._HINT, number)
        assert pseudonyms.replace_personal_data(made, KEY, undo=True)[0] == f"call {number}, or 7"
    assert pseudonyms.replace_personal_data("+1 743 555 3824 2024-02-29", KEY)[1] == 2


def test_secrets_by_pattern_and_by_learnt_format(spark):
    # Invented credentials: named ones teach the format, one stands alone in upper case words.
    rng = random.Random(2)

    def credential():
        return "".join(rng.choice("0123456789ABCDEFGHJKMNPQRSTVWXYZ") for _ in range(32))

    lone = credential()
    rows = [(i, f"é token = '{credential()}' {'lorem' * 5}{'ipsum' * (i % 3)}") for i in range(200)]
    rows += [(900, f"see {lone} there"), (901, None), (902, "secret: token: abcdefghijk"), (903, "password=short")]
    found = {r.doc_id: r for r in secrets.find_secrets(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all([(s.kind, s.start, s.end) for s in found[i].known] == [("assign", 2, 43)] for i in range(200))
    assert [(s.start, s.end) for s in found[900].inferred] == [(4, 36)]
    assert not any(found[i].known or found[i].inferred for i in (901, 902, 903))
    assert not any(found[i].inferred for i in range(200))


def test_short_credentials_are_inferred_and_numbers_are_not(spark):
    # Invented credentials of 12 characters, all but one of them named, among made-up words and numbers.
    rng = random.Random(3)

    def credential():
        return "".join(rng.choice("0123456789ABCDEFGHJKMNPQRSTVWXYZ") for _ in range(12))

    def words():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 14))) for _ in range(12))

    lone = credential()
    rows = [(i, f"{words()} 555-{rng.randint(1000, 9999)} {rng.randint(10**9, 10**16)} token={credential()}", "x") for i in range(300)]
    rows += [(800, f"see {lone} there", "x"), (800, f"see {lone} there", "x"), (None, f"{words()} {lone}", "x"),
             (801, f"{'ab1' * 400_000} {lone}", "x")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, known string").repartition(3)
    found = secrets.find_secrets(table).collect()
    assert len(found) == len(rows)
    spans = [(r.doc_id, [(s.start, s.end) for s in r.inferred]) for r in found]
    assert [s for i, s in spans if i == 800] == [[(4, 16)]] * 2
    assert all(len(s) == 1 for i, s in spans if i is None)
    assert [s[-1] for i, s in spans if i == 801] == [(1_200_001, 1_200_013)]
    assert not any(s for i, s in spans if i is not None and i < 800)
    assert secrets.find_secrets(table.limit(0)).collect() == []


def test_examples_are_those_with_the_smallest_checksums(spark):
    # Made-up words and credentials; one is longer than those that are learnt from.
    rows = [(f"password={i:08}x {'w' * (8 + i % 5)}{'abcdefghij'[i % 10] * 3}{'klmnopqrst'[i // 10 % 10] * 2}{'uvwxyz'[i // 100 % 6]}",)
            for i in range(1500)] + [("secret=" + "a1" * 600,)]
    found = secrets._examples(spark.createDataFrame(rows, "text string").repartition(5))
    for kind, values in {"assign": {text.split("=")[1].split(" ")[0] for text, in rows[:-1]},
                         "short": {text.split(" ")[1] for text, in rows[:-1] if len(text.split(" ")[1]) < secrets.LONG}}.items():
        assert set(found[kind]) == set(sorted(values, key=lambda v: (zlib.crc32(v.encode()), v))[:secrets.EXAMPLES])


def _plain_preference(chosen, rejected):
    """What one pair gives, turn by turn; each side maps turn numbers to (role, text)."""
    shared = []
    for turn in sorted(chosen.keys() | rejected.keys()):
        if chosen.get(turn) != rejected.get(turn):
            break
        shared.append(turn)

    def render(side, turns):
        text, spans = "", []
        for turn in turns:
            role, said = side[turn]
            text += f"<|{role or 'unknown'}|>\n"
            start = len(text)
            text += (said or "") + "<|end|>\n"
            if role == "assistant":
                spans.append((start, len(text)))
        return text, spans

    own = [render(side, [t for t in sorted(side) if t not in shared]) for side in (chosen, rejected)]
    return (len(shared), render(chosen, shared)[0], own[0][0], own[1][0], own[0][1], own[1][1])


def test_preferences_against_plain_python(spark):
    # Invented chat turns; repeated turns, gaps in the numbers and nulls occur.
    rng = random.Random(9)
    schema = "conv_id int, turn int, role string, text string, prompt string, chosen int"

    def said():
        return rng.choice(["user", "assistant", "assistant", None]), rng.choice(["Hi", "é\U0001F600", "", None, "No <|end|>"])

    pairs = []
    for _ in range(200):
        chosen = {turn: said() for turn in rng.sample(range(8), rng.randint(1, 6))}
        rejected = {turn: what if rng.random() < 0.8 else said() for turn, what in chosen.items() if rng.random() < 0.9}
        pairs.append((chosen, rejected))
    sides = [spark.createDataFrame([(i, turn, *what, "x", 1) for i, pair in enumerate(pairs) for turn, what in pair[side].items()
                                    for _ in range(1 + turn % 2)], schema).repartition(3) for side in (0, 1)]
    made = {r.conv_id: r for r in preferences.format_preferences(*sides).collect()}
    assert set(made) == {i for i, (_, rejected) in enumerate(pairs) if rejected}
    for i, row in made.items():
        assert (row.shared_turns, row.prompt, row.chosen, row.rejected, [tuple(s) for s in row.chosen_spans],
                [tuple(s) for s in row.rejected_spans]) == _plain_preference(*pairs[i]), pairs[i]
    assert preferences.format_preferences(sides[0], sides[1].limit(0)).collect() == []


def test_preferences_share_one_prompt(spark):
    # Invented chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes"), (2, 0, "user", None), (3, 0, "user", "alone")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "No"), (1, 2, "user", "Oh"), (2, 0, "user", None)]
    schema = "conv_id int, turn int, role string, text string"
    made = {r.conv_id: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(made) == {1, 2}
    assert made[1].prompt == "<|user|>\nHi<|end|>\n" and made[1].chosen == "<|assistant|>\nYes<|end|>\n"
    (start, end), = made[1].rejected_spans
    assert made[1].rejected[start:end] == "No<|end|>\n"
    assert made[2].prompt == "<|user|>\n<|end|>\n" and made[2].chosen == made[2].rejected == ""


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(5000, 16))
    vectors[100:160] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0]), (9080, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_index.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    assert found.groupby("query_id").size().eq(10).all() and found["query_id"].nunique() == 250
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query, group in found.groupby("query_id"):
        order = np.lexsort((np.arange(len(vectors)), -np.round(exact[query], 9)))[:10]
        hits += len(set(order) & set(group["vec_id"]))
    assert hits >= 0.9 * len(found)


@pytest.mark.parametrize("spread", [0.25, 0.5, 1.0])
def test_neighbours_of_uneven_length(spark, spread):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5000, 16)) * np.exp(spread * rng.normal(size=(5000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = vector_index.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    exact = vectors @ vectors.T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(len(set(np.argsort(-exact[query])[:10]) & set(group["vec_id"])) for query, group in found.groupby("query_id"))
    assert len(found) == 2500 and hits >= 0.9 * len(found)
