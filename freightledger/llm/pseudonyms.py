"""Format-preserving pseudonyms for personal data.

Card and telephone numbers, network addresses, mail addresses and dates
are replaced by others of the same format. The replacement is a keyed permutation
of all valid values of that format, made of Feistel rounds: equal values stay equal
in all documents, different ones stay different, and who has the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from freightledger.llm.hashing import slices

ROUNDS = 8
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
# Country calling codes have one or two digits in these cases and three in all others.
_COUNTRY = re.compile("[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}")
# What may stand between two digits of a telephone number: a separator, a bracket or both.
_GAP = r"(?:[ ./-]?\(|\)[ ./-]?\(?|[ ./-])?"


def permute(value: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    The rounds permute a square just above ``size``; results outside are permuted
    again until one falls inside, which keeps the whole a permutation.
    """
    if size < 2:
        return value
    side = int(size ** 0.5) + 1
    while side * side < size:
        side += 1
    order = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
    salt = f"{kind}:{size}:".encode()
    while True:
        left, right = divmod(value, side)
        for turn in order:
            known = left if undo else right
            text = salt + b"%d:%d" % (turn, known)
            step = int.from_bytes(hashlib.blake2b(text, key=key, digest_size=16).digest(), "little") % side
            if undo:
                left, right = (right - step) % side, left
            else:
                left, right = right, (left + step) % side
        value = left * side + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes a card number valid."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _like(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    given = iter(digits)
    return re.sub("[0-9]", lambda _: next(given), text)


def _card(match: re.Match, key: bytes, undo: bool) -> str | None:
    digits = re.sub("[^0-9]", "", match[0])
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None  # an order number or a time stamp
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card", undo)).zfill(len(digits) - 1)
    return _like(match[0], body + luhn_digit(body))


def _phone(match: re.Match, key: bytes, undo: bool) -> str | None:
    digits = re.sub("[^0-9]", "", match[0])
    if not 8 <= len(digits) <= 15:
        return None
    country = _COUNTRY.match(digits)[0] if match[0][0] == "+" else ""
    rest = digits[len(country):]
    return _like(match[0], country + str(permute(int(rest), 10 ** len(rest), key, "phone", undo)).zfill(len(rest)))


def _address(match: re.Match, key: bytes, undo: bool) -> str | None:
    parts = match[0].split(".")
    if any(int(part) > 255 or part != str(int(part)) for part in parts):
        return None
    value = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, "address", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _social(match: re.Match, key: bytes, undo: bool) -> str | None:
    area, group, serial = map(int, match[0].split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    areas = [n for n in range(1, 900) if n != 666]
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "social", undo), 9999)
    area, group = divmod(value, 99)
    return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"


def _date(match: re.Match, key: bytes, undo: bool) -> str | None:
    if match["year"]:
        parts = match["year"], match["month"], match["day"]
    else:
        parts = match["year2"], match["month2"], match["day2"]
    try:
        day = datetime.date(*map(int, parts)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < _DAYS:
        return None
    new = datetime.date.fromordinal(_FIRST_DAY + permute(day, _DAYS, key, "date", undo))
    if match["year"]:
        return new.isoformat()
    return f"{new.month:02}/{new.day:02}/{new.year}"


def _mail(match: re.Match, key: bytes, undo: bool) -> str:
    """Letters and digits of the local part are permuted among themselves."""
    local, domain = match[0].rsplit("@", 1)
    for kind, letters in (("lower", "abcdefghijklmnopqrstuvwxyz"), ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                          ("digit", "0123456789")):
        places = [i for i, c in enumerate(local) if c in letters]
        value, size = 0, len(letters) ** len(places)
        for i in places:
            value = value * len(letters) + letters.index(local[i])
        # The permutation depends on the format only, never on the letters it replaces.
        shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", local)))
        value, new = permute(value, size, key, f"mail-{kind}-{shape}", undo), list(local)
        for i in reversed(places):
            value, letter = divmod(value, len(letters))
            new[i] = letters[letter]
        local = "".join(new)
    return f"{local}@{domain}"


# Kind, pattern and replacement. Where two match, the one that starts first, then the first listed, counts.
KINDS = [
    # Only the start of a run is tried, and a run isn't read twice, so long ones take linear time.
    ("mail", r"(?<![A-Za-z0-9._%+-])[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    ("address", r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])", _address),
    ("date", r"(?<![0-9/-])(?:(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})"
             r"|(?P<month2>[0-9]{2})/(?P<day2>[0-9]{2})/(?P<year2>[0-9]{4}))(?![0-9/-])", _date),
    ("social", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _social),
    # After +1 there are always ten digits; other countries' numbers have up to 15 in all.
    ("phone", rf"(?<![0-9+])(?:\+\(?1(?:{_GAP}[0-9]){{10}}|\+\(?[0-9](?:{_GAP}[0-9]){{7,14}}"
              r"|\(?[0-9]{3}(?:\)[ .-]?|[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])", _phone),
    ("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", _card),
]
_ALL = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS))
_REPLACE = {kind: replace for kind, _, replace in KINDS}
# Texts without any of these hold nothing to replace.
_HINT = r"@|\+\(?[0-9]|[0-9]{3}|[0-9][ ./-][0-9]"


def replace_personal_data(text: str, key: bytes, undo: bool = False) -> tuple[str, int]:
    """The text with pseudonyms, and how many it has."""
    count = 0

    def swap(match: re.Match) -> str:
        nonlocal count
        new = _REPLACE[match.lastgroup](match, key, undo)
        count += new is not None
        return match[0] if new is None else new

    return _ALL.sub(swap, text), count


def pseudonymise(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """The given rows with pseudonyms in the text, and their number as ``n_pseudonyms``.

    Numbers must be valid in their format: dates from 1900 to 2099, address parts
    up to 255, social security numbers in use, card numbers with a right check
    digit; others stay as they are. Without a key there is no undoing. Domains, country codes and separators
    stay. A null text stays null. An existing ``n_pseudonyms`` is replaced.
    An empty table gives no rows.
    """
    documents = documents.drop("n_pseudonyms")
    documents = documents.withColumn(text_column, documents[text_column].cast("string"))
    schema = StructType([*documents.schema, StructField("n_pseudonyms", IntegerType())])
    place = documents.columns.index(text_column)

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_column, 4 << 20):
                column = part.column(place)
                texts, counts = column.to_pylist(), [0] * len(column)
                for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(column, _HINT), False)).to_pylist():
                    texts[i], counts[i] = replace_personal_data(texts[i], key)
                columns = part.columns
                columns[place] = pa.array(texts, column.type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int32())],
                                                 names=[*part.schema.names, "n_pseudonyms"])

    return documents.mapInArrow(run, schema)
