"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A value is first validated (check digits, real dates, octets up to 255), so that
other numbers stay.  Its digits and letters are then read as two numbers in mixed
radix and permuted by a keyed Feistel network: a card number becomes another valid
card number, a date another date.  The permutation depends on the key, the kind and
the value alone, so equal values stay linked across documents, different
values never merge, and whoever holds the key can turn it back.

Each text is rewritten whole where it stands; nothing is shuffled.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import secrets
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.sources.tables import table_path

#: Session setting that holds the secret key.
KEY_SETTING = "spark.tucano.pseudonym.key"
FEISTEL_ROUNDS = 8
#: Days from 1900 on that are permuted among each other, as a product; nobody alive was born outside.
_ERA = (365, 200)
_MONTH_FIRST = "%m/%d/%Y"

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}")
_NUMBER = re.compile(
    r"(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?<![\d.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"
    r"|(?<![\d-])(?P<iso>\d{4}-\d{2}-\d{2})(?![\d-])"
    r"|(?<![\d/.])(?P<day>\d{2}(?P<mark>[/.])\d{2}(?P=mark)\d{4})(?![\d/])"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}[-.]\d{3}[-.]\d{4}(?![\d-]))"
    r"|(?<![\d-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\d-])"
    r"|(?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)"
)
#: Without a digit or an address sign there is nothing to replace.
_TELLING = re.compile(r"[0-9@]")
_SECRET = re.compile(r"(?i)\b(?:token|secret|password|api_?key|key)\b\s*[=:]\s*[\"']?([0-9a-f]{32,})")


def permute(left: int, right: int, sizes: tuple[int, int], key: bytes, back: bool = False) -> tuple[int, int]:
    """A keyed permutation of the pairs below ``sizes``: each half is moved in turn by a hash of the other."""

    def move(turn: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(half.to_bytes(half.bit_length() // 8 + 1, "big") + bytes([turn]), key=key, digest_size=48).digest(), "big")

    for turn in reversed(range(FEISTEL_ROUNDS)) if back else range(FEISTEL_ROUNDS):
        sign = -1 if back else 1
        if turn % 2:
            right = (right + sign * move(turn, left)) % sizes[1]
        else:
            left = (left + sign * move(turn, right)) % sizes[0]
    return left, right


def _kind_key(key: str, kind: str) -> bytes:
    return hashlib.blake2b(f"{kind}:{key}".encode(), digest_size=32).digest()


def permute_characters(text: str, kind: str, key: str, back: bool = False, hexadecimal: bool = False) -> str:
    """Permute the ASCII digits and letters of ``text``; the rest and the letters' case stay."""
    alphabet = "0123456789abcdef" if hexadecimal else None
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    radix = [16 if hexadecimal else 10 if text[i].isdigit() else 26 for i in places]
    digit = [alphabet.index(text[i].lower()) if alphabet else int(text[i]) if text[i].isdigit() else ord(text[i].lower()) - 97 for i in places]
    middle, halves, sizes = len(places) // 2, [0, 0], [1, 1]
    for n, (r, d) in enumerate(zip(radix, digit, strict=True)):
        half = int(n >= middle)
        halves[half], sizes[half] = halves[half] * r + d, sizes[half] * r
    halves = list(permute(*halves, tuple(sizes), _kind_key(key, f"{kind}{radix}"), back))
    out = list(text)
    for n in reversed(range(len(places))):
        half = int(n >= middle)
        halves[half], d = divmod(halves[half], radix[n])
        new = alphabet[d] if alphabet else str(d) if radix[n] == 10 else chr(97 + d)
        out[places[n]] = new.upper() if (text if hexadecimal else text[places[n]]).isupper() else new
    return "".join(out)


def luhn_digit(payload: str) -> str:
    """The check digit that makes ``payload`` a valid card number."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(payload))))
    return str(-total % 10)


def _valid_card(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == digits[-1] and bool(digits.strip("0"))


def _card(text: str, key: str, back: bool) -> str | None:
    """The first groups of ``text`` that make a valid number, permuted; other digits may follow them."""
    digits = re.sub(r"\D", "", text)
    ends = [m.start() for m in re.finditer(r"[ -]|$", text)]
    sizes = [n for n in (sum(c.isdigit() for c in text[:end]) for end in ends) if n >= 13]
    for k, size in enumerate(sizes):
        if _valid_card(digits[:size]):
            new = digits[: size - 1]
            while True:
                new = permute_characters(new, "card", key, back)
                whole = new + luhn_digit(new)
                # Fewer groups must not become valid, or the number could not be turned back.
                if not any(_valid_card(whole[:n]) for n in sizes[:k]):
                    break
            new = iter(whole)
            return "".join(next(new) if c.isdigit() else c for c in text[: ends[len(ends) - len(sizes) + k]])
    return None


def _iban(text: str, key: str, back: bool) -> str | None:
    plain = text.replace(" ", "")
    checked = lambda x: int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97
    if checked(plain) != 1:
        return None
    body = permute_characters(plain[4:], "iban", key, back)
    new = iter(plain[:2] + f"{98 - checked(plain[:2] + '00' + body):02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def _date(text: str, form: str, key: str, back: bool) -> str | None:
    try:
        day = dt.datetime.strptime(text, form).toordinal()
    except ValueError:
        return None
    within = day - dt.date(1900, 1, 1).toordinal()
    if not 0 <= within < _ERA[0] * _ERA[1]:
        return None
    left, right = within % _ERA[0], within // _ERA[0]
    while True:
        left, right = permute(left, right, _ERA, _kind_key(key, "date"), back)
        new = dt.date(1900, 1, 1) + dt.timedelta(left + right * _ERA[0])
        # A date read month first must not become one that is read day first.
        if form != _MONTH_FIRST or new.day > 12:
            return new.strftime(form)


def _day(text: str, key: str, back: bool) -> str | None:
    """Day first; with slashes month first where that is the only date."""
    new = _date(text, f"%d{text[2]}%m{text[2]}%Y", key, back)
    return _date(text, _MONTH_FIRST, key, back) if new is None and text[2] == "/" and int(text[3:5]) > 12 else new


def _address(text: str, key: str, back: bool) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    left, right = permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), _kind_key(key, "ip"), back)
    return f"{left // 256}.{left % 256}.{right // 256}.{right % 256}"


def _phone(text: str, key: str, back: bool) -> str | None:
    """The country code stays; the same number is linked with and without it."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])|\+1|", text).end()
    digits = permute_characters(re.sub(r"\D", "", text[code:]), "phone", key, back)
    new = iter(digits)
    return text[:code] + "".join(next(new) if c.isdigit() else c for c in text[code:])


_KINDS: dict[str, Callable[[str, str, bool], str | None]] = {
    "iban": _iban,
    "ip": _address,
    "iso": lambda x, key, back: _date(x, "%Y-%m-%d", key, back),
    "day": _day,
    "phone": _phone,
    "ssn": lambda x, key, back: permute_characters(x, "ssn", key, back),
    "card": _card,
}


def pseudonymised(text: str | None, key: str, back: bool = False) -> tuple[str | None, int]:
    """The text with its personal values permuted (or turned back), and how many there were."""
    if not text or not _TELLING.search(text):
        return text, 0
    count = 0

    def numbers(part: str) -> str:
        nonlocal count
        done, end = [], 0
        while found := _NUMBER.search(part, end):
            new = _KINDS[found.lastgroup](found[0], key, back)
            count += new is not None
            done += [part[end : found.start()], found[0] if new is None else new]
            # What follows a card number may be a value of its own.
            end = found.start() + len(new) if new and found.lastgroup == "card" else found.end()
        return "".join([*done, part[end:]])

    def email(found: re.Match) -> str:
        nonlocal count
        count += 1
        name, _, host = found[0].rpartition("@")
        return permute_characters(name, "email", key, back) + "@" + permute_characters(host[: host.rindex(".")], "host", key, back) + host[host.rindex(".") :]

    def secret(found: re.Match) -> str:
        nonlocal count
        count += 1
        return found[0][: found.start(1) - found.start()] + permute_characters(found[1], "secret", key, back, hexadecimal=True)

    # Each value is rewritten once: numbers are looked for only between addresses and secrets.
    out, end = [], 0
    spans = [(m, email) for m in _EMAIL.finditer(text)] if "@" in text else []
    spans += [(m, secret) for m in _SECRET.finditer(text)] if "=" in text or ":" in text else []
    for found, rewrite in sorted(spans, key=lambda x: x[0].start()):
        if found.start() >= end:
            out += [numbers(text[end : found.start()]), rewrite(found)]
            end = found.end()
    return "".join([*out, numbers(text[end:])]), count


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number in ``n_pseudonyms``.

    Empty and missing texts stay as they are.  Other columns are kept; one named
    ``n_pseudonyms`` is replaced.
    """

    @F.pandas_udf("text string, n int")
    def rewrite(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymised(x, key) for x in texts], columns=["text", "n"])

    rows = docs.withColumn("n_pseudonyms", rewrite("text"))
    return rows.withColumns({"text": F.col("n_pseudonyms.text"), "n_pseudonyms": F.col("n_pseudonyms.n")})


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text, n_pseudonyms`` of every document, under the secret key set for the session.

    Without one a key is drawn for this run and not kept: equal values then stay
    linked within the result, but not with other runs, and nobody can turn them back.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return with_pseudonyms(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))
