"""Format-preserving pseudonyms for personal data in text.

Values that identify people are validated and then replaced by other valid values of the same
format, chosen by a keyed permutation (a Feistel network walked until it stays in the format).
Equal values get equal pseudonyms in every document, so records stay linked, and different values
never share one. Only someone with the key can tell which value stood behind a pseudonym.

| Value | Validated by | Kept |
| --- | --- | --- |
| payment card, 13 to 19 digits | Luhn check digit | length, grouping, a valid check digit |
| IBAN | remainder by 97 | country, letters, grouping, valid check digits |
| US social security number | number ranges | hyphens |
| phone number | 10 to 15 digits with +, brackets or separators | country code after +1, punctuation |
| IPv4 address | four numbers up to 255 | form |
| date from 1900 to 2099 | calendar | order of its parts, separator |
| e-mail address | form | domain, punctuation |
| secret (long hexadecimal or quoted after a name such as token) | form | quotes, classes of characters |

Numbers that fail validation stay as they are.
"""

from __future__ import annotations

import re
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b, shake_256
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_NUMBERS = r"""
(?P<secret>(?<![A-Za-z0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![A-Za-z0-9])
  |(?i:(?<=token)|(?<=secret)|(?<=password)|(?<=api_key)|(?<=apikey))\s?[=:]\s?["'][\w+/=.-]{12,}["'])
|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
|(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d))
|(?P<date>(?<![\w/.-])(?:\d{4}(?P<s1>[-/.])\d{1,2}(?P=s1)\d{1,2}|\d{1,2}(?P<s2>[-/.])\d{1,2}(?P=s2)\d{4})(?![\w/-]|\.\d))
|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
|(?P<card>(?<![\w+])(?:\d{13,19}|\d{4}(?P<s3>[ -])\d{4}(?P=s3)\d{4}(?P=s3)\d{1,7}|\d{4}(?P<s4>[ -])\d{6}(?P=s4)\d{5})(?!\w))
|(?P<phone>(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?!\w)|(?<!\w)\+\d{10,15}(?!\w))
"""
_WITHOUT_MAIL = re.compile(_NUMBERS, re.X | re.A)
_WITH_MAIL = re.compile(r"(?P<email>(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|" + _NUMBERS, re.X | re.A)
_DIGIT = re.compile("[0-9]")
_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = ("0123456789abcdef", "0123456789ABCDEF")
_FIRST_DAY, _DAYS = date(1900, 1, 1), 73_049


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed one-to-one mapping of 0 .. size - 1 onto itself.

    The halves of a Feistel network cover at least `size` numbers; a result outside is mapped
    again until it falls inside.
    """
    if size < 2:
        return value
    half = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for step in range(ROUNDS):
            told = blake2b(b"%d:%d" % (step, right), key=key, person=kind.encode()[:16]).digest()
            left, right = right, (left + int.from_bytes(told, "little")) % half
        value = left * half + right
        if value < size:
            return value


def _digits(text: str, key: bytes, kind: str) -> str:
    return str(permute(int(text), 10 ** len(text), key, f"{kind}{len(text)}")).zfill(len(text))


def _refill(form: str, characters: str) -> str:
    """Put characters where `form` has letters and digits."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in form)


def _characters(text: str, key: bytes, kind: str, classes: tuple[str, ...] = _CLASSES) -> str:
    """Permute letters and digits within their classes; other characters stay.

    The halves of the text take turns: each is shifted, character by character, by a keyed stream
    that the other one decides. The work grows with the length of the text.
    """
    sets = [next((s for s in classes if c in s), c) for c in text]
    sizes = np.array([len(s) for s in sets], np.int64)
    halves = np.array_split(np.array([s.index(c) for s, c in zip(sets, text)], np.int64), 2)
    sizes = np.array_split(sizes, 2)
    form = blake2b("".join(s[0] for s in sets).encode("utf-8", "replace"), key=key, person=kind.encode()[:16]).digest()
    for step in range(ROUNDS):
        turn = step % 2
        told = shake_256(form + bytes([step]) + halves[1 - turn].astype("<u1").tobytes()).digest(4 * len(halves[turn]))
        halves[turn] = (halves[turn] + np.frombuffer(told, "<u4")) % sizes[turn]
    return "".join(s[i] for s, i in zip(sets, np.concatenate(halves).tolist()))


def luhn_digit(body: str) -> str:
    """The check digit that makes a card number valid."""
    doubled = [int(c) * (2 - i % 2) for i, c in enumerate(reversed(body))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def _iban_rest(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _card(text: str, key: bytes) -> str:
    plain = re.sub(r"\D", "", text)
    if not 13 <= len(plain) <= 19 or luhn_digit(plain[:-1]) != plain[-1]:
        return text
    body = _digits(plain[:-1], key, "card")
    return _refill(text, body + luhn_digit(body))


def _iban(text: str, key: bytes) -> str:
    plain = text.replace(" ", "")
    if not 15 <= len(plain) <= 34 or _iban_rest(plain) != 1:
        return text
    body = _characters(plain[4:], key, "iban")
    return _refill(text, f"{plain[:2]}{98 - _iban_rest(plain[:2] + '00' + body):02d}{body}")


def _ssn(text: str, key: bytes) -> str:
    area, group, serial = map(int, text.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return text
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, 898 * 99 * 9999, key, "ssn"), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _phone(text: str, key: bytes) -> str:
    plain = re.sub(r"\D", "", text)
    if not 10 <= len(plain) <= 15:
        return text
    code = plain[:1] if text.startswith("+1") else ""
    return _refill(text, code + _digits(plain[len(code) :], key, "phone"))


def _ip(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return text
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str:
    mark = next(c for c in text if not c.isdigit())
    parts = text.split(mark)
    for order in ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy"):
        named = dict(zip(order, map(int, parts)))
        try:
            day = date(named["y"], named["m"], named["d"])
        except ValueError:
            continue
        at = (day - _FIRST_DAY).days
        if not 0 <= at < _DAYS:
            return text
        # A day up to 12 could be a month, so such dates are permuted among themselves: the order of
        # the parts can be told as before.
        new = day
        while new is day or (new.day <= 12) != (day.day <= 12):
            at = permute(at, _DAYS, key, "date")
            new = _FIRST_DAY + timedelta(at)
        return mark.join(f"{new.year:04d}" if p == "y" else f"{new.month if p == 'm' else new.day:02d}" for p in order)
    return text


def _email(text: str, key: bytes) -> str:
    name, _, domain = text.rpartition("@")
    return f"{_characters(name, key, 'email')}@{domain}"


def _secret(text: str, key: bytes) -> str:
    quoted = re.fullmatch(r"""(\s?[=:]\s?["'])(.*)(["'])""", text, re.S)
    before, value, after = quoted.groups() if quoted else ("", text, "")
    classes = next(((h,) for h in _HEX if set(value) <= set(h)), _CLASSES)
    return before + _characters(value, key, "secret", classes) + after


_KINDS = {"card": _card, "iban": _iban, "ssn": _ssn, "phone": _phone, "ip": _ip, "date": _date, "email": _email, "secret": _secret}


@lru_cache(1 << 16)
def pseudonym(kind: str, text: str, key: bytes) -> str:
    """The pseudonym of one value, or the value itself if it isn't valid."""
    return _KINDS[kind](text, key)


def pseudonymise_text(text: str | None, key: bytes) -> str | None:
    """Replace every valid value in a text. Null stays null."""
    if not isinstance(text, str):
        return None
    pattern = _WITH_MAIL if "@" in text else _WITHOUT_MAIL
    if pattern is _WITHOUT_MAIL and not _DIGIT.search(text):
        return text
    return pattern.sub(lambda m: pseudonym(next(k for k in _KINDS if m.groupdict().get(k) is not None), m[0], key), text)


def pseudonymised(text: Column, key: str) -> Column:
    """A text column with its personal data replaced. `key` may have up to 64 bytes."""
    secret = key.encode()

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([pseudonymise_text(t, secret) for t in texts], dtype=object)

    return run(text)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in `text` replaced; all other columns stay as they are."""
    return documents.withColumn("text", pseudonymised(documents["text"], key))
