"""Surrogates for personal data: every entity found in a text is replaced by another of the same kind and form.

A replacement is one step along a keyed cycle through all values of the same form. The same value therefore
gets the same surrogate in every document, two values never share one, and none keeps its own, without any
table of the values seen. Where a step leaves the form (a name that is in the lists, letters that look like a
hexadecimal number), more steps follow until the form is right, which keeps surrogates distinct.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b
from math import isqrt
from unicodedata import decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common given names by gender and script.
GIVEN_NAMES = {
    "female latin": "Anna Maria Emma Sophie Laura Julia Sarah Emily Alice Clara Elena Lucia Marta Ingrid Heidi Camille "
    "Chloe Claire Isabel Carmen Susan Linda Karen Nancy Helen Mary Patricia Jennifer Elizabeth Margaret".split(),
    "male latin": "John James Robert Michael William David Richard Thomas Charles Daniel Peter Paul Mark George Henry "
    "Hans Klaus Stefan Pierre Jean Louis Antoine Carlos Miguel Diego Pablo Javier Andrew Steven Edward".split(),
    "female cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия".split(),
    "male cyrillic": "Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир Павел Олег".split(),
}
#: Forms of address that a name follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Господин Госпожа".split()

LIST_OF = {name: (kind, names) for kind, names in GIVEN_NAMES.items() for name in names}
#: Characters that stand in for each other: digits, and vowels and consonants of either case and script.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "àáâãäåæèéêëìíîïòóôõöøùúûü", "çðñþý"]
ALPHABETS += [x.upper() for x in ALPHABETS[1:]] + ["ßÿ", "ьъ"]
ALPHABET_OF = {c: x for x in ALPHABETS for c in x}
HEXADECIMAL = "0123456789abcdef"
#: The zero of each script that has digits of its own; the others follow it.
ZEROS = [k for k in range(128, 0x1FC00) if decimal(chr(k), 1) == 0]
PLAIN_DIGITS = {zero + d: str(d) for zero in ZEROS for d in range(10)}

_NAME = r"[A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+(?:[-'][A-ZÀ-ÖØ-ÞА-ЯЁ][a-zß-öø-ÿа-яё]+)?"
ENTITY = re.compile(
    r"(?P<email>[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<key>AKIA[0-9A-Z]{16})"
    r"|(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret>[^\s\"',;]{6,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}(?!\d)|(?<!\w)\+\d(?:[ .()-]{0,2}\d){7,14}(?!\d))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))"
    rf"|(?:\b(?:{'|'.join(TITLES)})\b\.? )(?P<titled>{_NAME}(?: {_NAME})?)"
    rf"|(?P<name>\b(?:{'|'.join(LIST_OF)}) {_NAME})"
)
#: Texts without this hold no entity. Arrow searches for it, whose word limits know ASCII letters only, so it has none.
HINT = "|".join([r"[\p{Nd}@:=]", "AKIA", *TITLES, *LIST_OF])


class Cycle:
    """A keyed cycle through the numbers below any size."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _round(self, kind: str, k: int, value: int) -> int:
        return int.from_bytes(blake2b(f"{kind} {k} {value}".encode(), key=self.key).digest())

    def _mix(self, kind: str, size: int, value: int, back: bool) -> int:
        low = isqrt(size - 1) + 1
        high = -(-size // low)
        while True:
            a, b = divmod(value, low)
            for k in (3, 2, 1, 0) if back else (0, 1, 2, 3):
                if k % 2:
                    a = (a + (-1 if back else 1) * self._round(kind, k, b)) % high
                else:
                    b = (b + (-1 if back else 1) * self._round(kind, k, a)) % low
            value = a * low + b
            if value < size:
                return value

    def after(self, kind: str, size: int, value: int) -> int:
        """The number that follows ``value``; the steps from any number lead through all others."""
        return self._mix(kind, size, (self._mix(kind, size, value, False) + 1) % size, True)

    def text(self, kind: str, value: str, alphabets: list[str], fits: Callable[[str], bool] = lambda _: True) -> str:
        """Change the characters that have an alphabet; the others stay."""
        places = [k for k, x in enumerate(alphabets) if x]
        size, number, out = 1, 0, list(value)
        for k in places:
            number = number * len(alphabets[k]) + alphabets[k].index(value[k])
            size *= len(alphabets[k])
        kind = f"{kind} {'/'.join(alphabets)}"
        while size > 1:
            number = rest = self.after(kind, size, number)
            for k in reversed(places):
                rest, c = divmod(rest, len(alphabets[k]))
                out[k] = alphabets[k][c]
            if fits("".join(out)):
                break
        return "".join(out)


def _checked(digits: str) -> str:
    """A card number's last digit, from the ones before it."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def _iban_check(country: str, rest: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02}"


def _refilled(form: str, characters: str) -> str:
    """Put new letters and digits where the old ones stood between spaces and signs."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


class Surrogates:
    def __init__(self, key: str):
        self.cycle = Cycle(key)
        self.of = lru_cache(200_000)(self._of)

    def _free(self, kind: str, value: str) -> str:
        digits = set(value) <= set(HEXADECIMAL)
        return self.cycle.text(
            kind, value, [HEXADECIMAL if digits else ALPHABET_OF.get(c, "") for c in value],
            lambda x: (set(x) <= set(HEXADECIMAL)) == digits,
        )

    def name(self, word: str) -> str:
        """A listed given name becomes another of its gender and script; others keep their last letter."""
        if word in LIST_OF:
            kind, names = LIST_OF[word]
            return names[self.cycle.after(kind, len(names), names.index(word))]
        alphabets = [ALPHABET_OF.get(c, "") for c in word[:-1]] + [""]
        return self.cycle.text("name", word, alphabets, lambda x: x not in LIST_OF)

    def _of(self, kind: str, value: str) -> str | None:
        """The surrogate of a value, or none if it only looks like one of its kind."""
        other = next((ord(c) - int(c) for c in value if ord(c) in PLAIN_DIGITS), None)
        if other is not None:  # digits of another script stay in it
            new = self._of(kind, value.translate(PLAIN_DIGITS))
            return new and new.translate({48 + d: chr(other + d) for d in range(10)})
        plain = "".join(c for c in value if c.isalnum())
        if kind in ("titled", "name"):
            return " ".join(map(self.name, value.split(" ")))
        if kind == "email":
            local, _, domain = value.lower().rpartition("@")
            return f"{self._free('local', local)}@{self._free('domain', domain)}.example"
        if kind == "ip":
            parts = [int(x) for x in value.split(".")]
            if max(parts) > 255:
                return None
            number = self.cycle.after(kind, 2**32, int.from_bytes(bytes(parts)))
            return ".".join(map(str, number.to_bytes(4)))
        if kind == "card":
            if _checked(plain[:-1]) != plain[-1]:
                return None
            body = self.cycle.text(kind, plain[:-1], ["", *[ALPHABETS[0]] * (len(plain) - 2)])
            return _refilled(value, body + _checked(body))
        if kind == "iban":
            if _iban_check(plain[:2], plain[4:]) != plain[2:4]:
                return None
            body = self.cycle.text(kind, plain[4:], [ALPHABET_OF.get(c, "") for c in plain[4:]])
            return _refilled(value, plain[:2] + _iban_check(plain[:2], body) + body)
        if kind == "phone":
            own = self.cycle.text(kind, plain[-10:], [ALPHABETS[0]] * len(plain[-10:]))
            return _refilled(value, plain[:-10] + own)
        if kind == "key":
            return value[:4] + self._free(kind, value[4:])
        return self._free(kind, value)

    def replace(self, text: str) -> tuple[str, int]:
        out, done, count, people = [], 0, 0, set()
        for found in ENTITY.finditer(text):
            kind = found.lastgroup
            new = self.of(kind, found[kind])
            if new is not None:
                out += [text[done : found.start(kind)], new]
                done, count = found.end(kind), count + 1
                if kind in ("titled", "name"):
                    people.update(found[kind].split(" "))
                    out[-1] = found[kind]
        text = "".join([*out, text[done:]])
        if people:  # also where one of the names stands alone
            alone = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(people, key=len, reverse=True)))})\b")
            text = alone.sub(lambda m: self.name(m[0]), text)
        return text, count


@lru_cache(maxsize=4)
def surrogates(key: str) -> Surrogates:
    return Surrogates(key)


def replaced(text: str | Column, key: str) -> Column:
    """A struct of the text with surrogates, ``text``, and the number of entities found, ``n_entities``."""

    @F.arrow_udf("text string, n_entities long")
    def replace(texts: pa.Array) -> pa.Array:
        own = surrogates(key)
        hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
        done = [own.replace(x.as_py()) if h else (None, 0) for x, h in zip(texts, hinted, strict=True)]
        return pa.StructArray.from_arrays(
            [
                pc.if_else(pa.array(hinted, pa.bool_()), pa.array([x[0] for x in done], pa.string()), texts),
                pa.array([x[1] for x in done], pa.int64()),
            ],
            ["text", "n_entities"],
        )

    return replace(text)


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, phone, card, account and insurance numbers, IP addresses, passwords, access keys and names.

    Whoever knows ``key`` can tell which value a surrogate stands for; keep it secret, and use one key for data
    that should stay linked. Returns ``doc_id``, ``text`` and ``n_entities`` for each row; other columns are
    ignored. A null text stays null, and a text without entities is returned as it is.
    """
    return docs.select("doc_id", replaced("text", key).alias("new")).select("doc_id", "new.*")
