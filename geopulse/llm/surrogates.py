"""Replace personal data and secrets in texts by surrogates of the same kind and format.

A surrogate is a keyed permutation of what it replaces: digits become digits,
letters become letters of the same case, and a known given name becomes another
of the same gender and script. A permutation never gives two originals the same
surrogate, and gives one original the same surrogate wherever it stands, so
distinct people stay distinct and mentions of one stay together without a table
of the whole corpus. A candidate that breaks the rules of its kind (a card
number's check digit, a public address) is permuted again;
this keeps the mapping one-to-one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container, Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.names import GIVEN

RESULT = "text string, entities array<struct<kind: string, start: int, surrogate: string>>"
STEPS = 8

LOWER = "abcdefghijklmnopqrstuvwxyz"
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"
CYRILLIC = "абвгдежзийклмнопрстуфхцчшщъыьэюя"
HEX = "0123456789abcdef"
DIGITS = "0123456789"

TITLES = ("Mr.", "Mrs.", "Ms.", "Miss", "Dr.", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr.", "Sra.", "господин", "госпожа")

# Keys, passwords and tokens may hold letters only, so they are looked for in the whole text.
SECRET = re.compile(
    r"(?P<key>\bAKIA[A-Z0-9]{16}\b)"
    r"|password=(?P<password>[^\s\"']{6,})|token = \"(?P<quoted>[^\s\"]{8,})(?=\")|token=(?P<token>[^\s\"']{8,})"
)
# Everything else has a digit or an at sign: a word with one, and the ones after it that may belong to the same number.
ISLAND = re.compile(r"(?<!\S)[^\s\d@]*+[\d@]\S*(?: [\d(+.-]\S*)*")
ENTITY = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d))"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]\d{2,5}){1,4}(?!\d)|\+\d{8,15}(?!\d)"
    r"|(?<![\d(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-]))"
    r"|(?P<id>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<card>(?<![\d.])\d{13,19}(?!\d)|(?<![\d.])\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}(?!\d))"
)
TITLE = re.compile(r"(?:" + "|".join(map(re.escape, TITLES)) + ") ")
CAPITAL = r"[^\W\d_a-zа-яß-öø-ÿ]"
CAPITALISED = re.compile(rf"{CAPITAL}\w+")
# A name's word may be joined of several (Anne-Marie, O'Brien); initials and particles may stand before the next one.
NAME = re.compile(rf"{CAPITAL}\w*(?:['’-]{CAPITAL}\w+)+|{CAPITAL}\w+")
NEXT = re.compile(rf" (?:{CAPITAL}\. )*(?:(?:von|van|de|di|da|del|du|bin|ibn) (?:(?:der|den|la|las|los) )?)?(?P<word>{NAME.pattern})")
PIECE = re.compile(r"[^\W_]+")


@lru_cache(maxsize=8)
def exchange(key: bytes, names: tuple[tuple[str, ...], ...] = GIVEN) -> dict[str, str]:
    """For every given name another one of its group; a group has the names of one gender and script."""
    others: dict[str, str] = {}
    for group in names:
        ranked = sorted(set(group) - others.keys(), key=lambda n: blake2b(n.encode(), key=key).digest())
        if len(ranked) == 1:
            raise ValueError(f"no other name to exchange {ranked[0]} for")
        others |= zip(ranked, ranked[1:] + ranked[:1], strict=True)
    return others


def find_names(text: str, given: Container[str]) -> list[tuple[int, int, str]]:
    """Names after a title, given names with a surname, and every other mention of a word of these names."""
    starts = [(m.end(), True) for m in TITLE.finditer(text) if not (m.start() and text[m.start() - 1].isalnum())]
    starts += [(m.start(), False) for m in CAPITALISED.finditer(text) if m.group() in given and not (m.start() and text[m.start() - 1].isalnum())]
    found, words, end = [], set(), 0
    for start, titled in sorted(starts):
        name = NAME.match(text, start) if start >= end else None
        if not name:
            continue
        stop = name.end()
        while more := NEXT.match(text, stop):
            stop = more.end()
            if more["word"] not in given:
                break
        if titled or stop > name.end():
            found.append((start, stop, "name"))
            words.update(CAPITALISED.findall(text, start, stop))
            end = stop
    if words:
        found += [(*m.span(), "name") for m in CAPITALISED.finditer(text) if m.group() in words]
    return found


def detect(text: str, given: Container[str]) -> list[tuple[int, int, str]]:
    """Start, end and kind of the entities in a text, in order and without overlap. ``given`` has the known given names."""
    found = [(*m.span(m.lastgroup), "key" if m.lastgroup == "key" else "secret") for m in SECRET.finditer(text)]
    for island in ISLAND.finditer(text):
        found += [(*m.span(), m.lastgroup) for m in ENTITY.finditer(text, *island.span())]
    found += find_names(text, given)
    # Of those that overlap, the first stays, and the longest of those that begin together. A name ends where another kind begins.
    kept: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], x[2] == "name", -x[1])):
        if kept and start < kept[-1][1]:
            if kind == "name" or kept[-1][2] != "name":
                continue
            first = kept.pop()[0]
            kept.append((first, first + len(text[first:start].rstrip()), "name"))
        kept.append((start, end, kind))
    return kept


def permute(symbols: list[int], sizes: list[int], key: bytes, tweak: str) -> list[int]:
    """A keyed permutation of symbol strings; ``sizes`` has the number of symbols at each place.

    Both halves, read as numbers, are shifted in turn by a keyed hash of the other.
    """

    def number(part: slice) -> tuple[int, int]:
        value, space = 0, 1
        for symbol, size in zip(symbols[part], sizes[part], strict=True):
            value, space = value * size + symbol, space * size
        return value, space

    def digits(value: int, part: slice) -> list[int]:
        out = []
        for size in reversed(sizes[part]):
            value, digit = divmod(value, size)
            out.append(digit)
        return out[::-1]

    parts = slice(None, len(symbols) // 2), slice(len(symbols) // 2, None)
    halves = [number(part) for part in parts]
    for step in range(STEPS):
        (value, space), (other, _) = halves[step % 2], halves[1 - step % 2]
        mixed = blake2b(f"{tweak}/{len(symbols)}/{step}/{other}".encode(), key=key, digest_size=32).digest()
        halves[step % 2] = (value + int.from_bytes(mixed)) % space, space
    return [d for (value, _), part in zip(halves, parts, strict=True) for d in digits(value, part)]


def recode(text: str, alphabets: tuple[str, ...], key: bytes, tweak: str) -> str:
    """Permute the characters of ``text`` that are in an alphabet, each within its own and keeping its case."""
    places, symbols, found = [], [], []
    for place, char in enumerate(text):
        alphabet = next((a for a in alphabets if char.lower() in a), None)
        if alphabet:
            places.append(place)
            symbols.append(alphabet.index(char.lower()))
            found.append(alphabet)
    # The pattern of alphabets is part of the tweak: each pattern is a space of its own.
    pattern = "".join(str(alphabets.index(a)) for a in found)
    out = list(text)
    for place, alphabet, symbol in zip(places, found, permute(symbols, [len(a) for a in found], key, f"{tweak}/{pattern}"), strict=True):
        out[place] = alphabet[symbol].upper() if text[place].isupper() else alphabet[symbol]
    return "".join(out)


def checks_out(number: str) -> bool:
    """Whether a card number's last digit fits the others."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _reach(address: str) -> str:
    """Whether an address is public, private or special."""
    first, second, *_ = (int(x) for x in address.split("."))
    if first == 10 or (first, second) == (192, 168) or (first == 172 and 16 <= second < 32):
        return "private"
    return "public" if 0 < first < 224 and first != 127 and (first, second) != (169, 254) else "special"


def _address(text: str, key: bytes) -> str:
    return ".".join(map(str, permute([int(x) for x in text.split(".")], [256] * 4, key, "ip")))


def _email(text: str, key: bytes) -> str:
    """The same domain gets the same surrogate; the last label stays."""
    local, _, domain = text.lower().partition("@")
    labels, _, last = domain.rpartition(".")
    return f"{recode(local, (LOWER, DIGITS), key, domain)}@{recode(labels, (LOWER, DIGITS), key, 'domain')}.{last}"


def _phone(text: str, key: bytes) -> str:
    """Country code and punctuation stay; the same digits in another layout get the same surrogate."""
    country = re.match(r"\+\d{1,3}(?=[ .(-])|", text).group()
    return country + recode(text[len(country) :], (DIGITS,), key, f"phone{country}")


def _name(text: str, key: bytes, given: dict[str, str]) -> str:
    """Each word on its own, so that it has the same surrogate where it stands alone. Particles stay."""

    def one(match: re.Match) -> str:
        word = match.group()
        if word in given or word.islower():
            return given.get(word, word)
        new = recode(word, (VOWELS, CONSONANTS, CYRILLIC), key, "name")
        # The given names are taken by each other.
        while new in given:
            new = recode(new, (VOWELS, CONSONANTS, CYRILLIC), key, "name")
        return new

    return PIECE.sub(one, text)


# Per kind: the permutation, and what original and surrogate must have in common.
KINDS: dict[str, tuple[Callable[[str, bytes], str], Callable[[str], object]]] = {
    "email": (_email, lambda _: None),
    "key": (lambda t, k: t[:4] + recode(t[4:], (LOWER, DIGITS), k, "key"), lambda _: None),
    "secret": (lambda t, k: recode(t, (HEX,) if set(t) <= set(HEX) else (LOWER, DIGITS), k, "secret"), lambda t: set(t) <= set(HEX)),
    "ip": (_address, _reach),
    "phone": (_phone, lambda _: None),
    "id": (lambda t, k: recode(t, (DIGITS,), k, "id"), lambda _: None),
    "card": (lambda t, k: recode(t, (DIGITS,), k, "card"), checks_out),
}


def surrogate(kind: str, original: str, key: bytes, given: dict[str, str] | None = None) -> str:
    """What replaces ``original``; ``given`` is the ``exchange`` of given names. Permutes until the surrogate follows the same rules.

    A permutation comes back to where it began, so this ends, and two originals
    never end at the same surrogate.
    """
    if kind == "name":
        return _name(original, key, exchange(key) if given is None else given)
    change, rules = KINDS[kind]
    wanted, found = rules(original), change(original, key)
    while found != original and rules(found) != wanted:
        found = change(found, key)
    return found


def replace(text: str | None, key: bytes, given: dict[str, str] | None = None) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and their kinds and places in it. Null stays null."""
    if not text:
        return text, []
    given = exchange(key) if given is None else given
    out, entities, at, length = [], [], 0, 0
    for start, end, kind in detect(text, given):
        new = surrogate(kind, text[start:end], key, given)
        out += [text[at:start], new]
        length += start - at
        entities.append({"kind": kind, "start": length, "surrogate": new})
        length += len(new)
        at = end
    return "".join([*out, text[at:]]), entities


def pseudonymise(text: Column, key: bytes, names: tuple[tuple[str, ...], ...] = GIVEN) -> Column:
    """Struct of the new ``text`` and its ``entities``; see ``replace``. The same key gives the same surrogates.

    ``names`` are the given names to look for, in groups of one gender and script.
    """

    @F.pandas_udf(RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        given = exchange(key, names)
        for texts in batches:
            yield pd.DataFrame([replace(t, key, given) for t in texts], columns=["text", "entities"])

    return run(text)


def clashes(pairs: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original, from rows of ``kind``, ``original``, ``surrogate``; none are expected."""
    return pairs.distinct().groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).filter("originals > 1")
