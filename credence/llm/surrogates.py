"""Replace personal data by surrogates of the same type, format, script and gender.

A surrogate is a keyed permutation of the entity: digits become digits, vowels
vowels, hexadecimal digits hexadecimal digits.  The same entity therefore gets
the same surrogate in every document, and two spellings never share one,
without any table of entities.  Rules that a real value obeys, such as a card
number's check digit, are kept by permuting only among the values that obey
them, and values that break a rule only among those that break it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache, lru_cache
from hashlib import blake2b, shake_256
from math import prod
from unicodedata import category

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credence.llm.text import map_batches
from credence.session import staged

#: Characters that may stand for each other in the commonest scripts; ``alphabet`` covers the others.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèùâêîôûäëïöü",
    "аеиоуыэюя",
    "бвгдзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)
HEX = "0123456789abcdef"
#: Common given names by gender and script; with them, a person is also recognised without a title.
COMMON_NAMES = (
    "james john robert michael david william richard thomas paul daniel peter hans carlos pierre "
    "josé juan luis miguel antonio francisco pedro jorge klaus jürgen stefan wolfgang matthias andreas jean michel "
    "philippe nicolas andré giovanni marco paolo wei jun ahmed mohammed omar ali raj amit kenji hiroshi".split(),
    "mary linda susan karen anna maria laura emma julia sarah ingrid carmen claire sophie "
    "patricia jennifer elizabeth barbara margaret ana isabel lucía josefa ursula monika petra sabine katharina "
    "françoise isabelle nathalie camille giulia chiara francesca mei ling fatima aisha leila priya yuki sakura".split(),
    "иван пётр сергей андрей дмитрий николай олег павел алексей михаил владимир юрий".split(),
    "анна мария елена ольга наталья ирина татьяна светлана екатерина юлия людмила вера".split(),
)
#: Beginnings and endings of further given names, by gender and script as above.
NAME_PARTS = (
    ("al ar ber bran cor dar ed er fal gar har im jar kel lor mar nor os per ral san tor ul vin wal".split(), "win mund rik bert dan fred gar ton mar lin vard nold".split()),
    ("al am bel bri cor dal el er fel gal hel il jes kar lor mar nor or per ros sel tam ul ver wil".split(), "ina ette elle iana inda essa ora ita ela issa ona ula".split()),
    ("бор влад яр мир свят рост все рад люб добр тих лад гор стан вяч".split(), "омир ослав огор идар имир ислав омил обор".split()),
    ("бор влад яр мир свят рост рад люб добр тих лад гор стан вяч сне".split(), "омила ослава ина иана елина идара алина уша".split()),
)
#: All names that replace each other.
GIVEN_NAMES = tuple(
    sorted({*common, *(start + end for start in starts for end in ends)})
    for common, (starts, ends) in zip(COMMON_NAMES, NAME_PARTS, strict=True)
)
GIVEN_SETS = tuple(map(frozenset, GIVEN_NAMES))
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Sir Herr Frau Señor Señora Sr Sra Monsieur Madame Mme Господин Госпожа".split()
)
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?i:\b(?:token|secret|passw(?:or)?d|api[_-]?key)\b\W{1,5})(?P<secret>[A-Za-z0-9+/_-]{16,})"
    r"|(?P<ip>(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<social>\b\d{3}-\d{2}-\d{4}\b)"
    r"|(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}\b|\(\d{3}\) ?\d{3}[ .-]\d{4}\b|\b\d{3}[.-]\d{3}[.-]\d{4}\b)"
    r"|(?P<card>\b\d(?:[ -]?\d){12,18}\b)"
)
UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isalpha() and c.isupper())
TITLE = rf"(?:{'|'.join(TITLES)})\b"
PARTICLES = "von van der den de del della di da do dos du la le zu zur bin al el".split()
#: A capitalised word or an initial, after the particles that belong to it.
NAME = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}(?!{TITLE})[{UPPER}](?:\.(?= ?[{UPPER}])|(?:['’]?[^\W\d_])*)"
GIVEN = "|".join(form for names in COMMON_NAMES for name in names for form in (name.title(), name.upper()))
#: All names after one or more titles, or a common given name and the names after it.
PERSON = re.compile(
    rf"\b(?=[{UPPER}])(?:(?:{TITLE}(?:\.? |\.))+|(?=(?:{GIVEN})[ -]{NAME}))(?P<person>{NAME}(?:[ -]?(?<=[ .-]){NAME})*)"
)
LETTERS = re.compile(r"[^\W\d_]+")
#: Every entity besides persons contains one of these, or follows it.
SIGN = re.compile(r"[@\d]|(?i:token|secret|passw|api[_-]?key)")


@lru_cache(maxsize=4096)
def _circle(key: bytes, kind: str, size: int) -> tuple[list[int], list[int]]:
    """Small numbers in a keyed order, and the place of each."""
    order = sorted(range(size), key=lambda value: blake2b(f"{kind} {size} {value}".encode(), key=key).digest())
    return order, sorted(range(size), key=order.__getitem__)


def _shuffled(key: bytes, kind: str, number: int, spans: tuple[int, int], back: bool) -> int:
    """A keyed permutation of the numbers below the product of ``spans``, or its inverse.

    Each round shifts one half of the number by a keyed hash of the other.
    """
    halves = list(divmod(number, spans[1]))
    for turn in range(7, -1, -1) if back else range(8):
        side = turn % 2
        seed = f"{kind} {turn} {spans} {halves[1 - side]}".encode()
        shift = int.from_bytes(blake2b(seed, key=key, digest_size=64).digest())
        halves[side] = (halves[side] + (-shift if back else shift)) % spans[side]
    return halves[0] * spans[1] + halves[1]


def permuted(key: bytes, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """Another list of values in which value i lies below sizes[i]; one-to-one, and never the same list.

    A key puts all lists in a circle, and each is replaced by the next one.
    """
    number, total = 0, prod(sizes)
    for value, size in zip(values, sizes, strict=True):
        number = number * size + value
    if total <= 1024:
        order, place = _circle(key, kind, total)
        number = order[(place[number] + 1) % total]
    else:
        middle = len(sizes) // 2
        spans = prod(sizes[:middle]), prod(sizes[middle:])
        number = _shuffled(key, kind, (_shuffled(key, kind, number, spans, back=False) + 1) % total, spans, back=True)
    out = []
    for size in reversed(sizes):
        number, value = divmod(number, size)
        out.append(value)
    return out[::-1]


def _has_capital(character: str) -> bool:
    return character != character.upper() and character.upper().lower() == character


@cache
def alphabet(character: str) -> str:
    """What may stand for a small letter or digit: in every script, characters of its kind near it; else nothing."""
    known = next((letters for letters in ALPHABETS if character in letters), "")
    kind = category(character)
    if known or kind[0] not in "LN":
        return known
    start = ord(character) - int(character) if kind == "Nd" else ord(character) & ~127
    near = map(chr, range(start, start + (10 if kind == "Nd" else 128)))
    listed = "".join(ALPHABETS)
    return "".join(
        c for c in near if category(c) == kind and _has_capital(c) == _has_capital(character) and c not in listed
    )


def reshaped(key: bytes, kind: str, text: str, letters: Callable[[str], str] = alphabet) -> str:
    """``text`` with its letters and digits permuted within their alphabets; case and other characters stay."""
    out = list(text)
    small = [c.lower() if len(c.lower()) == 1 and c.lower().upper() == c else c for c in text]
    places = [(i, letters(c)) for i, c in enumerate(small) if letters(c)]
    first, rest = places[:32], places[32:]
    values = permuted(key, kind, [near.index(small[i]) for i, near in first], [len(near) for _, near in first])
    if rest:  # each further character is shifted by a keyed amount that depends on the first ones
        seed = blake2b(f"{kind} {[small[i] for i, _ in first]}".encode(), key=key).digest()
        shifts = memoryview(shake_256(seed).digest(4 * len(rest))).cast("I")
        values += [
            (near.index(small[i]) + 1 + shift % max(len(near) - 1, 1)) % len(near)
            for (i, near), shift in zip(rest, shifts, strict=True)
        ]
    for (i, near), value in zip(places, values, strict=True):
        out[i] = near[value] if small[i] == text[i] else near[value].upper()
    return "".join(out)


def walked(text: str, change: Callable[[str], str], fits: Callable[[str], bool]) -> str:
    """Repeat the permutation ``change`` until the result fits, as ``text`` does; that is one-to-one and ends."""
    while not fits(text := change(text)):
        pass
    return text


def _digits(text: str, change: Callable[[str], str]) -> str:
    """Change the digits of ``text`` as one number and put them back into its format."""
    digits = iter(change(re.sub(r"\D", "", text)))
    return re.sub(r"\d", lambda _: next(digits), text)


def _check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(key: bytes, digits: str) -> str:
    if digits[-1] == _check_digit(digits[:-1]):
        body = reshaped(key, "card", digits[:-1])
        return body + _check_digit(body)
    return walked(digits, lambda old: reshaped(key, "number", old), lambda new: new[-1] != _check_digit(new[:-1]))


def _ip(key: bytes, text: str) -> str:
    octets = text.split(".")
    if not text.isascii() or max(map(int, octets)) > 255:
        return walked(
            text,
            lambda old: reshaped(key, "digits", old),
            lambda new: not new.isascii() or max(map(int, new.split("."))) > 255,
        )
    if all(octet == str(int(octet)) for octet in octets):
        return ".".join(map(str, permuted(key, "ip", [int(octet) for octet in octets], [256] * 4)))
    sizes = [min(10 ** len(octet), 256) for octet in octets]  # zeros in front: the widths stay

    def padded(old: str) -> str:
        values = permuted(key, "padded", [int(octet) for octet in old.split(".")], sizes)
        return ".".join(f"{value:0{len(octet)}d}" for value, octet in zip(values, octets, strict=True))

    return walked(text, padded, lambda new: any(octet != str(int(octet)) for octet in new.split(".")))


def _iban(key: bytes, text: str) -> str:
    plain = text.replace(" ", "")
    land = plain[:2]

    def check(body: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in body + land) + '00') % 97:02d}"

    if plain[2:4] == check(plain[4:]):
        body = reshaped(key, "iban", plain[4:])
        new = check(body) + body
    else:
        new = walked(plain[2:], lambda old: reshaped(key, "account", old), lambda new: new[:2] != check(new[2:]))
    signs = iter(land + new)
    return re.sub(r"\S", lambda _: next(signs), text)


def _is_given(word: str) -> bool:
    return word in (word.title(), word.upper()) and any(word.lower() in names for names in GIVEN_SETS)


def _name(key: bytes, word: str) -> str:
    """A given name becomes another one of its gender and script; other names are reshaped."""
    if _is_given(word):
        number = next(i for i, names in enumerate(GIVEN_SETS) if word.lower() in names)
        names = GIVEN_NAMES[number]
        name = names[permuted(key, f"given {number}", [names.index(word.lower())], [len(names)])[0]]
        return name.upper() if word.isupper() else name.title()
    if word.lower().endswith(("а", "я")):  # marks a woman's surname
        return walked(word, lambda old: reshaped(key, "name", old[:-1]) + old[-1], lambda new: not _is_given(new))
    return walked(
        word,
        lambda old: reshaped(key, "name", old),
        lambda new: not _is_given(new) and not new.lower().endswith(("а", "я")),
    )


def _is_hex(text: str) -> bool:
    """Whether a secret is hexadecimal, with letters of one case."""
    return text in (text.lower(), text.upper()) and not text.isdigit() and all(c in HEX for c in text.lower())


def _secret(key: bytes, text: str) -> str:
    if not _is_hex(text):
        return walked(text, lambda old: reshaped(key, "secret", old), lambda new: not _is_hex(new))
    new = walked(text.lower(), lambda old: reshaped(key, "hex", old, lambda c: HEX), _is_hex)
    return new.upper() if text.isupper() else new


@lru_cache(maxsize=100_000)
def surrogate(key: bytes, kind: str, text: str) -> str:
    """The replacement of one entity."""
    if kind == "email":
        account, _, host = text.rpartition("@")
        name, _, top = host.rpartition(".")
        return f"{reshaped(key, 'account', account)}@{reshaped(key, 'host', name)}.{top}"
    if kind == "ip":
        return _ip(key, text)
    if kind == "phone" and text[0] == "+":
        country = re.match(r"\+(?:1|\d{1,3}(?=\D)|\d\d)", text)[0]
        return country + _digits(text[len(country) :], lambda digits: reshaped(key, "phone", digits))
    if kind == "card":
        return _digits(text, lambda digits: _card(key, digits))
    if kind == "iban":
        return _iban(key, text)
    if kind == "secret":
        return _secret(key, text)
    return _digits(text, lambda digits: reshaped(key, kind, digits))


def replace_entities(key: bytes, text: str) -> tuple[str, list[tuple[str, str, str]]]:
    """The text with surrogates, and each entity replaced: kind, original, surrogate."""
    found: list[tuple[str, str, str]] = []

    def put(match: re.Match) -> str:
        kind = match.lastgroup
        old = match[kind]
        new = surrogate(key, kind, old)
        found.append((kind, old, new))
        return match[0][: match.start(kind) - match.start()] + new

    if SIGN.search(text):
        text = ENTITY.sub(put, text)
    people = list(PERSON.finditer(text))
    names = {word for person in people for word in LETTERS.findall(person["person"]) if word[0].isupper()}
    if names:  # once named in full, a person is also replaced where a name stands alone; initials are not
        new_names = {name: _name(key, name) for name in names}
        found += [("name", old, new) for old, new in new_names.items()]
        alone = re.compile(rf"\b(?:{'|'.join(sorted(name for name in names if len(name) > 1)) or '(?!)'})\b")
        parts, end = [], 0
        for person in people:
            parts.append(alone.sub(lambda m: new_names[m[0]], text[end : person.start("person")]))
            parts.append(LETTERS.sub(lambda m: new_names.get(m[0], m[0]), person["person"]))
            end = person.end()
        text = "".join(parts) + alone.sub(lambda m: new_names[m[0]], text[end:])
    return text, found


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with surrogates, and ``entities``: kind, surrogate and keyed digest of each one replaced.

    Emails, phone, card, social security and bank account numbers, IP addresses,
    secrets after their keyword, and persons named with a title or a common given
    name are replaced; other names are not recognised.  A NULL text stays NULL.  The digest tells originals apart without naming them.
    """

    def step(batch: pa.RecordBatch) -> dict[str, object]:
        texts, entities = [], []
        for text in batch["text"].to_pylist():
            new, found = (None, []) if text is None else replace_entities(key, text)
            texts.append(new)
            entities.append(
                [
                    {
                        "kind": kind,
                        "surrogate": after,
                        "digest": blake2b(before.encode(), key=key, digest_size=12).hexdigest(),
                    }
                    for kind, before, after in found
                ]
            )
        return {"doc_id": batch["doc_id"], "text": texts, "entities": entities}

    schema = "doc_id bigint, text string, entities array<struct<kind: string, surrogate: string, digest: string>>"
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), step, schema)


def collisions(replaced: DataFrame) -> DataFrame:
    """Surrogates that stand for more than one original: kind, surrogate, originals. Empty if all is well."""
    entities = replaced.select(F.explode("entities").alias("entity")).select("entity.*")
    return (
        entities.groupBy("kind", "surrogate", "digest")
        .count()
        .groupBy("kind", "surrogate")
        .agg(F.count("*").alias("originals"))
        .filter("originals > 1")
    )


def replace_checked(docs: DataFrame, key: bytes) -> DataFrame:
    """``replace_personal_data``, written to the shared folder and returned only if no two originals share a surrogate."""
    replaced = staged(replace_personal_data(docs, key), "surrogates")
    shared = collisions(replaced).count()
    if shared:
        raise ValueError(f"{shared} surrogates stand for more than one original; choose another key")
    return replaced
