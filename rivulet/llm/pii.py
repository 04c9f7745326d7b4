"""Personal data: every detected entity is replaced by a surrogate of the same kind and look.

A surrogate is a keyed permutation of its original within everything that
looks alike: digits become digits, letters letters of the same script and case,
listed first names others of the same gender, and punctuation stays.  A
permutation never gives two originals one surrogate, so without any table of
entities, different people stay different and a person mentioned twice, in one
document or in two, stays the same person.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# First names by gender; a listed name is replaced by another of its list.
FEMALE = "anna barbara carla carmen charlotte clara diana elena elizabeth emily emma eva hannah helen isabel jane julia karen laura linda lucia maria marie martha mary monica nina olivia paula rosa ruth sandra sarah sofia susan teresa".split()
MALE = "adam alexander andrew antonio arthur carlos charles daniel david edward eric felix frank george henry hugo james john jose joseph juan karl louis lucas manuel martin michael paul pedro peter pierre richard robert thomas victor william".split()
TITLES = "|".join("Mrs Ms Miss Madam Madame Mme Mlle Frau Señora Señorita Sra Srta Doña Mr Mister Monsieur Herr Señor Sr Don Dr Prof".split())

# Written with or without accents, or all in capitals.
ACCENTS = str.maketrans({"a": "[aáàâä]", "e": "[eéèêë]", "i": "[iíîï]", "o": "[oóôö]", "u": "[uúûü]"})
FIRST_NAMES = "|".join(sorted((form for n in FEMALE + MALE for form in (n[0].upper() + n[1:].translate(ACCENTS), n.upper())), key=len, reverse=True))
# Capitalised words that often follow a first name but aren't surnames.
NOT_SURNAMES = "|".join(
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April June July August September October November December "
    "Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonnabend Sonntag Januar Februar März Mai Juni Juli Oktober Dezember".split()
)
# Words that no person's name holds: what follows a title or a first name is then a job.
NOT_PEOPLE = "|".join(
    "The This That He She It We They You Le La Les Der Die Das El Los Las Un Une Una Ein Eine And Or "
    "Software Data Sales Product Project Engineer Engineering Developer Manager Director Designer Analyst Architect Consultant Scientist Officer Lead Team".split()
)
# Words of places and institutions named after people; alone after a title, some are surnames.
PLACES = "|".join(
    "Bridge Street Road Avenue Boulevard Square Park Airport Station Hospital School College University Institute Museum Library Church Prize Award Foundation "
    "North South East West Carolina County City River Lake Island Bay Hotel Stadium Company Inc Ltd GmbH Platz Allee Schule Kirche Universidad Calle Plaza Rue Pont".split()
)
# What stands before or after a person's full name, whatever the name.
BEFORE_PERSON = (
    "Dear|Hi|Hello|Hola|Hallo|Bonjour|Liebe|Lieber|Querido|Querida|Cher|Chère|[Mm]y name is|[Nn]ame:|[Cc]ontact:|[Aa]uthor:|[Ss]igned,?|[Rr]egards,|[Ss]incerely,"
    "|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]on nom est|[Mm]e llamo|[Mm]i nombre es|Atentamente,|Cordialement,|Grüßen,?"
)
AFTER_PERSON = "said|says|wrote|writes|told|asked|replied|explained|added|lives|was born|sagte|sagt|schrieb|erklärte|wohnt|a dit|a déclaré|habite|dijo|dice|escribió|explicó|vive"
PARTICLES = "(?:(?:de|del|da|di|du|van|von)(?: (?:la|las|los|der|den|dem))? |d['’])?"

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
# Numbers, the longest form first: card and account numbers, IP addresses, phone and social security numbers.
NUMBER = re.compile(
    r"(?<![\dA-Z])(?<!\d\.)(?:(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b"
    # French numbers in pairs, whose dots could be those of an IP address.
    r"|(?P<french_phone>(?:(?:\+|00)33[ .-]?(?:\(0\)[ .-]?)?|0)[1-9](?P<pair>[ .-])\d\d(?:(?P=pair)\d\d){3})(?!\d)"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\d])"
    r"|(?P<card>(?!00(?:33|34|49)\d{8,11}(?!\d))\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})(?!\d)"
    # German area codes with a number of any grouping, and Spanish numbers of nine digits.
    r"|(?P<german_phone>(?:(?:\+|00)49[ .-]?(?:\(0\)[ .-]?)?\(?|\(0|0)[1-9]\d{1,4}(?:\) ?[/-]? ?| ?[/-] ?| )(?:\d{2}(?: \d{2}){2,3}|\d{3,4} \d{2} \d{2,3}|\d{3,4}[ -]\d{3,5}|\d{4,9}(?:-\d{1,4})?))(?!\d)"
    r"|(?P<spanish_phone>(?:(?:\+|00)34[ .-]?)?(?:[6-9]\d\d(?P<two>[ .-])\d\d(?P=two)\d\d(?P=two)\d\d|[89]\d(?P<three>[ .-])\d{3}(?P=three)\d\d(?P=three)\d\d)|(?:\+|00)34[ .-]?[6-9]\d{8})(?!\d)"
    r"|(?P<national_phone>(?<![\w$€£#])(?:00(?:33|34|49)\d{8,11}|0[1-9]\d{8,10}|[2-9]\d{9}|[6-9]\d{8}))(?![\w%€$£]|[.,]\d)"
    r"|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4})(?!\d)"
    r"|(?P<plain_phone>\+(?:\d{9,15}|\d{1,3}[ .-]\d{8,12}))(?!\d))|(?P<open_phone>\+\d{1,3} ?\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4})"
)
# What every number above has: most texts lack it and need no closer look.
DIGITS = re.compile(r"\d[\d .()-]{5}")
NAME = re.compile(rf"\b(?:{TITLES})\.? ((?:[^\W\d_a-zß-öø-ÿ][^\W\d_]+)(?:[ -][^\W\d_a-zß-öø-ÿ][^\W\d_]+){{0,2}})")
SURNAME = r"[^\W\d_a-zß-öø-ÿ](?:['’][^\W\d_])?[^\W\d_]+"
# Places named after saints aren't people.
PERSON = re.compile(
    rf"\b(?=[A-Z])(?<!San )(?<!Santa )(?<!St )(?<!St\. )(?<!Saint )(?<!Saint-)(?<!Sankt )"
    rf"(?:{FIRST_NAMES})(?: [A-Z]\.)*(?:[ -]{PARTICLES}(?!(?:{NOT_SURNAMES})\b){SURNAME}){{1,3}}"
)
FULL_NAME = rf"(?!(?:{NOT_SURNAMES})\b){SURNAME}(?:[ -]{PARTICLES}(?!(?:{NOT_SURNAMES})\b){SURNAME}){{1,2}}"
NAMED = re.compile(rf"\b(?:{BEFORE_PERSON})\s+({FULL_NAME})")
SPEAKING = re.compile(rf"\b({FULL_NAME}) (?={AFTER_PERSON})\b")
SPEAKS = re.compile(rf" (?:{AFTER_PERSON})\b")
INTRODUCES = re.compile(rf"\b(?:{BEFORE_PERSON})\s")
NO_PERSON = re.compile(rf"\b(?:{NOT_PEOPLE})\b")
PLACE = re.compile(rf"[^ ] (?:{PLACES})\b|\b(?:{PLACES}) [^\W\d_a-zß-öø-ÿ]")
NEXT_WORD = re.compile(r"(?: [^\W\d_]+)?")
CAPITALISED = re.compile(rf"\b{SURNAME}")
TITLE = re.compile(rf"\b(?:{TITLES})\b")
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"


class Surrogates:
    """Keyed surrogates; one key always gives the same ones."""

    def __init__(self, key: bytes):
        self.key = key

    def _offset(self, label: str, turn: int, values: list[int], size: int) -> int:
        message = f"{label}:{turn}:{','.join(map(str, values))}".encode()
        return int.from_bytes(hashlib.blake2b(message, key=self.key[:64], digest_size=16).digest(), "big") % size

    def permute(self, label: str, values: list[int], sizes: list[int]) -> list[int]:
        """A permutation of all lists whose n-th value is below ``sizes[n]``, which leaves none as it is.

        The key puts all lists into one ring, where each is replaced by the next.
        """
        label = f"{label}{sizes}"
        if len(values) == 1:
            ring = sorted(range(sizes[0]), key=lambda n: (self._offset(label, 0, [n], 1 << 128), n))
            return [ring[(ring.index(values[0]) + 1) % len(ring)]]
        place = self._shifted(self._mixed(label, values, sizes, 1), sizes, 0, len(values), 1)
        return self._mixed(label, place, sizes, -1)

    def _mixed(self, label: str, values: list[int], sizes: list[int], direction: int) -> list[int]:
        """The place of a list in the ring, or with direction -1 the list at a place.

        The two halves take turns: each is shifted by an amount that the key
        and the other half give, which can be undone step by step.
        """
        middle = len(values) // 2
        halves = [(0, middle), (middle, len(values))]
        for turn in range(ROUNDS)[::direction]:
            (a, b), (c, d) = halves if turn % 2 else halves[::-1]
            whole = math.prod(sizes[a:b])
            values = self._shifted(values, sizes, a, b, direction * self._offset(label, turn, values[c:d], whole) % whole)
        return values

    @staticmethod
    def _shifted(values: list[int], sizes: list[int], first: int, end: int, shift: int) -> list[int]:
        """``values`` with ``shift`` added to the number that those from ``first`` to ``end`` spell."""
        values, carry = list(values), 0
        for n in range(end - 1, first - 1, -1):
            shift, digit = divmod(shift, sizes[n])
            carry, values[n] = divmod(values[n] + digit + carry, sizes[n])
        return values

    def digits(self, kind: str, text: str, keep: int = 0) -> str:
        """``text`` with all digits but the first ``keep`` replaced."""
        own = [int(c) for c in text if c.isdecimal()]
        new = iter(own[:keep] + self.permute(f"{kind}{own[:keep]}", own[keep:], [10] * (len(own) - keep)))
        return "".join(str(next(new)) if c.isdecimal() else c for c in text)

    def letters(self, kind: str, text: str, classes: tuple[str, ...] = (VOWELS + CONSONANTS,)) -> str:
        """``text`` with digits and letters replaced, each letter by one of its class or else of its script."""
        own = [self._alphabet(c, classes) for c in text]
        places = [n for n, alphabet in enumerate(own) if alphabet]
        new = self.permute(kind, [own[n].index(text[n].lower()) for n in places], [len(own[n]) for n in places])
        out = list(text)
        for n, value in zip(places, new, strict=True):
            out[n] = own[n][value].upper() if text[n].isupper() else own[n][value]
        return "".join(out)

    @staticmethod
    def _alphabet(c: str, classes: tuple[str, ...]) -> str:
        low = c.lower()
        if low.isdecimal() and low.isascii():
            return "0123456789"
        for letters in classes:
            if low in letters:
                return letters
        if not c.isalpha() or len(low) != 1:
            return ""
        # Letters of other scripts and with accents: the block of 16 code points around them, as far as it fits.
        start = ord(low) & ~15
        script = unicodedata.name(low, "?").split()[0]
        fits = [chr(n) for n in range(start, start + 16) if chr(n).isalpha() and chr(n).lower() == chr(n) and len(chr(n).upper()) == 1 and chr(n).upper().lower() == chr(n)]
        alike = "".join(x for x in fits if unicodedata.name(x, "").startswith(script))
        return alike if low in alike else ""

    def email(self, text: str) -> str:
        """The top-level domain stays."""
        name, dot, top = text.rpartition(".")
        return self._changed(lambda t: self.letters("email", t), name) + dot + top

    def ip(self, text: str) -> str:
        parts = [int(p) for p in text.split(".")]
        return ".".join(map(str, self.permute("ip", parts, [256] * 4))) if max(parts) < 256 else self.digits("ip", text)

    def iban(self, text: str) -> str:
        """Keeps the country."""
        return text[:2] + self.letters("iban", text[2:])

    def card(self, text: str) -> str:
        """Keeps the first digit, which tells the kind of card, and whether the check digit is right."""
        valid = luhn(text)
        return self._changed(lambda t: self.digits("card", t, 1), text, lambda t: luhn(t) == valid)

    def name(self, word: str) -> str:
        """Another first name of the same gender, or an invented name with the same ending."""
        low = word.lower()
        for names in (FEMALE, MALE):
            if low in names:
                new = names[self.permute("name" + names[0], [names.index(low)], [len(names)])[0]]
                return new.upper() if word.isupper() else new.capitalize()
        return self._changed(
            lambda t: self.letters("name", t[:-1], (VOWELS, CONSONANTS)) + t[-1], word, lambda t: t.lower() not in FEMALE and t.lower() not in MALE
        )

    @staticmethod
    def _changed(permute, text: str, fits=lambda t: True) -> str:
        """Permute until the result fits; as ``text`` itself fits, this too is a permutation, and it ends there only if nothing else fits."""
        new = permute(text)
        while not fits(new):
            new = permute(new)
        return new


def luhn(text: str) -> bool:
    """Whether the last digit is the right check digit."""
    digits = [int(c) for c in text if c.isdecimal()][::-1]
    return sum(d if n % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for n, d in enumerate(digits)) % 10 == 0


def people(text: str) -> set[str]:
    """The words of all names of people in ``text``, as they are written there.

    A name follows a title, begins with a listed first name, or stands where
    only people do, such as after a greeting or before "said".
    """
    found = list(PERSON.finditer(text))
    if TITLE.search(text):
        found += NAME.finditer(text)
    if INTRODUCES.search(text):
        found += NAMED.finditer(text)
    if SPEAKS.search(text):
        found += SPEAKING.finditer(text)
    words = set()
    for m in found:
        name = m[m.lastindex or 0]
        if not NO_PERSON.search(name) and not PLACE.search(name + NEXT_WORD.match(text, m.end())[0]):
            words.update(CAPITALISED.findall(name))
    return words


def replace_entities(text: str, surrogates: Surrogates) -> tuple[str, list[tuple[str, str, str]]]:
    """``text`` with surrogates, and ``(kind, original, surrogate)`` of every replacement."""
    found: list[tuple[str, str, str]] = []

    def put(kind: str, original: str, new: str) -> str:
        found.append((kind, original, new))
        return new

    def number(m: re.Match) -> str:
        kind = m.lastgroup
        if kind in ("ip", "card", "iban"):
            return put(kind, m[0], getattr(surrogates, kind)(m[0]))
        kind = "ssn" if kind == "ssn" else "phone"
        return put(kind, m[0], surrogates.digits(kind, m[0]))

    if words := people(text):
        # Later mentions come without the title or the first name.
        mention = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})\b")
        text = mention.sub(lambda m: put("name", m[0], surrogates.name(m[0])), text)
    if "@" in text:
        text = EMAIL.sub(lambda m: put("email", m[0], surrogates.email(m[0])), text)
    return NUMBER.sub(number, text) if DIGITS.search(text) else text, found


def replace_pii(text: Column, key: bytes) -> Column:
    """Struct of ``text`` with all personal data replaced, and ``entities``, the replacements made.

    Detects e-mail and IP addresses, card, account, phone and social security
    numbers, and names that follow a title, begin with a listed first name or
    stand where only people do, with their later mentions.  Jobs, places and
    institutions that look like such names stay.  Phone numbers are found in the groupings usual in
    English, French, German and Spanish texts, and without any.
    ``entities`` lists kind, ``digest`` (a keyed hash of the original, equal for
    equal originals) and ``surrogate``.  Null stays null; a text without
    personal data stays as it is.
    """

    @F.arrow_udf("text string, entities array<struct<kind: string, digest: string, surrogate: string>>")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surrogates = Surrogates(key)
        entity = pa.list_(pa.struct([("kind", pa.string()), ("digest", pa.string()), ("surrogate", pa.string())]))
        for texts in batches:
            rows = [(None, []) if t is None else replace_entities(t, surrogates) for t in texts.to_pylist()]
            named = [[{"kind": k, "digest": hashlib.blake2b(o.encode(), key=key[:64], digest_size=12).hexdigest(), "surrogate": s} for k, o, s in e] for _, e in rows]
            yield pa.StructArray.from_arrays([pa.array([t for t, _ in rows], pa.string()), pa.array(named, entity)], ["text", "entities"])

    return replace(text)
