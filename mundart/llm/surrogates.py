"""Replace personal data in texts by keyed surrogates of the same type and format.

E-mail addresses, phone numbers, IP addresses, card numbers, account numbers,
secrets and names after a form of address or with a common first name are
detected by pattern, and so is every other mention of such a name in the same text. A surrogate
is a keyed permutation of all values of the same format: digits stay digits,
vowels stay vowels and consonants stay consonants of the same script and case
(letters of other scripts stay as they are), and a listed first name becomes
another first name of the same gender. Since a permutation never maps two
values to one, distinct people stay distinct, and since it depends on nothing
but the key and the value, one person keeps one surrogate in all documents.
Every corpus is checked for this before its texts are replaced.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import secrets
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from mundart.session import ship_package

TITLES = ("Mr Mr. Mrs Mrs. Ms Ms. Miss Dr Dr. Prof Prof. Professor Herr Herrn Hr. Frau Fr. Monsieur M. MM. Madame Mme Mme. "
          "Mademoiselle Mlle Mlle. Señor Señora Señorita Sr Sr. Sra Sra. Srta Srta. Don Doña").split()
CAPITALS = "A-ZÀ-ÞΑ-ΩА-Я"
# A capitalized word, or several with hyphens, that is no title itself.
NAME = (rf"(?!(?:{'|'.join(sorted({t.rstrip('.') for t in TITLES} - {'M'}))})\b)"
        rf"(?:[OD]['’])?[{CAPITALS}][^\W\d_]+(?:-[{CAPITALS}][^\W\d_]+)*")
FIRST_NAMES = {
    "female": "Anna Maria Laura Julia Sarah Emma Sophie Claire Marie Lucia Carmen Elena Ingrid Helga Mary Susan".split(),
    "male": "Peter Thomas Michael David James John Paul Pierre Louis Carlos Miguel Juan Hans Karl Robert Daniel".split(),
}
# A first name of the lists before a further name needs no title.
FIRST_NAME = "|".join(n for names in FIRST_NAMES.values() for n in names)
# Order matters: earlier patterns win where two would match.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]*\w@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "secret": r"\b(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)[-_]?[0-9A-Za-z]{16,})\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])(?:\d[ -]?){12,18}\d(?![\d-])",
    # With a country code; with a leading 0, but no date; Spanish numbers; with an area code in brackets; in three
    # groups with hyphens or points, or with blanks after a word for telephone. Other digits with blanks are just numbers.
    "phone": r"(?<![\w+])\+\d(?:[ ./()-]{0,2}\d){7,14}(?![\w-])"
             r"|(?<![\w+.,/-])(?!\d\d[./-]\d\d[./-](?:19|20)\d\d(?!\d))\(?0[1-9](?:[ ./()-]{0,2}\d){7,10}(?![\w-])"
             r"|(?<![\w+.,/-])[6-9](?:\d[ .-]\d{3}|\d\d[ .-]\d\d)[ .-]\d\d[ .-]\d\d(?![\w-])"
             r"|(?<![\w+])(?:\(\d{2,5}\)[ .-]?\d{3,4}[ .-]|\d{2,5}[.-]\d{3,4}[.-])\d{3,4}(?![\w-])"
             r"|(?:(?<=[Tt]el\. )|(?<=[Tt]el: )|(?<=[Pp]hone )|(?<=[Pp]hone: )|(?<=[Cc]all )|(?<=[Tt]elefon ))"
             r"\d{2,5} \d{3,4} \d{3,4}(?![\w-])",
    "ipv6": r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:HEX:){7}HEX|(?:HEX:){1,7}(?::HEX){1,6}|(?:HEX:){2,7}:)(?![\w:])".replace(
        "HEX", "[0-9A-Fa-f]{1,4}"),
    "name": rf"(?=[{CAPITALS}])(?:{'|'.join(rf'(?<=\b{re.escape(t)} )' for t in TITLES)}){NAME}(?: {NAME})?"
            rf"|\b(?:{FIRST_NAME}) {NAME}",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# A text without any of these characters or words holds no entity.
HINT = re.compile(rf"[\d@]|::|\b(?:{'|'.join(map(re.escape, TITLES))}) |\b(?:{FIRST_NAME}) [{CAPITALS}]")
# The parts of a name.
PART = re.compile(r"[^\W\d_]+")
# Words that may follow a title without being a name, as in "He saw the Dr. The next day"; elsewhere they stay.
COMMON = frozenset("I He She It We You They The A An In On At And But Then This That His Her When Er Sie Es Wir Ihr Ich Der Die "
                   "Das Den Dem Ein Eine Im Am Und Aber Dann Il Elle Ils Elles Nous Vous Je Le La Les Un Une Des De Du Et Mais "
                   "En El Los Las Una Ella Ellos Yo Del Al Pero Van Von".split())
# What a national phone number begins with, which shows its format, stays.
PHONE_START = re.compile(r"\(?(?:0\d|\d)")

# Letters that may stand for one another, by script, kind and case.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "àâäáèéêëìíîïòóôöùúûü", "αεηιουω", "βγδζθκλμνξπρστφχψ",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
CLASSES = {c: group for letters in LETTERS for group in (letters, letters.upper()) for c in group}
CLASSES |= {c: "0123456789" for c in "0123456789"}
HEX_LETTERS = {c: "0123456789" for c in "0123456789"} | {c: g for g in ("abcdef", "ABCDEF") for c in g}
HEX = {case: {c: digits for c in digits} for case, digits in (("lower", "0123456789abcdef"), ("upper", "0123456789ABCDEF"))}
ROUNDS = 6


def _draw(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\0".join(map(str, parts)).encode(), hashlib.sha256), "big")


def _mixed(number: int, size: int, key: bytes, tweak: str, turns: range) -> int:
    """A Feistel network over the numbers below ``size``, repeated until the result is in range.

    With the turns in reverse order it undoes itself.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    forward = turns.step > 0
    while True:
        left, right = number >> half, number & mask
        for turn in turns:
            if forward:
                left, right = right, left ^ _draw(key, tweak, turn, right) & mask
            else:
                left, right = right ^ _draw(key, tweak, turn, left) & mask, left
        number = left << half | right
        if number < size:
            return number


def permuted(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size`` that leaves none in place if there are two or more.

    The numbers are shuffled, each goes one place on, and the shuffle is undone.
    """
    place = (_mixed(number, size, key, tweak, range(ROUNDS)) + 1) % size
    return _mixed(place, size, key, tweak, range(ROUNDS - 1, -1, -1))


def _same_format(value: str, key: bytes, kind: str, classes: dict[str, str] = CLASSES) -> str:
    """Another value with the same kind of character at every place; other characters stay."""
    wheels = [classes.get(c) for c in value]
    size, number = 1, 0
    for c, wheel in zip(value, wheels, strict=True):
        if wheel:
            number = number * len(wheel) + wheel.index(c)
            size *= len(wheel)
    # The format is part of the key, so values of different formats cannot meet.
    shape = "".join(wheel[0] if wheel else c for c, wheel in zip(value, wheels, strict=True))
    number = permuted(number, size, key, kind + shape) if size > 1 else 0
    out = []
    for c, wheel in zip(reversed(value), reversed(wheels), strict=True):
        if wheel:
            number, at = divmod(number, len(wheel))
            c = wheel[at]
        out.append(c)
    return "".join(reversed(out))


def _email(value: str, key: bytes) -> str:
    """Another mailbox and provider; the domain's last part stays."""
    name, _, domain = value.rpartition("@")
    host, _, top = domain.rpartition(".")
    local = _same_format(f"{name}@{host}", key, "email")
    return f"{local}.{top}"


def _ip(value: str, key: bytes) -> str:
    parts = [int(p) for p in value.split(".")]
    number = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def _phone(value: str, key: bytes) -> str:
    start = PHONE_START.match(value)
    at = start.end() if start else 0
    return value[:at] + _same_format(value[at:], key, "phone" + value[:at])


def _ipv6(value: str, key: bytes) -> str:
    return _same_format(value, key, "ipv6", HEX_LETTERS)


def _secret(value: str, key: bytes) -> str:
    for case, classes in HEX.items():
        if all(c in classes for c in value):
            return _same_format(value, key, "secret" + case, classes)
    return _same_format(value, key, "secret")


def _name(value: str, key: bytes) -> str:
    """A listed first name changes within its gender's list, any other name letter by letter."""
    words = value.split(" ")
    for gender, names in FIRST_NAMES.items():
        if words[0] in names:
            first = names[permuted(names.index(words[0]), len(names), key, gender)]
            return " ".join([first, *(_surname(w, key) for w in words[1:])])
    return " ".join(_surname(w, key) for w in words)


def _surname(word: str, key: bytes) -> str:
    """Another name, part by part, so that a part alone has the same surrogate."""
    return PART.sub(lambda part: _name_part(part[0], key), word)


def _name_part(word: str, key: bytes) -> str:
    """Another name with vowels where vowels were; the last letter stays, and with it a gendered ending.

    A name that would become a listed first name is permuted again, so it never meets one.
    """
    listed = {n for names in FIRST_NAMES.values() for n in names}
    other = _same_format(word[:-1], key, "name" + word[-1]) + word[-1]
    while other in listed:
        other = _same_format(other[:-1], key, "name" + word[-1]) + word[-1]
    return other


def _checks(value: str) -> bool:
    """Whether a card number's last digit fits the others."""
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return (sum(digits[::2]) + sum(d * 2 // 10 + d * 2 % 10 for d in digits[1::2])) % 10 == 0


def _card(value: str, key: bytes) -> str:
    """Another number that is valid exactly if the original is."""
    made = _same_format(value, key, "card")
    while _checks(made) != _checks(value):
        made = _same_format(made, key, "card")
    return made


SPECIAL: dict[str, Callable[[str, bytes], str]] = {"email": _email, "ip": _ip, "ipv6": _ipv6, "phone": _phone, "card": _card, "secret": _secret, "name": _name}


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The surrogate of a value; different values of one kind have different surrogates."""
    return SPECIAL[kind](value, key) if kind in SPECIAL else _same_format(value, key, kind)


def replaced(text: str, key: bytes) -> tuple[str, list[tuple[str, int, str, str]]]:
    """A text with surrogates, and its entities: kind, position in the original, original and surrogate."""
    if not HINT.search(text):
        return text, []
    found = [(m.lastgroup, m.start(), m[0], surrogate(m.lastgroup, m[0], key)) for m in ENTITY.finditer(text)]
    found = sorted([*found, *_mentions(text, found)], key=lambda entity: entity[1])
    out, end = [], 0
    for _, start, value, made in found:
        out += [text[end:start], made]
        end = start + len(value)
    return "".join([*out, text[end:]]), found


def _mentions(text: str, found: list[tuple[str, int, str, str]]) -> Iterator[tuple[str, int, str, str]]:
    """Parts of the names found that also stand elsewhere in the text, with the surrogates they have there."""
    parts: dict[str, str] = {}
    for kind, _, value, made in found:
        if kind == "name":
            for part, other in zip(PART.findall(value), PART.findall(made), strict=True):
                if len(part) > 1 and part not in COMMON:
                    parts.setdefault(part, other)
    if parts:
        ends = [0, *(start + len(value) for _, start, value, _ in found)]
        starts = [*(start for _, start, _, _ in found), len(text)]
        for a, b in zip(ends, starts, strict=True):
            for word in PART.finditer(text, a, b):
                if word[0] in parts:
                    yield "name", word.start(), word[0], parts[word[0]]


def _replaced(batches: Iterator[pa.RecordBatch], key: bytes, count: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        done = [(None, []) if t is None else replaced(t, key) for t in batch.column(at).to_pylist()]
        columns = list(batch.columns)
        columns[at] = pa.array([text for text, _ in done], pa.string())
        names = list(batch.schema.names)
        if count:
            columns.append(pa.array([len(found) for _, found in done], pa.int64()))
            names.append(count)
        yield pa.RecordBatch.from_arrays(columns, names)


def with_surrogates(docs: DataFrame, key: bytes | None = None, count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``count`` names a new column for the number of replacements.

    Who knows ``key`` can turn surrogates back, so it must be kept secret; the
    same key gives the same surrogates in every run. Without one, a key is drawn
    for this call and forgotten.

    All rows and other columns stay as they are, repeated rows too; null and
    empty texts stay so, and an empty table gives no rows. If two values of the
    corpus would share a surrogate, this fails before any text is replaced;
    another key draws all surrogates anew.
    """
    key = secrets.token_bytes(32) if key is None else key
    ship_package(docs.sparkSession)
    if shared := colliding_surrogates(docs, key).first():
        raise ValueError(f"{shared['values']} values of kind {shared['kind']} share a surrogate; use another key")
    docs = docs.withColumn("text", F.col("text").cast("string"))
    schema = StructType([*docs.schema.fields, *([StructField(count, LongType())] if count else [])])
    return docs.mapInArrow(lambda b: _replaced(b, key, count), schema)


def _listed(batches: Iterator[pa.RecordBatch], key: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(kind, value, made) for t in batch.column(0).to_pylist() if t
                 for kind, _, value, made in replaced(t, key)[1]}
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "value", "surrogate"])


def colliding_surrogates(docs: DataFrame, key: bytes) -> DataFrame:
    """Surrogates that stand for more than one value of the corpus: ``kind``, ``surrogate``, ``values``.

    An empty result shows that distinct values stayed distinct.
    """
    ship_package(docs.sparkSession)
    entities = docs.select(F.col("text").cast("string")).mapInArrow(
        lambda b: _listed(b, key), "kind string, value string, surrogate string").distinct()
    return entities.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("values")).where("values > 1")
