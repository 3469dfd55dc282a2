"""Format-preserving pseudonyms of personal data in text.

Numbers, dates and addresses are found by pattern and validated. Each is then replaced
by another valid value of the same format, by a keyed permutation (a Feistel network)
of all values of that format. Equal values get equal pseudonyms in every document, and
whoever has the key can compute the originals. Numbers that fail their check stay.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
import string
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting that holds the secret key.
KEY_SETTING = "ledgerline.pseudonym.key"
#: Longer texts are permuted in pieces of this many characters.
PIECE_CHARS = 32
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """Another number below size, by a permutation that depends on the key.

    The number is split into two halves that are changed in turn. Results of size or
    more are permuted again until one fits. With back, undo it.
    """
    right_size = math.isqrt(size - 1) + 1
    left_size = -(-size // right_size)

    def round_of(i: int, half: int) -> int:
        digest = hashlib.blake2b(b"%d %d %d" % (i, half, size), key=key, digest_size=32).digest()
        return int.from_bytes(digest, "big")

    while True:
        left, right = divmod(value, right_size)
        for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
            sign = -1 if back else 1
            if i % 2:
                right = (right + sign * round_of(i, left)) % right_size
            else:
                left = (left + sign * round_of(i, right)) % left_size
        value = left * right_size + right
        if value < size:
            return value


def respelt(text: str, key: bytes, back: bool = False) -> str:
    """Permute the letters and digits of a text among all texts with the same kinds of characters.

    Each piece of a long text has a key made of all text before it.
    """
    out = []
    for start in range(0, len(text), PIECE_CHARS):
        piece = text[start : start + PIECE_CHARS]
        out.append(_respelt_piece(piece, key, back))
        key = hashlib.blake2b((out[-1] if back else piece).encode(), key=key, digest_size=32).digest()
    return "".join(out)


def _respelt_piece(text: str, key: bytes, back: bool) -> str:
    kinds = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    alphabets = [next((kind for kind in kinds if c in kind), c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, alphabets, strict=True):
        value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    if size == 1:
        return text
    value, out = permuted(value, size, key, back), []
    for alphabet in reversed(alphabets):
        value, i = divmod(value, len(alphabet))
        out.append(alphabet[i])
    return "".join(reversed(out))


def _digits(text: str, new: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(new)
    return "".join(next(left) if c.isdigit() else c for c in text)


def luhn(digits: str) -> int:
    """The check digit that follows these digits."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(sum(divmod(d, 10)) for d in doubled) % 10


def _card_end(text: str) -> int | None:
    """Where the first groups of digits that make a valid card number end."""
    for gap in re.finditer(r"[ -]|$", text):
        digits = "".join(filter(str.isdigit, text[: gap.start()]))
        if 13 <= len(digits) <= 19 and luhn(digits[:-1]) == int(digits[-1]):
            return gap.start()
    return None


def card(text: str, key: bytes, back: bool = False) -> str | None:
    """Digits behind a valid number stay."""
    end = _card_end(text)
    if end is None:
        return None
    digits = "".join(filter(str.isdigit, text[:end]))
    while True:
        body = respelt(digits[:-1], key, back)
        digits = body + str(luhn(body))
        new = _digits(text[:end], digits) + text[end:]
        if _card_end(new) == end:
            return new


def iban(text: str, key: bytes, back: bool = False) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if not 2 <= int(plain[2:4]) <= 98 or number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = respelt(plain[4:], key, back)
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def phone(text: str, key: bytes, back: bool = False) -> str | None:
    digits = "".join(filter(str.isdigit, text))
    return _digits(text, respelt(digits, key, back)) if 7 <= len(digits) <= 15 else None


def social(text: str, key: bytes, back: bool = False) -> str:
    """The new number is one that can be issued, as the old one is."""
    text = respelt(text, key, back)
    while not re.fullmatch(SOCIAL, text):
        text = respelt(text, key, back)
    return text


def address(text: str, key: bytes, back: bool = False) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255 or ".".join(map(str, parts)) != text:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key, back).to_bytes(4, "big")))


def mail(text: str, key: bytes, back: bool = False) -> str:
    """The name and the domain change; the last label of the domain stays."""
    rest, dot, last = text.rpartition(".")
    return respelt(rest, key, back) + dot + last


def day(order: str) -> Callable[..., str | None]:
    """Dates whose parts stand in this order, such as ymd."""

    def change(text: str, key: bytes, back: bool = False) -> str | None:
        parts = re.findall(r"\d+", text)
        try:
            at = date(*(int(parts[order.index(part)]) for part in "ymd")).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= at <= LAST_DAY:
            return None
        new = date.fromordinal(FIRST_DAY + permuted(at - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, back))
        spelt = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        return _digits(text, "".join(spelt[part] for part in order))

    return change


SOCIAL = r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}"
#: Kinds of personal data with their patterns, in the order in which they are tried.
KINDS: dict[str, tuple[str, Callable[..., str | None]]] = {
    "mail": (r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", mail),
    "secret": (r"(?<=[\"'])[0-9A-Za-z_/+-]{32,}+(?=[\"'])", respelt),
    "iban": (r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", iban),
    "address": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", address),
    "date_ymd": (r"(?<![\d-])\d{4}([-/.])\d{2}\1\d{2}(?![\d-])", day("ymd")),
    "date_dmy": (r"(?<![\d.])\d{2}\.\d{2}\.\d{4}(?![\d])", day("dmy")),
    "date_mdy": (r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])", day("mdy")),
    "card": (r"(?<![\w+-])\d(?:[ -]?\d){12,18}(?![\w-])", card),
    "social": (rf"(?<![\w+-]){SOCIAL}(?![\w-])", social),
    "phone": (r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|(?<![\w.-])\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d(?:[ .-]?\d){7,13}(?!\w)", phone),
}


def _spans(kind: str, text: str) -> Iterator[tuple[int, int]]:
    """Where the pattern of this kind is found. Of mail addresses it gives the part from the at sign on."""
    last = 0
    for match in _COMPILED[kind][0].finditer(text):
        start, end = match.span()
        if kind == "mail":
            while start > last and (text[start - 1].isalnum() or text[start - 1] in "_.%+-"):
                start -= 1
            if start == match.start():
                continue
        yield start, end
        last = end


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, dict[str, int]]:
    """The text with all values replaced, and how many there were of each kind."""
    found: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))
    for kind, (_, change) in _COMPILED.items():
        for start, end in _spans(kind, text):
            if any(taken[start:end]) or (new := change(text[start:end], key, back)) is None:
                continue
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end, new, kind))
    out, at, counts = [], 0, {}
    for start, end, new, kind in sorted(found):
        out += [text[at:start], new]
        at = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*out, text[at:]]), counts


_COMPILED = {kind: (re.compile(pattern, re.ASCII), change) for kind, (pattern, change) in KINDS.items()}


def with_pseudonyms(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """All rows and columns, with personal data in the text replaced, and `doc` and `found` beside.

    Returns doc (a struct of the input columns, in which text is changed) and found (a map
    of kinds to numbers of values). A null text stays null. Texts without a digit, an
    at sign or a long token never reach Python's patterns.
    """
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch["doc"]
            names = [doc.type.field(i).name for i in range(doc.type.num_fields)]
            fields, at = doc.flatten(), names.index(text)
            results = [
                (old, {}) if old is None or not _LIKELY.search(old) else pseudonymised(old, secret)
                for old in fields[at].to_pylist()
            ]
            fields[at] = pa.array([new for new, _ in results], doc.type.field(at).type)
            found = pa.array([list(counts.items()) for _, counts in results], pa.map_(pa.string(), pa.int32()))
            new = pa.StructArray.from_arrays(fields, fields=[doc.type.field(i) for i in range(len(names))])
            yield pa.RecordBatch.from_arrays([new, found], ["doc", "found"])

    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    kind = packed.schema["doc"].dataType.simpleString()
    return packed.mapInArrow(change, f"doc {kind}, found map<string,int>")


_LIKELY = re.compile(r"[0-9]|@|[A-Za-z_/+-]{32}")


def session_key(spark: SparkSession) -> str:
    """The session's secret key. Where none is set, one is drawn and set for the rest of the session."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data replaced, and the number of replaced values."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    changed = with_pseudonyms(docs, session_key(spark))
    total = F.aggregate(F.map_values("found"), F.lit(0), lambda a, b: a + b)
    return changed.select("doc.doc_id", "doc.text", total.alias("n_replaced"), "found")
