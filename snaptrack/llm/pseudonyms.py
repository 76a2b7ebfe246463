"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Every value is checked first: card numbers and IBANs by their check digits, dates by the
calendar, network addresses and social security numbers by their ranges, e-mail addresses by
their length. Numbers that fail stay as they are. A card number or IBAN is also found among other
groups of characters, such as an expiry date, a security code or a currency. A valid value is
numbered within its format and moved by a keyed Feistel permutation of all values of that format,
so the result is valid again, equal values stay equal across documents however they are spaced,
and the key's owner can reverse it. Punctuation stays.

A null text stays null. Time grows in proportion to a text's length, also without blanks in it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = datetime.date(1900, 1, 1).toordinal(), 73049  # up to 2099-12-31

VALUES = re.compile(r"""
    (?P<email>(?<![\w.%+-])[\w.%+-]{1,64}+(?=@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}))
  | (?P<secret>(?<=["'])[0-9a-fA-F]{32,}(?=["']))
  | (?<![\w.+-])(?:
        (?P<iban>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)
      | (?P<date>[0-9]{4}([-/.])[0-9]{1,2}\5[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\6[0-9]{4})
      | (?P<address>(?:[0-9]{1,3}\.){3}[0-9]{1,3})
      | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
      | (?P<card>(?:[0-9][ -]?){12,18}[0-9])
      | (?P<phone>(?:\+?[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}
          | \+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4})
    )(?![\w]|[.-][0-9])""", re.X)
NOT_DIGIT = re.compile("[^0-9]")
# A phone number in front of other numbers.
PHONE = re.compile(r"(?:[0-9]{1,3}[ .-]?)?(?:[0-9]{3}[ .-]){2}[0-9]{4}(?![\w]|[.-][0-9])")
# How a card number starts that is part of a longer row of numbers: with an issuer's digits, and
# in a group of four or more. Tables of small numbers don't look like this.
CARD_START = re.compile("(?:2[2-7]|[3-6][0-9])[0-9]{2}")
# Usual lengths by the first two characters; other cards have 16 digits.
LENGTHS = {own[:2]: int(own[2:]) for own in """
    3014 3614 3814 3415 3715
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18
    DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23
    IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27
    MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19
    SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30""".split()}


class Pseudonyms:
    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def moved(self, value: int, size: int, kind: str) -> int:
        """The image of ``value`` under a permutation of 0 to ``size`` - 1."""
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        mask, width = (1 << half) - 1, half // 8 + 1
        while True:
            left, right = value >> half, value & mask
            for step in range(ROUNDS):
                mixed = self._mixed(right.to_bytes(width, "little"), f"{kind}{step}".encode()[:16])
                left, right = right, left ^ int.from_bytes(mixed, "little") & mask
            value = left << half | right
            if value < size:  # else walk on along the cycle, which leads back inside
                return value

    def _mixed(self, half: bytes, use: bytes) -> bytes:
        """Keyed random bytes, more than ``half`` has."""
        size = len(half) + 8
        if size > 64:  # long secrets
            return hashlib.shake_256(self.key + use.ljust(16, b"\0") + half).digest(size)
        return hashlib.blake2b(half, key=self.key, person=use, digest_size=size).digest()

    def characters(self, text: str, kind: str) -> str:
        """Move letters among letters and digits among digits; other characters stay."""
        value, size, kinds = 0, 1, []
        for c in text:
            first, count = (("0", 10) if "0" <= c <= "9" else ("a", 26) if "a" <= c <= "z"
                            else ("A", 26) if "A" <= c <= "Z" else (c, 1))
            value, size = value * count + ord(c) - ord(first), size * count
            kinds.append((first, count))
        value, out = self.moved(value, size, f"{kind}{len(text)}-"), []
        for first, count in reversed(kinds):
            value, digit = divmod(value, count)
            out.append(chr(ord(first) + digit))
        return "".join(reversed(out))

    def email(self, text: str) -> str:
        return self.characters(text, "email")

    def secret(self, text: str) -> str:
        return self._hex(text).upper() if text.isupper() else self._hex(text)

    def _hex(self, text: str) -> str:
        return f"{self.moved(int(text, 16), 16 ** len(text), 'secret'):0{len(text)}x}"

    def phone(self, text: str) -> str:
        """The last ten digits at most; a country code in front of them stays."""
        digits = NOT_DIGIT.sub("", text)
        own = digits[-10:]
        return _refilled(text, digits[:-10] + self.characters(own, "phone"))

    def card(self, text: str) -> str | None:
        digits = NOT_DIGIT.sub("", text)
        if len(digits) < 13 or _luhn(digits) or not digits.strip("0"):
            return None
        own = self.characters(digits[:-1], "card") + "0"
        return _refilled(text, own[:-1] + str(-_luhn(own) % 10))

    def ssn(self, text: str) -> str | None:
        digits = text.replace("-", "")
        if not _is_ssn(digits):
            return None
        while not _is_ssn(digits := self.characters(digits, "ssn")):
            pass
        return _refilled(text, digits)

    def address(self, text: str) -> str | None:
        parts = [int(part) for part in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, self.moved(int.from_bytes(parts), 1 << 32, "ip").to_bytes(4)))

    def date(self, text: str) -> str | None:
        """Year first, or year last with the day before the month unless only the other fits."""
        sign = next(c for c in text if c in "-/.")
        parts = text.split(sign)
        numbers = [int(part) for part in parts]
        for order in ((0, 1, 2),) if len(parts[0]) == 4 else ((2, 1, 0), (2, 0, 1)):
            try:
                day = datetime.date(*(numbers[i] for i in order)).toordinal() - FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < DAYS:
                return None
            new = datetime.date.fromordinal(FIRST_DAY + self.moved(day, DAYS, "date"))
            out = dict(zip(order, (new.year, new.month, new.day)))
            wide = all(len(part) > 1 for part in parts)
            return sign.join(f"{out[i]:0{2 if wide else 1}d}" for i in range(3))
        return None

    def iban(self, text: str) -> str | None:
        plain = text.replace(" ", "")
        if not 15 <= len(plain) <= 34 or _mod97(plain[4:] + plain[:4]) != 1:
            return None
        own = self.characters(plain[4:], "iban" + plain[:2])
        new = f"{plain[:2]}{98 - _mod97(own + plain[:2] + '00'):02d}{own}"
        signs = iter(new)
        return "".join(c if c == " " else next(signs) for c in text)

    def groups(self, text: str, kind: str, in_row: bool) -> tuple[str | None, int]:
        """The new form of the card number or IBAN that ``text`` starts with, and where it ends.

        It ends with one of the groups of ``text``: the usual length is tried first, then the
        longest. ``in_row``: ``text`` follows other groups.
        """
        if kind == "card" and in_row and not CARD_START.match(text):
            return None, 0
        ends = [i for i, c in enumerate(text) if c in " -"] + [len(text)]
        usual = LENGTHS.get(text[:2], 16)
        for end in sorted(ends, key=lambda end: (
                sum(c not in " -" for c in text[:end]) != usual, -end)):
            whole = end == len(text) and not in_row
            if kind == "iban" or whole or CARD_START.match(text):
                value = getattr(self, kind)(text[:end])
                if value is not None:
                    return value, end
        return None, 0

    def replace(self, text: str) -> str:
        parts, done, at, row_end = [], 0, 0, 0
        while found := VALUES.search(text, at):
            kind = next(k for k, v in found.groupdict().items() if v is not None)
            start, end = found.span()
            if kind in ("card", "iban"):
                value, size = self.groups(found[0], kind, start < row_end)
                if value is None and kind == "card" and (phone := PHONE.match(text, start)):
                    value, size = self.phone(phone[0]), len(phone[0])
            else:
                change: Callable[[str], str | None] = getattr(self, kind)
                value, size = change(found[0]), end - start
            if value is None:  # a later group can start a value
                row_end = max(row_end, end)
                at = text.find(" ", start, end) + 1 or end
            else:
                parts += text[done:start], value
                done = at = start + size
        return "".join([*parts, text[done:]])


def _refilled(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if "0" <= c <= "9" else c for c in text)


def _luhn(digits: str) -> int:
    """The check sum of a card number; 0 if it is valid."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _is_ssn(digits: str) -> bool:
    return (digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00"
            and digits[5:] != "0000")


def pseudonymise(text: Column, key: bytes) -> Column:
    """A text column with every valid personal value replaced.

    Who knows ``key`` can reverse the pseudonyms, so it must be a secret and can't be empty.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        pseudonyms = Pseudonyms(key)
        return pa.array([None if (t := text.as_py()) is None else pseudonyms.replace(t)
                         for text in texts], pa.string())

    return replaced(text)
