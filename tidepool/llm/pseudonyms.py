"""Personal data replaced by pseudonyms of the same format.

Card numbers and IBANs (with valid check digits), phone numbers, social security numbers,
IPv4 addresses and calendar dates are permuted within their format by a keyed Feistel network: a value always gets the same pseudonym, no two values get the same, and
whoever holds the key can undo it.  Linked documents therefore stay linked.  E-mail
addresses and long hexadecimal secrets have no finite format to permute, so they get keyed
digests in their shape.

Phone numbers are those of North America and, with a plus, of any country, whose code stays.
Dates are written year first or day first.

Everything is column expressions; nothing is shuffled.  The key comes from a table of one row,
so query plans and event logs do not show it.  Numbers that only look like the
above (a wrong check digit, month 13, octet 300) are left alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
#: One expression per kind.  Possessive quantifiers keep the search linear in the text.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}+",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9a-fA-F]{0,39}[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![A-Za-z0-9])",
    "phone": r"(?<![\w.+-])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    "world_phone": r"(?<![\w.+-])\+[1-9](?:[ .-]?\(?[0-9]\)?){7,14}+(?![\w-])",
    "iban": r"(?<![\w.-])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: [0-9]{4}){1,6}(?: [0-9]{1,3})?)(?![\w-])",
    "ssn": r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "date": r"(?<![\w.-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![\w-])",
    "day_first": r"(?<![\w./-])(?:[0-9]{2}\.[0-9]{2}\.|[0-9]{2}/[0-9]{2}/)(?:19|20)[0-9]{2}(?![\w/-])",
    "ip": r"(?<![\w.-])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w-]|\.[0-9])",
    # digits in one piece or in the groups printed on cards, so that a number behind a card is not taken for a part of it
    "card": r"(?<![\w.-])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![\w-])",
}
ANY = "|".join(PATTERNS.values())
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Days from 1900-01-01 to 2099-12-31, as the product of the two halves of the date network.
DATE_HALVES = (17, 4297)
FIRST_DAY = -25567


def _prf(key: Column, kind: str, step: Column, value: Column) -> Column:
    """A keyed pseudo-random number below 2^52."""
    text = F.concat_ws("|", key, F.lit(kind), step.cast("string"), value.cast("string"), key)
    return F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: Column, kind: str, undo: bool = False) -> Column:
    """Permute pairs of ``left`` below ``sizes[0]`` and ``right`` below ``sizes[1]``; a struct (l, r)."""
    a, b = sizes

    def step(pair: Column, i: Column) -> Column:
        if undo:
            r = F.pmod(pair["r"] - F.pmod(_prf(key, kind + "r", i, pair["l"]), b), b)
            return F.struct(F.pmod(pair["l"] - F.pmod(_prf(key, kind + "l", i, r), a), a).alias("l"), r.alias("r"))
        lft = F.pmod(pair["l"] + _prf(key, kind + "l", i, pair["r"]), a)
        return F.struct(lft.alias("l"), F.pmod(pair["r"] + _prf(key, kind + "r", i, lft), b).alias("r"))

    order = F.array(*[F.lit(i) for i in (reversed(range(ROUNDS)) if undo else range(ROUNDS))])
    return F.aggregate(order, F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r")), step)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute_digits(digits: Column, key: Column, kind: str, undo: bool = False) -> Column:
    """A string of 2 to 30 digits for another of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.rpad(F.lit("1"), (n + 1), F.lit("0")).cast("bigint")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest),
                   (size(half), size(rest)), key, kind, undo)
    return _once(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, F.lit("0")),
                                          F.lpad(p["r"].cast("string"), rest, F.lit("0"))))


def check_digit(payload: Column) -> Column:
    """The Luhn check digit that belongs behind ``payload``."""
    digits = F.transform(F.filter(F.split(F.reverse(payload), ""), lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 0, (2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10)).otherwise(d.cast("int")))
    total = F.aggregate(digits, F.lit(0).cast("bigint"), lambda a, d: a + d)
    return ((10 - total % 10) % 10).cast("string")


def _refill(shape: Column, digits: Column) -> Column:
    """``digits`` in place of the digits of ``shape``, whose separators stay."""
    before = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), "[^0-9]", ""))
    places = F.sequence(F.lit(1), F.length(shape))
    return F.array_join(F.transform(places, lambda i: F.when(
        F.substring(shape, i, F.lit(1)).rlike("[0-9]"), F.substring(digits, before(i), F.lit(1)))
        .otherwise(F.substring(shape, i, F.lit(1)))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column, key: Column, undo: bool) -> Column:
    def change(d: Column) -> Column:
        payload = F.substring(d, F.lit(1), F.length(d) - 1)
        new = _once(permute_digits(payload, key, "card", undo), lambda p: F.concat(p, check_digit(p)))
        return F.when(check_digit(payload) == F.right(d, F.lit(1)), _refill(value, new)).otherwise(value)
    return _once(_digits(value), change)


def _phone(value: Column, key: Column, undo: bool) -> Column:
    return _once(_digits(value), lambda d: _refill(value, F.concat(
        F.substring(d, F.lit(1), F.length(d) - 10), permute_digits(F.right(d, F.lit(10)), key, "phone", undo))))


def _world_phone(value: Column, key: Column, undo: bool) -> Column:
    def change(d: Column) -> Column:
        code = F.regexp_extract(d, COUNTRY_CODE, 0)
        own = F.substring(d, F.length(code) + 1, F.length(d))
        return _refill(value, F.concat(code, permute_digits(own, key, "world_phone", undo)))
    return _once(_digits(value), change)


def iban_rest(bban: Column, country: Column, check: Column) -> Column:
    """An IBAN's remainder modulo 97, with letters read as 10 to 35; 1 in valid ones."""
    signs = F.filter(F.split(F.concat(bban, country, check), ""), lambda c: c != "")
    return F.aggregate(signs, F.lit(0), lambda rest, c: F.when(c.rlike("[0-9]"), (rest * 10 + c.cast("int")) % 97)
                       .otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _iban(value: Column, key: Column, undo: bool) -> Column:
    """The digits behind the check digits are permuted, and new check digits put before them."""
    def change(compact: Column) -> Column:
        country, bban = F.substring(compact, 1, 2), F.substring(compact, F.lit(5), F.length(compact))
        own = _digits(bban)
        new = _once(permute_digits(own, key, "iban", undo), lambda digits: _once(_refill(bban, digits), lambda b: F.concat(
            F.lpad((98 - iban_rest(b, country, F.lit("00"))).cast("string"), 2, "0"), digits)))
        valid = (iban_rest(bban, country, F.substring(compact, 3, 2)) == 1) & (F.length(own) > 1)
        return F.when(valid, _refill(value, new)).otherwise(value)
    return _once(F.replace(value, F.lit(" "), F.lit("")), change)


def _ssn(value: Column, key: Column, undo: bool) -> Column:
    return _refill(value, permute_digits(_digits(value), key, "ssn", undo))


def _date(value: Column, key: Column, undo: bool, written: str = "yyyy-MM-dd") -> Column:
    a, b = (F.lit(n).cast("bigint") for n in DATE_HALVES)
    day = F.unix_date(F.try_to_date(value, written)) - FIRST_DAY
    new = _once(feistel(F.floor(day / b), day % b, (a, b), key, "date", undo),
                lambda p: F.date_format(F.date_from_unix_date((p["l"] * b + p["r"] + FIRST_DAY).cast("int")), written))
    return F.coalesce(F.when(day.isNotNull(), new), value)


def _day_first(value: Column, key: Column, undo: bool) -> Column:
    return F.when(value.contains("/"), _date(value, key, undo, "dd/MM/yyyy")).otherwise(_date(value, key, undo, "dd.MM.yyyy"))


def _ip(value: Column, key: Column, undo: bool) -> Column:
    def change(o: Column) -> Column:
        n = lambda i: o[i].cast("int")
        size = F.lit(65536).cast("bigint")
        new = _once(feistel(n(0) * 256 + n(1), n(2) * 256 + n(3), (size, size), key, "ip", undo),
                    lambda p: F.concat_ws(".", *[x.cast("string") for x in (
                        F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256)]))
        return F.when(reduce(lambda x, y: x & y, [n(i) < 256 for i in range(4)]), new).otherwise(value)
    return _once(F.split(value, r"\."), change)


def _email(value: Column, key: Column, undo: bool) -> Column:
    digest = F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(value), key), 256)
    return value if undo else F.concat(F.lit("user-"), F.substring(digest, 1, 16), F.lit("@mail.invalid"))


def _secret(value: Column, key: Column, undo: bool) -> Column:
    digest = F.sha2(F.concat_ws("|", key, F.lit("secret"), F.lower(value), key), 256)
    # a digest has 64 digits; longer secrets go on with digests of the first
    more = F.transform(F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 64).cast("int")),
                       lambda i: F.when(i == 0, digest).otherwise(F.sha2(F.concat_ws("|", digest, i.cast("string"), key), 256)))
    new = F.substring(F.array_join(more, ""), F.lit(1), F.length(value))
    return value if undo else F.when(value == F.lower(value), new).otherwise(F.upper(new))


KINDS = {"email": _email, "secret": _secret, "phone": _phone, "world_phone": _world_phone, "iban": _iban, "ssn": _ssn,
         "date": _date, "day_first": _day_first, "ip": _ip, "card": _card}


def pseudonym(value: Column, key: Column, undo: bool = False) -> Column:
    """The pseudonym of a found value (or, with ``undo``, the value of a pseudonym but for
    e-mail addresses and secrets); anything that fails its format's validation stays."""
    chosen = None
    for kind, change in KINDS.items():
        test = value.rlike(f"^(?:{PATTERNS[kind]})$")
        chosen = F.when(test, change(value, key, undo)) if chosen is None else chosen.when(test, change(value, key, undo))
    return chosen.otherwise(value)


def pseudonymize(docs: DataFrame, key: str, undo: bool = False, count: str | None = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and how many values that were in the
    column ``count`` (None: no such column).  Other columns pass; one with that name is overwritten.
    Null texts stay null and count 0, as do empty texts and texts without personal data."""
    def free(name: str) -> str:
        while name.lower() in map(str.lower, docs.columns):
            name += "_"
        return name

    secret, values = free("pseudonym_key"), free("pseudonym_values")
    keys = docs.sparkSession.createDataFrame([(key,)], "key string")
    # most texts hold no digit and no @, and a search for one character is far cheaper
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    parts = docs.withColumn(secret, keys.scalar()).withColumn(values, F.transform(found, lambda v: F.struct(
        v.alias("old"), pseudonym(v, F.col(secret), undo).alias("new"))))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.zip_with(between, values, lambda a, v: F.concat(a, F.coalesce(v["new"], F.lit("")))), "")
    changed = F.size(F.filter(values, lambda v: v["old"] != v["new"]))
    new = parts.withColumn("text", F.when(F.size(values) > 0, text).otherwise(F.col("text")))
    if count:
        new = new.withColumn(count, F.coalesce(F.when(F.col("text").isNotNull(), changed), F.lit(0)).cast("bigint"))
    return new.drop(secret, values)
