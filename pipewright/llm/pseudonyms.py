"""Replace personal numbers and dates by keyed pseudonyms of the same format.

A value is split in two numbers that take turns in being shifted by a keyed
hash of the other (a Feistel network).  That permutes all values of a format:
equal values get equal pseudonyms in every document, different values never
share one, and without the key nothing can be traced back.  Everything runs
on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: What is looked for, in order of preference at one place.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,24}",
    "ip": rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)",
    "date": r"(?<![\d-])(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d)(?!\d|-\d)",
    "social": r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?!\d|-\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    "card": r"(?<![\w.])(?:\d{4}-\d{4}-\d{4}-\d{4}|\d{4} \d{4} \d{4} \d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\w)",
}
#: Country codes have one, two or three digits; these are all of one and two.
_COUNTRY = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_ROUNDS = 8
_FIRST_DAY = "1900-01-01"
_DAYS = 73_049  # 1900 to 2099
_SIDE = 271  # the smallest square that holds them has 271 * 271 places
_MOST_SOCIAL_STEPS = 20  # one in nine permuted numbers is not valid
_MOST_STEPS = 60  # two in five dates cannot be read day first only; so many in a row do not occur


def _permuted(a: Column, b: Column, size_a: Column, size_b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below (``size_a``, ``size_b``), as struct ``a, b``."""
    def shift(turn: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), size_a, size_b, turn, other), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def step(s: Column, turn: Column) -> Column:
        return F.when(turn % 2 == 0, F.struct(((s["a"] + shift(turn, s["b"])) % size_a).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), ((s["b"] + shift(turn, s["a"])) % size_b).alias("b")))

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), F.struct(a.alias("a"), b.alias("b")), step)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length (2 to 18 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    low, high = F.pow(F.lit(10.0), half).cast("long"), F.pow(F.lit(10.0), rest).cast("long")
    pair = _permuted(digits.substr(F.lit(1), half).cast("long"), digits.substr(half + 1, rest).cast("long"), low, high, key, kind)
    return F.element_at(F.transform(F.array(pair), lambda p: F.concat(
        F.lpad(p["a"].cast("string"), half, F.lit("0")), F.lpad(p["b"].cast("string"), rest, F.lit("0")))), 1)


def luhn_sum(digits: Column) -> Column:
    """Checksum of a card number; valid numbers give a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        d = digits.substr(F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refilled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced in order."""
    def put(s: Column, i: Column) -> Column:
        c = template.substr(i, F.lit(1))
        is_digit = c.between("0", "9")
        return F.struct(F.concat(s["out"], F.when(is_digit, digits.substr(s["n"] + 1, F.lit(1))).otherwise(c)).alias("out"),
                        (s["n"] + is_digit.cast("int")).alias("n"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.length(template)), start, put, lambda s: s["out"])


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _date(match: Column, key: str) -> Column:
    """Another date in the same notation: order, separators and, if a part has one digit, no leading zeros.

    Day and month are read in this order if that gives a date, else as month
    and day.  The latter stay among dates that can only be read so, which
    keeps the pseudonyms of both apart.
    """
    parts = F.split(match, "[./-]")
    part = lambda i: F.lpad(F.get(parts, F.lit(i)), 2, "0")
    days = lambda *ymd: F.datediff(F.try_to_date(F.concat_ws("-", *ymd), "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date"))
    year_first = match.rlike("^[0-9]{4}")
    year = F.get(parts, F.lit(2))
    day_first = days(year, part(1), part(0))
    read = F.when(year_first, F.struct(days(F.get(parts, F.lit(0)), part(1), part(2)).alias("number"), F.lit(False).alias("month_first"))).otherwise(
        F.struct(F.coalesce(day_first, days(year, part(0), part(1))).alias("number"), day_first.isNull().alias("month_first")))
    date = lambda number: F.date_add(F.lit(_FIRST_DAY).cast("date"), number.cast("int"))

    def moved(r: Column) -> Column:
        def walk(s: Column, i: Column) -> Column:  # go on from places beyond the last day or in the other notation
            side = F.lit(_SIDE).cast("long")
            fits = (s < _DAYS) & (~r["month_first"] | (F.day(date(F.least(s, F.lit(_DAYS - 1)))) > 12))
            return F.when((i > 0) & fits, s).otherwise(_let(
                _permuted(F.floor(s / _SIDE).cast("long"), s % _SIDE, side, side, key, "date"), lambda p: p["a"] * _SIDE + p["b"]))

        return F.struct(F.aggregate(F.sequence(F.lit(0), F.lit(_MOST_STEPS)), r["number"].cast("long"), walk).alias("number"), r["month_first"].alias("month_first"))

    def written(m: Column) -> Column:
        short = F.length(match) < 10
        two = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
        new = date(m["number"])
        y, month, day = F.year(new).cast("string"), two(F.month(new)), two(F.day(new))
        at = F.length(F.get(parts, F.lit(0))) + 1
        first, second = match.substr(at, F.lit(1)), match.substr(at + F.length(F.get(parts, F.lit(1))) + 1, F.lit(1))
        return F.when(year_first, F.concat(y, first, month, second, day)).when(
            m["month_first"], F.concat(month, first, day, second, y)).otherwise(F.concat(day, first, month, second, y))

    return _let(read, lambda r: F.when(r["number"].isNotNull(), _let(moved(r), written)))


def _ip(match: Column, key: str) -> Column:
    octet = lambda i: F.split_part(match, F.lit("."), F.lit(i)).cast("long")
    side = F.lit(65_536).cast("long")
    pair = _permuted(octet(1) * 256 + octet(2), octet(3) * 256 + octet(4), side, side, key, "ip")
    return _let(pair, lambda p: F.concat_ws(
        ".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))


def _email(match: Column, key: str) -> Column:
    """The mailbox becomes twenty letters of a keyed hash of the whole address; the domain stays."""
    letters = F.translate(F.sha2(F.concat(F.lit(key), F.lit("|email|"), F.lower(match)), 256).substr(1, 20), "0123456789", "ghijklmnop")
    return F.concat(letters, F.lit("@"), F.split_part(match, F.lit("@"), F.lit(2)))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``PATTERNS``; null if it is no valid value."""
    digits = F.regexp_replace(match, "[^0-9]", "")

    def card(d: Column) -> Column:
        body = _permuted_digits(d.substr(F.lit(1), F.length(d) - 1), key, "card")
        return F.when(luhn_sum(d) % 10 == 0, _let(body, lambda b: _refilled(
            match, F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))))

    def phone(d: Column) -> Column:
        national = F.greatest(F.length(d) - 10, F.lit(0))  # without a plus sign, the last ten digits are the number
        code = F.when(match.startswith("+"), F.length(F.regexp_extract(F.regexp_replace(match, "[ .()-]", ""), _COUNTRY, 1))).otherwise(national)
        return F.when(F.length(d).between(8, 15), _let(_permuted_digits(d.substr(code + 1, F.length(d)), key, "phone"), lambda n: _refilled(
            match, F.concat(d.substr(F.lit(1), code), n))))

    def social(d: Column) -> Column:
        def walk(s: Column, i: Column) -> Column:  # go on from numbers that are never issued
            return F.when((i > 0) & s.rlike("^(?!000|666|9)...(?!00)..(?!0000)"), s).otherwise(_permuted_digits(s, key, "social"))

        return _let(F.aggregate(F.sequence(F.lit(0), F.lit(_MOST_SOCIAL_STEPS)), d, walk), lambda n: _refilled(match, n))

    is_a = {kind: match.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    return (
        F.when(is_a["email"], _email(match, key))
        .when(is_a["ip"], _ip(match, key))
        .when(is_a["date"], _date(match, key))
        .when(is_a["social"], _let(digits, social))
        .when(is_a["card"], _let(digits, card))
        .when(is_a["phone"], _let(digits, phone))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace every valid e-mail address, IP address, date, social security, phone and card number.

    Cards must pass their checksum and dates exist (1900 to 2099, year, day
    or month first); other digits stay as they are.  Card pseudonyms pass the checksum too, phone
    numbers keep their country code and punctuation.  Returns one row per
    input row: ``doc_id, text, n_replaced``.  Null stays null, repeated rows
    get equal results, further columns are dropped.
    """
    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    split = docs.select("doc_id", "text", F.when(F.col("text").rlike(_ANY), F.struct(
        F.split("text", _ANY, -1).alias("gaps"), found.alias("found"))).alias("p"))
    named = split.select("doc_id", "text", F.col("p.gaps").alias("gaps"), F.transform(
        "p.found", lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new"))).alias("found"))
    joined = F.array_join(F.flatten(F.zip_with("gaps", "found", lambda gap, m: F.array(
        gap, F.coalesce(m["new"], m["old"], F.lit(""))))), "")
    count = F.size(F.filter("found", lambda m: m["new"].isNotNull()))
    return named.select("doc_id", F.when(F.col("gaps").isNull(), F.col("text")).otherwise(joined).alias("text"),
                        F.when(F.col("gaps").isNull(), 0).otherwise(count).alias("n_replaced"))
