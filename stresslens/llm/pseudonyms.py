"""Replace personal data by keyed pseudonyms of the same format.

Phone numbers, payment cards, social security numbers, network addresses and dates
are checked for validity and then permuted within the valid values of their format by
a Feistel network under a secret key. E-mail names and credentials are permuted
letter by letter and digit by digit in the same way. One key always gives a value the
same pseudonym, however its digits are grouped, so records about a person stay linked
across documents, and no table of replaced values is kept. Everything runs in Spark's
own expressions.

The key is part of the query's plan. Whoever may read plans and event logs could undo the
pseudonyms, so keep these as closely as the original texts.

Edge cases: a null text stays null; texts without personal data, and numbers that
fail their check (a card's check digit, a month 13), stay as they are. Repeated rows
get equal results. Further columns pass through untouched, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_SETTING = "spark.stresslens.pseudonym.secret"  # Spark hides settings with such names in its logs
ROUNDS = 6

# What each kind of personal data looks like. Every pattern has a bounded length or a
# fixed start, so that a long text without spaces is still read in linear time.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "credential": r"\bAKIA[A-Z0-9]{16}\b|(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9+/_.!@#$%^&*=~?-]{7,2000}[A-Za-z0-9]",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9/-])(?:19|20)[0-9]{2}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}(?![0-9/-])"
    r"|(?<![0-9./-])[0-9]{2}(?:\.[0-9]{2}\.|-[0-9]{2}-|/[0-9]{2}/)(?:19|20)[0-9]{2}(?![0-9/-])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    r"|(?:\+1[ .-]?|(?<![A-Za-z0-9.]))[2-9][0-9]{2}[2-9][0-9]{6}(?![A-Za-z0-9])|\+[1-9](?:[ .-]?[0-9]){7,14}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
}
# All of them, each tried only where the first letter or sign fits: this halves the time of the search.
NUMBERS = "|".join(PATTERNS[kind] for kind in ("address", "date", "ssn", "phone", "card"))
ANY = f"{PATTERNS['email']}|(?=[AaPpSsTt])(?:{PATTERNS['credential']})|(?=[+(0-9])(?:{NUMBERS})"
FIRST_DAY, DAYS = "1900-01-01", 73_049  # to 2099-12-31


def _hash(key: str, kind: str, turn: Column, half: Column) -> Column:
    """128 hex digits that depend on the key, the kind of value, the round and the other half."""
    return F.sha2(F.concat(F.lit(f"{key}|{kind}|"), turn.cast("string"), F.lit("|"), half.cast("string"), F.lit(f"|{key}")), 512)


def _feistel(start: Column, change: Callable[[Column, Column, Column, int], Column], finish: Callable[[Column], Column]) -> Column:
    """Change the halves ``a`` and ``b`` in turn, each by a hash of the other; every turn can be undone."""

    def turn(pair: Column, i: Column) -> Column:
        even = i % 2 == 0
        a = F.when(even, change(pair["a"], pair["b"], i, 0)).otherwise(pair["a"])
        b = F.when(even, pair["b"]).otherwise(change(pair["b"], pair["a"], i, 1))
        return F.struct(a.alias("a"), b.alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, finish)


def permute_number(number: Column, left: int, right: int, key: str, kind: str) -> Column:
    """Permute the numbers below ``left * right``."""
    start = F.struct(F.floor(number / right).cast("long").alias("a"), (number % right).cast("long").alias("b"))

    def change(own: Column, other: Column, turn: Column, side: int) -> Column:
        by = F.conv(F.substring(_hash(key, kind, turn, other), 1, 15), 16, 10).cast("long")
        return (own + by) % (right if side else left)

    return _feistel(start, change, lambda pair: pair["a"] * right + pair["b"])


def permute_text(value: Column, key: str, kind: str) -> Column:
    """Permute the texts that have letters of either case, digits and other signs in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"), F.substring(value, half + 1, F.length(value)).alias("b"))

    def change(own: Column, other: Column, turn: Column, side: int) -> Column:
        stream = _hash(key, kind, turn, other)

        def shift(sign: Column, i: Column) -> Column:
            by = F.conv(F.substring(stream, (i * 4) % 124 + 1, F.lit(4)), 16, 10).cast("int")
            code = F.ascii(sign)
            moved = [F.when(code.between(ord(x), ord(x) + n - 1), F.char(F.lit(ord(x)) + (code - ord(x) + by) % n)) for x, n in (("0", 10), ("a", 26), ("A", 26))]
            return F.coalesce(*moved, sign)

        return F.array_join(F.transform(F.split(own, ""), shift), "")

    return _feistel(start, change, lambda pair: F.concat(pair["a"], pair["b"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced in order."""
    start = F.struct(F.lit("").alias("done"), digits.alias("left"))

    def put(state: Column, sign: Column) -> Column:
        digit = sign.between("0", "9")
        done = F.concat(state["done"], F.when(digit, F.substring(state["left"], 1, 1)).otherwise(sign))
        return F.struct(done.alias("done"), F.when(digit, F.substring(state["left"], 2, 100)).otherwise(state["left"]).alias("left"))

    return F.aggregate(F.split(form, ""), start, put, lambda state: state["done"])


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that a payment card number has as a multiple of ten."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    """Keep the first digit, permute the others, and give the check digit that fits."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_text(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(digits) % 10 == 0, _refill(value, F.concat(body, check.cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """North American area codes and exchanges start with 2 to 9; a leading country code stays.

    Other numbers stay too, unless a plus sign marks them as a phone number: then any
    digits may take the place of their last eight, or last seven if there are only eight.
    """
    digits = _digits(value)
    area, line = F.substring(digits, -10, 3).cast("long") - 200, F.substring(digits, -7, 7).cast("long") - 2_000_000
    new = permute_number(area * 8_000_000 + line, 800, 8_000_000, key, "phone")
    new = F.concat((F.floor(new / 8_000_000) + 200).cast("string"), (new % 8_000_000 + 2_000_000).cast("string"))
    american = (F.length(digits) == 10) & ~value.startswith("+") | (F.length(digits) == 11) & digits.startswith("1")
    own = F.least(F.length(digits) - 1, F.lit(8))
    abroad = permute_text(F.substring(digits, F.length(digits) - own + 1, own), key, "phone")
    new = F.when(american & area.between(0, 799) & (line >= 0), new).when(value.startswith("+"), abroad)
    return _refill(value, F.concat(F.substring(digits, F.lit(1), F.length(digits) - F.length(new)), new))


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substring(value, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    number = (area - 1 - (area > 666).cast("long")) * 989_901 + (group - 1) * 9_999 + serial - 1
    new = permute_number(number, 898, 989_901, key, "ssn")
    area = F.floor(new / 989_901) + 1
    area, group, serial = area + (area >= 666).cast("long"), F.floor(new % 989_901 / 9_999) + 1, new % 989_901 % 9_999 + 1
    return F.when(valid, F.format_string("%03d-%02d-%04d", area, group, serial))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    new = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda total, x: total * 256 + x), 65_536, 65_536, key, "address")
    octets = [(F.shiftright(new, 8 * i) % 256).cast("string") for i in (3, 2, 1, 0)]
    return F.when(F.array_max(parts) < 256, F.concat_ws(".", *octets))


def _date(value: Column, key: str) -> Column:
    """A day of 1900 to 2099 becomes another one; numbers past the last day are permuted again.

    Dates with slashes that don't start with the year have the month first, if that gives a valid date.
    """
    digits = _digits(value)

    def day_of(form: str) -> Column:
        return F.datediff(F.try_to_timestamp(digits, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))

    year_first, month_first = F.substring(value, 3, 1).between("0", "9"), F.substring(value, 3, 1) == "/"
    month_first = month_first & day_of("MMddyyyy").isNotNull()
    day = F.when(year_first, day_of("yyyyMMdd")).when(month_first, day_of("MMddyyyy")).otherwise(day_of("ddMMyyyy"))
    left, right = 271, 270
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(8)), permute_number(day, left, right, key, "date"),
                       lambda x, _: F.when(x < DAYS, x).otherwise(permute_number(x, left, right, key, "date")))
    new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), walk.cast("int")), "yyyyMMdd")
    year, month, of_month = F.substring(new, 1, 4), F.substring(new, 5, 2), F.substring(new, 7, 2)
    new = F.when(year_first, new).when(month_first, F.concat(month, of_month, year)).otherwise(F.concat(of_month, month, year))
    return F.when(day.isNotNull(), _refill(value, new))


def _email(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    return F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key, "email"), F.substring(value, at, F.length(value)))


def _credential(value: Column, key: str) -> Column:
    """A key word and what joins it to the secret stay."""
    secret = F.regexp_extract(value, r"^[^=:]*[=:]\s*[\"']?(.*)$", 1)
    secret = F.when(value.startswith("AKIA"), F.substring(value, 5, 100)).otherwise(secret)
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(secret)), permute_text(secret, key, "credential"))


PSEUDONYMS = {"email": _email, "credential": _credential, "address": _address, "date": _date, "ssn": _ssn, "phone": _phone, "card": _card}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data; what fails its check stays."""
    kinds = [F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), make(value, key)) for kind, make in PSEUDONYMS.items()]
    return F.coalesce(*kinds, value)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", found_col: str | None = None) -> DataFrame:
    """Replace the personal data in a text column; ``found_col`` names a column for the number of values replaced."""
    names = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    rows = rows.withColumn("new", F.when(F.size("found") > 0, F.transform("found", lambda x: pseudonym(x, key))))
    between = F.split("text", ANY)
    parts = F.transform(between, lambda x, i: F.concat(x, F.coalesce(F.get("new", i), F.lit(""))))
    text = F.when(F.col("new").isNull(), F.col("text")).otherwise(F.array_join(parts, ""))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in names]
    if found_col:
        changed = F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"])
        columns.append(F.when(F.col("new").isNull(), 0).otherwise(F.size(changed)).cast("long").alias(found_col))
    return rows.select(*columns)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of this session; without one, results can be linked by anyone who reads this code."""
    return spark.conf.get(KEY_SETTING, "not-a-secret")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values were."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), found_col="n_replaced")
