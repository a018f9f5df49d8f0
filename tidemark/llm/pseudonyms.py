"""Replace personal data by keyed pseudonyms of the same format, in column expressions only.

Numbers and dates are permuted by a Feistel network over exactly the values
of their format. Equal values get equal pseudonyms in every document, different
values get different ones, and who holds the key can reverse them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_LOCAL = r"""[^\s@<>()\[\]",;:|]"""
_GAP = r"[ \u00A0\u202F./()-]{0,3}"
_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
# The codes of one and two digits; all others have three.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Kinds in order of precedence where two could start at the same character.
PATTERNS = {
    "email": rf"(?<!{_LOCAL}){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": rf"(?<![0-9A-Za-z.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9A-Za-z]|\.[0-9])",
    # With a plus sign 8 to 15 digits in any groups, of which North American numbers have 11; a date behind the number is not part of it.
    "phone": rf"(?<![0-9A-Za-z+])(?:\+1(?:{_GAP}[0-9]){{10}}|\+[0-9](?:{_GAP}[0-9]){{7}}(?:{_GAP}(?!{_DATE})[0-9]){{0,7}}"
             r"|(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4})(?![0-9A-Za-z])",
    "date": rf"(?<![0-9A-Za-z]){_DATE}(?:(?![0-9A-Za-z])|(?=[Tt][0-9]{{2}}))",
    "ssn": r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9A-Za-z])",
}
# 200 x 365 days from this one on.
FIRST_DAY = "1900-01-01"
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "dd/MM/yyyy"]


def _draw(key: Column, use: str, number: Column, value: Column, size: Column) -> Column:
    """A keyed number below ``size`` that depends on the round and on one half of the value."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(use), number, value, size), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size


def permute(value: Column, low: Column, high: Column, key: Column, use: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``low * high - 1``."""
    low, high = low.cast("long"), high.cast("long")
    start = F.struct((value % low).alias("a"), F.call_function("div", value, low).alias("b"))

    def turn(halves: Column, number: Column) -> Column:
        a = (halves["a"] + _draw(key, use, number, halves["b"], low)) % low
        return F.struct(a.alias("a"), ((halves["b"] + _draw(key, use, -number, a, high)) % high).alias("b"))

    rounds = F.array(*[F.lit(k) for k in range(1, ROUNDS // 2 + 1)])
    return F.aggregate(rounds, start, turn, lambda halves: halves["b"] * low + halves["a"])


def _permute_digits(digits: Column, key: Column, use: str) -> Column:
    """Another string of as many digits, at most 18."""
    size = F.length(digits)
    half = F.floor(size / 2)
    low, high = (F.pow(F.lit(10.0), n).cast("long") for n in (half, size - half))
    return F.lpad(permute(digits.cast("long"), low, high, key, use).cast("string"), size, "0")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order."""
    def put(done: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct((done["at"] + digit.cast("int")).alias("at"),
                        F.concat(done["out"], F.when(digit, F.substring(digits, done["at"], F.lit(1))).otherwise(c)).alias("out"))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit(1).alias("at"), F.lit("").alias("out")), put, lambda done: done["out"])


def _valid_card(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    return _luhn(F.substring(digits, 1, F.length(digits) - 1)) == F.substring(digits, -1, 1)


def _luhn(body: Column) -> Column:
    """The Luhn check digit of a string of digits."""
    def add(done: Column, digit: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.struct((~done["double"]).alias("double"), (done["sum"] + F.when(done["double"], twice - F.when(twice > 9, 9).otherwise(0))
                                                            .otherwise(digit.cast("int"))).alias("sum"))

    start = F.struct(F.lit(True).alias("double"), F.lit(0).alias("sum"))
    return F.aggregate(F.split(F.reverse(body), ""), start, add, lambda done: ((10 - done["sum"] % 10) % 10).cast("string"))


def _other_ssn(digits: Column, key: Column) -> Column:
    """Another valid social security number: 898 areas (none is 000, 666 or from 900 on), 99 groups and 9,999 serial numbers."""
    part = lambda begin, size: F.substring(digits, begin, size).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    other = permute((area * 99 + part(4, 2) - 1) * 9999 + part(6, 4) - 1, F.lit(898 * 33), F.lit(3 * 9999), key, "ssn")
    rest = F.call_function("div", other, F.lit(9999).cast("long"))
    area = F.call_function("div", rest, F.lit(99).cast("long")) + 1
    pad = lambda n, size: F.lpad(n.cast("string"), size, "0")
    return F.concat(pad(area + F.when(area >= 666, 1).otherwise(0), 3), pad(rest % 99 + 1, 2), pad(other % 9999 + 1, 4))


def _other_month_first_date(found: Column, key: Column) -> Column:
    """Another date in the form MM/dd/yyyy after the 12th of its month, so that neither can be read with the day first.

    Such dates are counted from 1900 on; each month has 12 days fewer than the calendar.
    """
    first = F.lit(FIRST_DAY).cast("date")
    day = F.try_to_date(found, "MM/dd/yyyy")
    month = (F.year(day) - 1900) * 12 + F.month(day) - 1
    place = (F.datediff(day, first) - 12 * (month + 1)).cast("long")
    other = permute(place, F.lit(200), F.lit(221), key, "month first")
    # A month has 18.437 such days on average, and is at most one away from where that puts it.
    near = F.floor(other / 18.437).cast("int")
    begins = F.transform(F.array(near - 1, near, near + 1), lambda m: F.struct(
        (F.datediff(F.add_months(first, m), first) - 12 * m).alias("place"), F.add_months(first, m).alias("date")))
    found_month = F.array_max(F.filter(begins, lambda b: b["place"] <= other))
    date = F.date_add(found_month["date"], (other - found_month["place"] + 12).cast("int"))
    return F.when((F.dayofmonth(day) > 12) & place.between(0, 200 * 221 - 1), F.date_format(date, "MM/dd/yyyy"))


def _pseudonym(found: Column, key: Column) -> Column:
    """The replacement of one match, or null where the value is not valid."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    name = F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(found)), 256), 1, 16)
    octets = F.split(found, r"\.")
    address = permute(F.aggregate(octets, F.lit(0).cast("long"), lambda n, o: n * 256 + o.cast("long")), F.lit(1 << 16), F.lit(1 << 16), key, "ip")
    card = _permute_digits(F.substring(digits, 1, F.length(digits) - 1), key, "card")
    country = F.regexp_extract(found, _COUNTRY, 0)
    phone = F.substring(found, F.length(country) + 1, F.length(found))
    dates = []
    for pattern in DATE_FORMATS:
        day = F.datediff(F.try_to_date(found, pattern), F.lit(FIRST_DAY).cast("date")).cast("long")
        other = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, F.lit(365), F.lit(200), key, "date").cast("int"))
        dates.append(F.when(day.between(0, 365 * 200 - 1), F.date_format(other, pattern)))
    dates.append(_other_month_first_date(found, key))
    is_kind = {k: found.rlike(f"^(?:{p})$") for k, p in PATTERNS.items()}
    return F.when(is_kind["email"], F.concat(F.lit("user-"), name, F.lit("@example.invalid"))) \
        .when(is_kind["ip"], F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.call_function(
            "shiftright", address, s).bitwiseAND(F.lit(255)).cast("string")), ".")) \
        .when(is_kind["date"], F.coalesce(*dates)) \
        .when(is_kind["ssn"], _refill(found, _other_ssn(digits, key))) \
        .when(is_kind["phone"], F.concat(country, _refill(phone, _permute_digits(F.regexp_replace(phone, "[^0-9]", ""), key, "phone")))) \
        .when(_valid_card(digits), _refill(found, F.concat(card, _luhn(card))))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``, the number of replacements.

    E-mail addresses, IPv4 addresses, phone numbers, social security numbers, payment card numbers with a right
    check digit, and dates from 1900 to October 2099 are replaced; numbers and dates stay valid in their own
    format, different ones stay different, and a phone number keeps its country code. Phone numbers are found with a country code in any grouping,
    and without one where they are written like (523) 555-1055 or 523-555-1055. Anything that fails validation stays as it is.
    The key is read from a table of one row, so it stands in no query plan or event log.
    A null text stays null with 0 replacements. A column named ``n_replaced`` is replaced, all others are kept.
    """
    # Only the last pattern has groups, so its references hold in the alternation too.
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                        lambda m: F.struct(m.alias("old"), _pseudonym(m, F.col("_key")).alias("new")))
    keys = docs.sparkSession.createDataFrame([(key,)], "key STRING")
    kept = [c for c in docs.columns if c not in (text, "n_replaced")]
    split = docs.withColumn("_key", keys.scalar()).select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("_text"),
                        F.when(F.col(text).rlike(pattern), found).alias("_found"))
    pieces = F.zip_with(F.split("_text", pattern, -1), "_found", lambda before, m: F.concat(
        before, F.coalesce(m["new"], m["old"], F.lit(""))))
    replaced = F.size(F.filter("_found", lambda m: m["new"].isNotNull()))
    out = {text: F.when(F.col("_found").isNull(), F.col("_text")).otherwise(F.array_join(pieces, "")),
           "n_replaced": F.when(F.col("_found").isNull(), 0).otherwise(replaced).cast("long")}
    return split.select(*[out[c].alias(c) if c in out else F.col(f"`{c}`") for c in dict.fromkeys([*docs.columns, "n_replaced"])])

