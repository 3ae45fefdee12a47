"""Replace personal data by keyed pseudonyms of the same format.

Card, phone and identity numbers, dates, IP addresses, e-mail addresses and credentials are found by pattern
and validated. Each value is then permuted within its own format by a Feistel network whose rounds are keyed
hashes: a card number becomes another valid card number, a date another date. A permutation maps
equal values to equal pseudonyms and different ones to different pseudonyms, so records stay
linked across documents, but only the key leads back.
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from augur.llm.arrays import let
from augur.sources.tables import read_table

ROUNDS = 8
#: Characters permuted together; 36**12 and 10**18 fit a 64-bit integer.
CHUNK = {"0-9": 18, "a-z": 12, "A-Z": 12}
#: Days from 1900-01-01 to 2099-12-31 are 17 * 4297.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)
#: Days of a common year that only month-day order can mean, as 12/31.
LATE_DAYS = [f"{m:02}-{d:02}" for m in range(1, 13) for d in range(13, monthrange(2001, m)[1] + 1)]

DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
WRITTEN_DATE = r"(?<![\d./-])(?:{})(?![\d-]|[./]\d)".format("|".join(
    rf"[0-3]?\d{mark}[0-3]?\d{mark}(?:19|20)\d\d" for mark in (r"\.", "/", "-")))
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)"
PHONE = r"(?<![\d(+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: A country code and 8 to 15 digits in all, however they are grouped.
WORLD_PHONE = r"(?<![\d(+])\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\d)"
#: Country codes have one digit (1 and 7), two (those listed) or three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
IDENTITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
SECRET = r"""(?<=(?i:password|passwd|secret|token|api_key) {0,2}[=:] {0,2}["']?)[A-Za-z0-9_+/.-]{8,}"""
ANY = "|".join([DATE, WRITTEN_DATE, ADDRESS, MAIL, CARD, PHONE, WORLD_PHONE, IDENTITY, ACCESS_KEY, SECRET])


def feistel(value: Column, halves: tuple[Column | int, Column | int], key: str, tweak: Column | str) -> Column:
    """Permute whole numbers below ``halves[0] * halves[1]``, as ``key`` and ``tweak`` say.

    Each round adds a keyed hash of one half to the other, which can be undone whatever
    the hash is; so different numbers stay different.
    """
    a, b = (h if isinstance(h, Column) else F.lit(h) for h in halves)
    a, b = a.cast("long"), b.cast("long")
    tweak = tweak if isinstance(tweak, Column) else F.lit(tweak)

    def keyed(number: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, number.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, number: Column) -> Column:
        left, right = state["left"], state["right"]
        odd = number % 2 == 1
        return F.struct(F.when(odd, (left + keyed(number, right) % a) % a).otherwise(left).alias("left"),
                        F.when(odd, right).otherwise((right + keyed(number, left) % b) % b).alias("right"))

    start = F.struct(F.floor(value / b).cast("long").alias("left"), (value % b).alias("right"))
    exact = F.struct(((value - value % b) / b).cast("long").alias("left"), start["right"].alias("right"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(1, ROUNDS + 1)]), exact, turn,
                       lambda s: s["left"] * b + s["right"])


def permute_characters(text: Column, group: str, key: str, tweak: str) -> Column:
    """Permute a string of digits, or of letters of one case, among those of its length."""
    radix, base = (10, ord("0")) if group == "0-9" else (26, ord(group[0]))
    size = CHUNK[group]

    def chunk(part: Column, i: Column) -> Column:
        n = F.length(part)
        number = F.aggregate(F.split(part, ""), F.lit(0).cast("long"), lambda v, c: F.when(
            c == "", v).otherwise(v * radix + F.ascii(c) - base))
        half = F.floor(n / 2)
        power = [F.round(F.pow(F.lit(float(radix)), x)).cast("long") for x in (n - half, half)]
        mark = F.concat(F.lit(tweak + group), F.concat_ws("/", i.cast("string"), F.length(text).cast("string")))
        new = feistel(number, (power[0], power[1]), key, mark)
        digits = F.aggregate(F.sequence(F.lit(1), n), F.struct(new.alias("rest"), F.lit("").alias("out")),
                             lambda s, _: F.struct(((s["rest"] - s["rest"] % radix) / radix).cast("long").alias("rest"),
                                                   F.concat(F.char(s["rest"] % radix + base), s["out"]).alias("out")),
                             lambda s: s["out"])
        return digits

    starts = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / size).cast("int"))
    parts = F.transform(starts, lambda i: chunk(F.substring(text, i * size + 1, F.lit(size)), i))
    return F.when(F.length(text) > 0, F.array_join(parts, "")).otherwise("")


def keep_layout(text: Column, key: str, tweak: str) -> Column:
    """Permute digits, small and capital letters among themselves; all else stays in place."""
    groups = list(CHUNK)
    only = [F.regexp_replace(text, f"[^{g}]", "") for g in groups]
    new = F.array(*[permute_characters(o, g, key, tweak) for o, g in zip(only, groups)])

    def place(new: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            out = c
            for k, g in enumerate(groups):
                before = F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), f"[^{g}]", ""))
                out = F.when(c.rlike(f"[{g}]"), F.substring(new[k], before, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(text, ""), character), "")

    return let(new, place)


def luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one doubled; valid numbers give a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(text: Column, key: str) -> Column:
    """Another valid card number with the same first digit and layout; invalid numbers stay."""
    digits = F.regexp_replace(text, "[^0-9]", "")

    def renumber(digits: Column) -> Column:
        middle = permute_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), "0-9", key, "card")
        body = F.concat(F.substring(digits, 1, 1), middle)
        return let(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    def place(new: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(
            new, F.length(F.regexp_replace(F.substring(text, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))).otherwise(c)), "")

    return let(digits, lambda d: F.when(luhn_sum(d) % 10 == 0, let(renumber(d), place)).otherwise(text))


def _date(text: Column, key: str) -> Column:
    """Another day between 1900 and 2099; impossible dates stay."""
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"), first).cast("long")
    new = F.date_add(first, feistel(day, DAY_HALVES, key, "date").cast("int")).cast("string")
    return F.when(day.isNull(), text).otherwise(new)


def _written_date(text: Column, key: str) -> Column:
    """Another date in the same order and layout; impossible dates stay.

    The day comes first where that gives a date, else the month. Each order has its own permutation, so
    two dates never get the same pseudonym.
    """
    mark, parts = F.regexp_extract(text, "[./-]", 0), F.split(text, "[./-]")
    first, second, year = F.lpad(parts[0], 2, "0"), F.lpad(parts[1], 2, "0"), parts[2]
    short = text.rlike(r"^\d[./-]|[./-]\d[./-]")

    def day_first(new: Column) -> Column:
        return join(F.substring(new, 9, 2), F.substring(new, 6, 2), F.substring(new, 1, 4))

    def join(one: Column, two: Column, year: Column) -> Column:
        one, two = (F.when(short, F.regexp_replace(x, "^0", "")).otherwise(x) for x in (one, two))
        return F.concat(one, mark, two, mark, year)

    def month_first(number: Column) -> Column:
        day = F.element_at(late, (F.floor(number / 200) + 1).cast("int"))
        return join(F.substring(day, 1, 2), F.substring(day, 4, 2), (number % 200 + 1900).cast("string"))

    late = F.array(*[F.lit(d) for d in LATE_DAYS])
    place = F.array_position(late, F.concat(first, F.lit("-"), second)).cast("long")
    iso = F.concat_ws("-", year, second, first)
    leap = (first == "02") & (second == "29") & F.try_to_timestamp(
        F.concat_ws("-", year, first, second), F.lit("yyyy-MM-dd")).isNotNull()
    leap_year = feistel(F.floor((year.cast("long") - 1904) / 4), (7, 7), key, "leap year") * 4 + 1904
    return (F.when(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).isNotNull(), let(_date(iso, key), day_first))
            .when(place > 0, let(feistel((place - 1) * 200 + year.cast("long") - 1900, (len(LATE_DAYS), 200), key,
                                         "month first"), month_first))
            .when(leap, join(first, second, leap_year.cast("string"))).otherwise(text))


def _address(text: Column, key: str) -> Column:
    """Another IPv4 address."""
    number = F.aggregate(F.split(text, r"\."), F.lit(0).cast("long"), lambda v, p: v * 256 + p.cast("long"))
    return let(feistel(number, (1 << 16, 1 << 16), key, "address"), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    name = F.substring_index(value, "@", 1)
    country = F.regexp_extract(value, COUNTRY, 0)
    return (F.when(whole(DATE), _date(value, key))
            .when(whole(WRITTEN_DATE), _written_date(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(MAIL), F.concat(keep_layout(name, key, "mail"), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(whole(CARD), _card(value, key))
            .when(whole(PHONE) | whole(WORLD_PHONE), F.concat(country, keep_layout(
                F.substring(value, F.length(country) + 1, F.length(value)), key, "phone")))
            .when(whole(ACCESS_KEY), F.concat(F.lit("AKIA"), keep_layout(F.substring(value, 5, 16), key, "access")))
            .otherwise(keep_layout(value, key, "number")))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows with personal data in ``text`` replaced; all other columns stay.

    Null and empty texts stay as they are, as do numbers that look like a card or a date
    but fail its check. Who holds ``key`` can undo the permutation, so keep it secret.
    """
    def replace(text: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
        return let(values, lambda v: F.array_join(F.transform(F.split(text, ANY), lambda piece, i: F.concat(
            piece, F.coalesce(let(F.get(v, i), lambda x: pseudonym(x, key)), F.lit("")))), ""))

    own = F.col(f"`{text}`")
    return docs.withColumn(text, F.when(own.rlike("[0-9@=:]|AKIA") & own.rlike(ANY), replace(own)).otherwise(own))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret set as ``spark.augur.pseudonymKey``; a fixed public one where it is unset, as in trials."""
    return spark.conf.get("spark.augur.pseudonymKey", "not a secret")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, and whether a text was changed."""
    docs = read_table(spark, folder, "documents").withColumn("_text", F.col("text"))
    return (pseudonymise(docs, pseudonym_key(spark)).withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("changed", ~F.col("text").eqNullSafe(F.col("_text"))).drop("_text"))
