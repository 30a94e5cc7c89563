"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their format's own check (card check digits, address
ranges, the calendar) are permuted by a keyed Feistel network among the valid values
of the same format. Equal values therefore get equal pseudonyms in every document,
different values different ones, and the text around them stays as it is.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.rows import fields, row
from recsmith.sources.tables import read_table

KEY_SETTING = "spark.recsmith.pseudonyms.key"
ROUNDS = 8

NAME = r"[\p{L}\p{M}\p{N}_.%+-]"  # in an e-mail address before the @, in any script
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# What each kind looks like; the first that fits a match decides. Cards and dates are checked further.
FORMATS = {
    "email": rf"(?<!{NAME}){NAME}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-])",
    "phone": r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?!\d)",
}
# A cheap look at the first character spares most of the text the costly looks behind it.
NUMBERS = rf"(?=[\d+(])(?:{'|'.join(v for k, v in FORMATS.items() if k != 'email')})"
ANY = f"{FORMATS['email']}|{NUMBERS}"

# Dates from 1900-01-01 on, for 270 * 271 days.
FIRST_DAY, DATE_SIDES = "1900-01-01", (270, 271)


def permute(a: Column, b: Column, sides: tuple[Column, Column], tweak: Column, key: str) -> Column:
    """Keyed permutation of all pairs (a, b) below ``sides``, as a struct with fields ``a`` and ``b``.

    In turns, each half is shifted by a keyed hash of the other; ``tweak`` separates formats.
    """

    def shift(no: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), tweak, no, other), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def turn(state: Column, no: Column) -> Column:
        even = no % 2 == 0
        moved_a = F.when(even, (state["a"] + shift(no, state["b"])) % sides[0]).otherwise(state["a"])
        moved_b = F.when(even, state["b"]).otherwise((state["b"] + shift(no, state["a"])) % sides[1])
        return F.struct(moved_a.alias("a"), moved_b.alias("b"))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def permute_digits(digits: Column, kind: str, key: str) -> Column:
    """Keyed permutation of the digit strings of the same length, from 2 to 36 digits."""
    size = F.length(digits)
    left = F.floor(size / 2).cast("int")
    sides = tuple(F.pow(F.lit(10), n).cast("long") for n in (left, size - left))
    moved = permute(F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, size), sides, F.concat(F.lit(kind), size), key)
    return let(moved, lambda m: F.concat(F.lpad(m["a"].cast("string"), left, "0"), F.lpad(m["b"].cast("string"), size - left, "0")))


def check_sum(digits: Column) -> Column:
    """Luhn sum of a digit string, in which every second digit from the right end counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))


def refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    seen = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), r"\D", ""))
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike(r"^\d\z"), F.substring(digits, seen(i), F.lit(1))).otherwise(c)), "")


def _card(match: Column, digits: Column, key: str) -> Column:
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    body = permute_digits(payload, "card", key)
    full = let(body, lambda b: F.concat(b, ((10 - check_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
    return F.when(check_sum(digits) % 10 == 0, let(full, lambda f: refill(match, f))).otherwise(match)


def _address(match: Column, key: str) -> Column:
    part = lambda i: F.split(match, r"\.")[i].cast("long")
    side = F.lit(65536).cast("long")
    moved = permute(part(0) * 256 + part(1), part(2) * 256 + part(3), (side, side), F.lit("address"), key)
    return let(moved, lambda m: F.concat_ws(".", *[F.floor(m[half] / 256) if high else m[half] % 256 for half in ("a", "b") for high in (True, False)]))


def _date(match: Column, key: str) -> Column:
    first, second = (F.lit(n).cast("long") for n in DATE_SIDES)

    def written(form: str, other: Column) -> Column:
        day = F.datediff(F.try_to_timestamp(match, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))

        def moved(d: Column) -> Column:
            new = permute(F.floor(d / second), d % second, (first, second), F.lit("date"), key)
            return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), let(new, lambda m: (m["a"] * second + m["b"]).cast("int"))), form)

        return let(day, lambda d: F.when((d >= 0) & (d < first * second), moved(d)).otherwise(other))

    slashed = written("MM/dd/yyyy", written("dd/MM/yyyy", match))
    return F.when(match.contains("/"), slashed).when(match.contains("."), written("dd.MM.yyyy", match)).otherwise(written("yyyy-MM-dd", match))


def _email(match: Column, key: str) -> Column:
    """A keyed digest in letters in place of the name, and the same provider."""
    name = F.translate(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(match)), 256), 1, 16), "0123456789", "ghijklmnop")
    return F.concat(name, F.lit("@"), F.substring_index(match, "@", -1))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one found value; one that fails its format's check stays as it is."""
    digits = F.regexp_replace(match, r"\D", "")
    is_a = lambda kind: match.rlike(rf"\A(?:{FORMATS[kind]})\z")
    numbers = let(digits, lambda d: F.when(is_a("card"), _card(match, d, key)).otherwise(let(permute_digits(d, "number", key), lambda n: refill(match, n))))
    return F.when(match.contains("@"), _email(match, key)).when(is_a("address"), _address(match, key)).when(is_a("date"), _date(match, key)).otherwise(numbers)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and the number of replaced values in ``count_col``.

    Found are e-mail addresses, IPv4 addresses, phone numbers, US social security numbers, payment cards with a
    right check digit, and full numeric dates from 1900 to 2100. A null text stays null and has none replaced.
    A column named like ``count_col`` is replaced; all others stay.
    """
    text = F.col("text")
    fitting = lambda use: F.when(text.contains("@"), use(ANY)).otherwise(use(NUMBERS))
    found = docs.select(row(), F.col(text_col).alias("text")).withColumn("found", fitting(lambda p: F.regexp_extract_all(text, F.lit(p), F.lit(0))))
    named = found.withColumn("new", F.transform("found", lambda m: pseudonym(m, key)))
    pieces = F.zip_with(fitting(lambda p: F.split(text, p, -1)), "new", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("found", "new", lambda old, new: old != new), lambda differs: differs))
    none = F.coalesce(F.size("found"), F.lit(0)) <= 0
    done = named.withColumns({"text": F.when(none, text).otherwise(F.array_join(pieces, "")), "count": F.when(none, 0).otherwise(changed)})
    own = dict(zip([c for c in docs.columns if c.lower() != count_col.lower()], fields(docs, count_col)))
    return done.select(*[F.col("text").alias(text_col) if name == text_col else value for name, value in own.items()], F.col("count").alias(count_col))


def session_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the session's settings.

    Without one, each call makes a random key: equal values then stay linked within one run, but not between runs,
    and nobody can undo the pseudonyms.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
