"""Format-preserving pseudonyms for personal data in text, as Spark SQL expressions.

Card numbers, phone numbers, IPv4 addresses, dates, e-mail addresses and long hex
credentials are found by pattern and validated (a card number's check digit, a date's
existence, a phone number's country code and length). The digits and letters that identify someone then go
through a keyed Feistel network whose every position keeps its own alphabet, so a
value becomes another valid value of the same format. The mapping is a permutation
under one key: equal values get equal pseudonyms in every document, and different
values stay different.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: Dates are permuted within blocks of DATE_SIDE * DATE_SIDE days, about a century.
DATE_SIDE = 191

# A host name has at most 127 labels of 63 characters.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,126}[A-Za-z]{2,63}"
# Commit ids are public; any other long hex string may be a secret.
HEX = r"(?<![0-9A-Za-z])(?<!\b(?i:commit)[ :]{1,2})(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IPV4 = rf"(?<![0-9.])(?<!\b(?i:version|release|ver\.?|v)[ :]{{0,2}})(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
YEAR, MONTH, DAY = "(?:19|20)[0-9]{2}", "(?:0[1-9]|1[0-2])", "(?:0[1-9]|[12][0-9]|3[01])"
#: Date formats and their patterns. A slashed date has the month first, unless only the other order exists.
DATES = {
    "yyyy-MM-dd": rf"(?<![0-9-]){YEAR}-{MONTH}-{DAY}(?![0-9-])",
    "dd.MM.yyyy": rf"(?<![0-9.]){DAY}\.{MONTH}\.{YEAR}(?![0-9]|\.[0-9])",
    "MM/dd/yyyy": rf"(?<![0-9/]){MONTH}/{DAY}/{YEAR}(?![0-9/])",
    "dd/MM/yyyy": rf"(?<![0-9/]){DAY}/{MONTH}/{YEAR}(?![0-9/])",
}
DATE = "|".join(DATES.values())
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9]|\.[0-9])"
#: Country calling codes.
COUNTRY = (
    r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
    r"|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[789][0-9]|8[0578][0-9]|9[67][0-9]|99[2-68])"
)
# An international number has 8 to 15 digits.
PHONE = (
    r"(?<![0-9A-Za-z])(?=\+[0-9](?:[ .()-]{0,3}[0-9]){7,14}(?![0-9]))" + COUNTRY
    + r"[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{1,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
)
# In a ten-digit national number, neither the area code nor the exchange begins with 0 or 1.
NATIONAL = r"(?<![0-9A-Za-z+.-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[2-9][0-9]{2}[.-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])"
ANY = "|".join((EMAIL, HEX, IPV4, DATE, PHONE, NATIONAL, CARD))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def permute(values: Column, sizes: Column, seed: Column) -> Column:
    """Permute ``values`` (an int array, each entry below its entry of ``sizes``) under ``seed``.

    Odd rounds shift the first half by a keyed hash of the second, even rounds the second by the
    first, each position modulo its own alphabet size, which can be undone round by round.
    """
    half = F.ceil(F.size(values) / 2).cast("int")
    split = lambda array: F.struct(F.slice(array, F.lit(1), half).alias("a"), F.slice(array, half + 1, F.size(array)).alias("b"))

    # The half to change is always "a"; the halves swap after every round.
    def one_round(state: Column, number: Column) -> Column:
        stream = F.sha2(F.concat_ws(":", seed, number.cast("string"), F.array_join(state["b"], ",")), 256)
        # Three hash digits steer one position; after 21 positions the stream starts again.
        shifted = let(
            stream,
            lambda digits: F.transform(
                F.arrays_zip(state["a"].alias("value"), state["sizes_a"].alias("size")),
                lambda cell, i: F.pmod(cell["value"] + F.conv(F.substring(digits, (i % 21) * 3 + 1, F.lit(3)), 16, 10).cast("int"), cell["size"]),
            ),
        )
        return F.struct(state["b"].alias("a"), shifted.alias("b"), state["sizes_b"].alias("sizes_a"), state["sizes_a"].alias("sizes_b"))

    start = F.struct(split(values)["a"].alias("a"), split(values)["b"].alias("b"), split(sizes)["a"].alias("sizes_a"), split(sizes)["b"].alias("sizes_b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda s: F.concat(s["a"], s["b"]))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes an int array to a number passing the Luhn test."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2))
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, b: a + b), F.lit(10))


def _fill(template: Column, symbols: Column, replaced: str) -> Column:
    """Put the symbols, in order, where the template has characters of the class ``replaced``."""
    return F.aggregate(
        _characters(template),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, c: let(
            c.rlike(replaced),
            lambda hit: F.struct(
                F.concat(s["text"], F.when(hit, F.element_at(symbols, s["next"])).otherwise(c)).alias("text"),
                (s["next"] + hit.cast("int")).alias("next"),
            ),
        ),
        lambda s: s["text"],
    )


def _kind(value: Column) -> Column:
    return (
        F.when(value.contains("@"), "email")
        .when(value.rlike(f"^(?:{HEX})$"), "hex")
        .when(value.rlike(f"^(?:{IPV4})$"), "ipv4")
        .when(value.rlike(f"^(?:{DATE})$"), "date")
        .when(value.startswith("+"), "phone")
        .when(value.rlike(f"^(?:{NATIONAL})$"), "national")
        .otherwise("card")
    )


def _cards(value: Column) -> Column:
    """The card numbers in a run of digits: runs of whole digit groups that pass the Luhn test, usual lengths first.

    A number next to a card, such as its security code, can be part of the run. Short groups before the last
    one are taken for such neighbours, unless the run as a whole passes.
    """
    digits = lambda text: F.transform(_characters(F.regexp_replace(text, "[^0-9]", "")), lambda d: d.cast("int"))
    valid = lambda text: let(digits(text), lambda d: F.element_at(d, -1) == _check_digit(F.slice(d, F.lit(1), F.size(d) - 1)))
    parts = [F.regexp_extract_all(value, F.lit(rf"(?<![0-9])(?=([0-9](?:[ -]?[0-9]){{{n - 1}}})(?![0-9]))"), F.lit(1)) for n in (16, 15, 14, 13, 19, 18, 17)]
    return F.filter(F.flatten(F.array(*parts)), lambda part: ((part == value) | ~part.rlike("(?<![0-9])[0-9]{1,3}[ -]")) & valid(part))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; a date that does not exist and digits that hold no valid card number stay as they are."""
    kind = _kind(value)
    parts = F.when(kind == "card", _cards(value)).otherwise(F.array(value))
    return F.aggregate(parts, value, lambda text, part: F.replace(text, part, _replaced(part, key)))


def _replaced(value: Column, key: Column) -> Column:
    country = F.regexp_extract(value, f"^{COUNTRY}", 0)
    parsed = {form: F.when(value.rlike(f"^(?:{pattern})$"), F.try_to_date(value, form)) for form, pattern in DATES.items()}
    day = F.datediff(F.coalesce(*parsed.values()), F.lit("1900-01-01").cast("date"))
    block = DATE_SIDE * DATE_SIDE
    digits = lambda text: F.transform(_characters(F.regexp_replace(text, "[^0-9]", "")), lambda d: d.cast("int"))

    def replaced(kind: Column) -> Column:
        numbers = (
            F.when(kind == "email", F.transform(_characters(F.regexp_replace(F.substring_index(value, "@", 1), "[^0-9A-Za-z]", "")), F.ascii))
            .when(kind == "hex", F.transform(_characters(value), lambda c: F.conv(c, 16, 10).cast("int")))
            .when(kind == "ipv4", F.transform(F.split(value, r"\."), lambda o: o.cast("int")))
            .when(kind == "date", F.array((day % block / DATE_SIDE).cast("int"), (day % DATE_SIDE).cast("int")))
            .when(kind == "phone", digits(F.substring(value, F.length(country) + 1, F.length(value))))
            .when(kind == "national", F.concat(F.slice(digits(value), F.lit(2), F.lit(2)), F.slice(digits(value), F.lit(5), F.lit(6))))
            .otherwise(F.slice(digits(value), F.lit(1), F.size(digits(value)) - 1))
        )
        return let(numbers, lambda old: let(_permuted(old, kind, key), lambda new: written(kind, old, new)))

    def written(kind: Column, old: Column, new: Column) -> Column:
        text = F.transform(new, lambda d: d.cast("string"))
        hexadecimal = F.array_join(F.transform(text, lambda v: F.conv(v, 10, 16)), "")
        date = F.date_add(F.lit("1900-01-01").cast("date"), new[0] * DATE_SIDE + new[1] + (day / block).cast("int") * block)
        written_date = F.coalesce(*[F.when(found.isNotNull(), F.date_format(date, form)) for form, found in parsed.items()], value)
        leading = lambda at: F.substring(F.regexp_replace(value, "[^0-9]", ""), at, 1)
        return (
            F.when(kind == "email", F.concat(_fill(F.substring_index(value, "@", 1), F.transform(new, F.char), "[0-9A-Za-z]"), F.lit("@"), F.substring_index(value, "@", -1)))
            .when(kind == "hex", F.when(value == F.upper(value), hexadecimal).otherwise(F.lower(hexadecimal)))
            .when(kind == "ipv4", F.array_join(text, "."))
            .when(kind == "date", written_date)
            .when(kind == "phone", F.concat(country, _fill(F.substring(value, F.length(country) + 1, F.length(value)), text, "[0-9]")))
            .when(kind == "national", _fill(value, F.concat(F.array(leading(1)), F.slice(text, 1, 2), F.array(leading(4)), F.slice(text, 3, 6)), "[0-9]"))
            .otherwise(_fill(value, F.concat(text, F.array(_check_digit(new).cast("string"))), "[0-9]"))
        )

    return let(_kind(value), replaced)


def _permuted(values: Column, kind: Column, key: Column) -> Column:
    """Permute numbers of one kind; for e-mail, character codes within digits, capitals or small letters."""
    base = lambda v: F.when(kind != "email", 0).when(v < 65, 48).when(v < 97, 65).otherwise(97)
    size = lambda v: (
        F.when(kind == "hex", 16).when(kind == "ipv4", 256).when(kind == "date", DATE_SIDE).when(kind != "email", 10).when(v < 65, 10).otherwise(26)
    )
    moved = permute(F.transform(values, lambda v: v - base(v)), F.transform(values, size), F.concat_ws(":", key, kind))
    return F.zip_with(values, moved, lambda old, new: new + base(old))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in the ``text`` column; all other columns and all other text stay as they are.

    NULL stays NULL. Equal values get equal pseudonyms under one ``key``, also across tables.
    """
    column, secret = F.col(text), F.lit(key)
    found = F.regexp_extract_all(column, F.lit(ANY), F.lit(0))
    between = F.split(column, ANY, -1)
    joined = F.array_join(
        F.zip_with(between, F.transform(found, lambda v: pseudonym(v, secret)), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), ""
    )
    # Most texts have no digit and no @, which one look shows.
    return docs.withColumn(text, F.when(column.rlike("[0-9@]"), joined).otherwise(column))

