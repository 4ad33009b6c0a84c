"""Replace personal data by keyed pseudonyms of the same format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import let

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
ADDRESS = r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\p{L}\p{N}]|\.\d)"
DATE = r"(?<![\p{L}\p{N}/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|(?:[0-3]\d/[01]\d|[01]\d/[0-3]\d)/(?:19|20)\d\d|[0-3]\d\.[01]\d\.(?:19|20)\d\d)(?![\p{L}\p{N}/-])"
OTHER = rf"(?! (?:{ADDRESS}|{DATE}))"
NATIONAL = r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
PHONE = (
    r"(?<![\p{L}\p{N}])\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\p{L}\p{N}])\+(?=[1-9](?:[ .()-]{0,2}\d){7})(?!\d+\.\d+(?![\d.]|[ -]\d))"
    rf"\d{{1,3}}[ .-]?\(?\d{{1,4}}\)?(?:{OTHER}[ .-]?\d{{2,4}}){{2,4}}(?!\d)"
    rf"|(?<![\p{{L}}\p{{N}}.-]){NATIONAL}(?![\p{{L}}\p{{N}}]|[.-]\d)"
)
CARD = (
    r"(?<![\p{L}\p{N}])(?=\d(?:[ -]?\d){12})\d++(?![\p{L}\p{N}])"
    rf"(?:(?! (?:{ADDRESS}|{DATE}|{NATIONAL}(?!\d)))[ -]\d++(?![\p{{L}}\p{{N}}]))*+"
)
IBAN = (
    r"(?<![\p{L}\p{N}])[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,7}(?: (?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?)"
    r"(?![\p{L}\p{N}])"
)
SOCIAL = r"(?<![\p{L}\p{N}.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\p{L}\p{N}]|[.-]\d)"
KINDS = {"email": EMAIL, "phone": PHONE, "address": ADDRESS, "date": DATE, "iban": IBAN, "social": SOCIAL, "card": CARD}
"""Patterns of e-mail addresses, phone numbers, IPv4 addresses, dates, bank accounts (IBAN),
US social security numbers and payment cards.

Phone numbers are international ones after a plus sign, and national ones of 3, 3 and 4 digits
with separators. A card's match is a whole run of numbers, of any length: it may hold further
numbers beside the card, but none of the other kinds. Java's matcher needs stack for every
repetition that it may take back, so unbounded ones are possessive."""

ANY = "|".join(KINDS.values())
ROUNDS = 8
STRIP = 500
CYCLE, CYCLE_START = (21, 487), "1901-01-01"
"""Days in 28 years, as two factors: after 28 years weekdays and leap days recur."""


def permute(value: Column, high: Column | int, low: Column | int, key: str) -> Column:
    """Keyed permutation of the numbers below ``high * low``: a Feistel network on mixed digits.

    Each round adds a keyed hash of one half to the other, modulo the size of that half,
    which can be undone; so different values stay different.
    """
    a, b = (x if isinstance(x, Column) else F.lit(x) for x in (high, low))
    a, b = a.cast("long"), b.cast("long")

    def mixed(i: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(key), i, a, b, half), 256), 1, 15), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(s["l"] + F.pmod(mixed(i, s["r"]), a), a)).otherwise(s["l"]).alias("l"),
            F.when(even, s["r"]).otherwise(F.pmod(s["r"] + F.pmod(mixed(i, s["l"]), b), b)).alias("r"),
        )

    halves = let(value.cast("long"), lambda v: F.struct(F.floor(v / b).cast("long").alias("l"), F.pmod(v, b).alias("r")))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, step, lambda s: s["l"] * b + s["r"])


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second one from the right doubled; a multiple of 10 for valid cards."""
    n = F.char_length(digits)

    def add(s: Column, i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        double = digit * 2
        return s + F.when((n - i) % 2 == 0, digit).otherwise(F.when(double > 9, double - 9).otherwise(double))

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add)


def permute_digits(digits: Column, key: str) -> Column:
    """Keyed permutation of the digit strings of one length (2 to 18)."""
    n = F.char_length(digits)
    low = F.floor(n / 2).cast("int")
    high, low = (F.concat(F.lit("1"), F.repeat(F.lit("0"), x)).cast("long") for x in (n - low, low))
    return F.lpad(permute(digits.cast("long"), high, low, key).cast("string"), n, F.lit("0"))


def refill(shape: Column, digits: Column) -> Column:
    """Put new digits, in order, where ``shape`` has digits; keep everything else."""

    def at(i: Column) -> Column:
        char = F.substr(shape, i, F.lit(1))
        before = F.char_length(F.regexp_replace(F.substr(shape, F.lit(1), i), "[^0-9]", ""))
        return F.when(char.rlike("[0-9]"), F.substr(digits, before, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.char_length(shape)), at), "")


def other_email(found: Column, key: str) -> Column:
    """A keyed user name at a domain reserved for examples."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(found)), 256), 1, 12), F.lit("@example.org"))


def other_phone(found: Column, digits: Column, key: str) -> Column:
    """The same country code and punctuation with the other digits permuted.

    A country code without a separator after it is what stands before the last ten digits.
    """
    marked = F.char_length(F.regexp_extract(found, r"^\+(\d{1,3})[ .(-]", 1))
    code = F.when(marked > 0, marked).otherwise(F.greatest(F.char_length(digits) - 10, F.lit(0)))

    def moved(n: Column) -> Column:
        return F.concat(F.substr(digits, F.lit(1), n), permute_digits(F.substr(digits, n + 1), key))

    return let(let(code, moved), lambda new: refill(found, new))


def other_address(found: Column, key: str) -> Column:
    """Another IPv4 address."""
    whole = F.aggregate(F.split(found, r"\."), F.lit(0).cast("long"), lambda s, o: s * 256 + o.cast("long"))
    places = F.array(*(F.lit(256**i) for i in (3, 2, 1, 0)))

    def octets(moved: Column) -> Column:
        return F.transform(places, lambda p: F.pmod(F.floor(moved / p), F.lit(256)).cast("string"))

    return F.array_join(let(permute(whole, 65536, 65536, key), octets), ".")


def other_card(digits: Column, key: str) -> Column:
    """Another number with a valid check digit."""

    def checked(new: Column) -> Column:
        return F.concat(new, F.pmod(-luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string"))

    return let(let(F.substr(digits, F.lit(1), F.char_length(digits) - 1), lambda p: permute_digits(p, key)), checked)


def other_cards(found: Column, key: str) -> Column:
    """The run of numbers with every valid card in it replaced.

    A card has 13 to 19 digits, starts and ends at separators and has a valid check digit;
    of those with the same start the longest counts. Other numbers of the run stay. The
    run is rebuilt in strips of ``STRIP`` numbers, so a very long one takes time in proportion.
    """

    def of_pieces(pieces: Column) -> Column:
        """``pieces`` are the numbers, each with the separator after it."""

        def step(s: Column, i: Column) -> Column:
            ends = F.sequence(i, F.least(i + 18, F.size(pieces)))
            runs = F.transform(ends, lambda j: F.struct(j.alias("end"), F.array_join(F.slice(pieces, i, j - i + 1), "").alias("shape")))
            runs = F.filter(runs, lambda r: F.char_length(r["shape"]) <= 38)
            runs = F.transform(runs, lambda r: F.struct(r["end"].alias("end"), r["shape"].alias("shape"), F.translate(r["shape"], " -", "").alias("digits")))
            cards = F.filter(runs, lambda r: r["digits"].rlike("^[0-9]{13,19}$") & (luhn_sum(r["digits"]) % 10 == 0))

            def longest(c: Column) -> Column:
                new = F.when(c.isNull(), F.element_at(pieces, i)).otherwise(refill(c["shape"], other_card(c["digits"], key)))
                return F.struct(F.concat(s["text"], new).alias("text"), F.coalesce(c["end"], i).alias("end"))

            return F.when(i <= s["end"], s).otherwise(let(F.try_element_at(cards, F.lit(-1)), longest))

        def strip(s: Column, first: Column) -> Column:
            start = F.struct(F.lit("").alias("text"), s["end"].alias("end"))
            done = F.aggregate(F.sequence(first, F.least(first + (STRIP - 1), F.size(pieces))), start, step)
            return let(done, lambda d: F.struct(F.array_append(s["texts"], d["text"]).alias("texts"), d["end"].alias("end")))

        start = F.struct(F.array().cast("array<string>").alias("texts"), F.lit(0).alias("end"))
        firsts = F.sequence(F.lit(1), F.size(pieces), F.lit(STRIP))
        return F.aggregate(firsts, start, strip, lambda s: F.array_join(s["texts"], ""))

    return let(F.split(found, "(?<=[ -])"), of_pieces)


def remainder_97(account: Column) -> Column:
    """An account number without blanks, country and check digits moved behind and letters read as 10 to 35, modulo 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def add(s: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), s * 10 + F.ascii(c) - 48).otherwise(s * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda s, c: F.when(c == "", s).otherwise(add(s, c)))


def other_iban(found: Column, key: str) -> Column:
    """The same country, bank letters and spacing with up to 18 last digits permuted and valid check digits.

    What stands behind a shorter valid number stays. Null if no part from the start is valid.
    """

    def of_groups(groups: Column) -> Column:
        starts = F.transform(F.sequence(F.lit(1), F.size(groups)), lambda j: F.array_join(F.slice(groups, 1, j), " "))
        valid = F.filter(starts, lambda a: (F.char_length(F.translate(a, " ", "")) >= 15) & (remainder_97(F.translate(a, " ", "")) == 1))
        return let(F.try_element_at(valid, F.lit(-1)), replaced)

    def replaced(account: Column) -> Column:
        digits = F.regexp_replace(F.substr(account, F.lit(5)), "[^0-9]", "")
        kept = F.greatest(F.char_length(digits) - 18, F.lit(0))
        moved = let(digits, lambda d: F.concat(F.substr(d, F.lit(1), kept), permute_digits(F.substr(d, kept + 1), key)))
        body = refill(F.substr(account, F.lit(5)), moved)
        country = F.substr(account, F.lit(1), F.lit(2))

        def checked(b: Column) -> Column:
            check = 98 - remainder_97(F.concat(country, F.lit("00"), F.translate(b, " ", "")))
            return F.concat(country, F.lpad(check.cast("string"), 2, "0"), b, F.substr(found, F.char_length(account) + 1))

        return F.when(F.char_length(digits) > 1, let(body, checked))

    return let(F.split(found, " "), of_groups)


def other_social(digits: Column, key: str) -> Column:
    """Another valid social security number: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area, group, serial = (F.substr(digits, F.lit(a), F.lit(n)).cast("long") for a, n in ((1, 3), (4, 2), (6, 4)))
    whole = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(moved: Column) -> Column:
        rest = F.floor(moved / 9999)
        area = F.floor(rest / 99) + 1
        parts = ((area + F.when(area >= 666, 1).otherwise(0), 3), (rest % 99 + 1, 2), (moved % 9999 + 1, 4))
        return F.concat_ws("-", *(F.lpad(p.cast("string"), n, "0") for p, n in parts))

    return let(permute(whole, 898 * 99, 9999, key), written)


def other_date(found: Column, pattern: str, key: str) -> Column:
    """Another day of the same 28 years, written the same way; the same text if it is no date."""
    start, cycle = F.lit(CYCLE_START).cast("date"), CYCLE[0] * CYCLE[1]

    def moved(since: Column) -> Column:
        day = F.floor(since / cycle) * cycle + permute(F.pmod(since, F.lit(cycle)), *CYCLE, key)
        return F.date_format(F.date_add(start, day.cast("int")), pattern)

    return F.coalesce(let(F.datediff(F.try_to_date(found, pattern), start), moved), found)


def pseudonym(found: Column, key: str) -> Column:
    """The replacement for one match of ``ANY``; the match itself if it proves invalid."""

    def by_kind(digits: Column) -> Column:
        return (
            F.when(found.contains("@"), other_email(found, key))
            .when(found.startswith("+") | found.rlike(f"^{NATIONAL}$"), other_phone(found, digits, key))
            .when(found.rlike(r"^\d+\.\d+\.\d+\.\d+$"), other_address(found, key))
            .when(found.rlike(r"^\d{4}-\d\d-\d\d$"), other_date(found, "yyyy-MM-dd", key))
            .when(found.rlike(r"^\d\d/[01]\d/\d{4}$") & (F.substr(found, F.lit(4), F.lit(2)) <= "12"), other_date(found, "dd/MM/yyyy", key))
            .when(found.rlike(r"^\d\d/\d\d/\d{4}$"), other_date(found, "MM/dd/yyyy", key))
            .when(found.rlike(r"^\d\d\.\d\d\.\d{4}$"), other_date(found, "dd.MM.yyyy", key))
            .when(found.rlike(r"^\d{3}-\d\d-\d{4}$"), other_social(digits, key))
            .otherwise(F.coalesce(F.when(found.rlike("^[A-Z]"), other_iban(found, key)), other_cards(found, key)))
        )

    return let(F.regexp_replace(found, "[^0-9]", ""), by_kind)


def replace_private(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in every text and add n_private, the number of places replaced.

    E-mail addresses get a keyed name; phone numbers, IPv4 addresses, valid dates, social
    security numbers, and bank accounts and payment cards with valid check digits are
    permuted within their format by ``key``, so equal values stay equal across documents and
    different ones stay different. Cards side by side count as one place. Everything else in
    the text stays as it is. Null texts stay null with 0 replacements, repeated rows are all
    kept, an empty table gives no rows, and an existing column n_private is replaced. Texts of
    any length are read whole, also one long run of digits.
    """
    text = F.col(text_col)
    parts = F.arrays_zip(
        F.split(text, ANY, -1).alias("gap"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found")
    )
    renamed = F.transform(
        parts, lambda p: F.struct(p["gap"].alias("gap"), p["found"].alias("found"), pseudonym(p["found"], key).alias("new"))
    )
    marked = docs.drop("n_private").withColumn("_parts", F.when(text.rlike(ANY), renamed))
    joined = F.array_join(F.flatten(F.transform("_parts", lambda p: F.array(p["gap"], F.coalesce(p["new"], F.lit(""))))), "")
    changed = F.size(F.filter("_parts", lambda p: p["new"] != p["found"]))
    return marked.withColumns(
        {
            text_col: F.when(F.col("_parts").isNull(), text).otherwise(joined),
            "n_private": F.when(F.col("_parts").isNull(), 0).otherwise(changed).cast("long"),
        }
    ).drop("_parts")
