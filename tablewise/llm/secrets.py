"""Secrets in texts: known credential shapes, and other long tokens that pass for random."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.llm.common import let, text_or_empty
from tablewise.workspace import stored

SHAPES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
"""Pattern, the group that holds the secret, and its least length, by kind."""

TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"
"""Long tokens with a digit: what encoded keys look like."""

ALPHABETS = {
    "hex": (r"^[0-9a-f]*[a-f][0-9a-f]*$", "0123456789abcdef", (10, 6)),
    "upper hex": (r"^[0-9A-F]*[A-F][0-9A-F]*$", "0123456789ABCDEF", (10, 6)),
    "base32": (r"^[A-Z2-7]*[A-Z][A-Z2-7]*=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (26, 6)),
    "upper base36": (r"^[0-9A-Z]*[A-Z][0-9A-Z]*=*$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", (10, 26)),
    "base36": (r"^[0-9a-z]*[a-z][0-9a-z]*=*$", "0123456789abcdefghijklmnopqrstuvwxyz", (10, 26)),
    "base64": (
        r"^(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+=*$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        (26, 26, 12),
    ),
}
"""The encodings a token may be in, narrowest first: its shape, its symbols in order of value, and
how many of them are of one kind: capitals, small letters, or digits and signs."""

WRONG_REPORTS = 0.05
"""Accepted share of tokens among the reported ones that are not random."""
STRICTEST, MILDEST = 17, 30
"""Tokens at a probability of 0.02 (10 ** -1.7) or more are never dismissed, those at 0.001 or less always."""
SPAN = "struct<start:int,rank:int,kind:string,end:int>"


def find_shape(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches whose group has ``least`` characters or more.

    Offsets are code points, end exclusive. A match starts where the stretches between
    matches and the earlier matches end.
    """

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(F.char_length(piece["part"]) >= least, F.array_append(state["found"], span))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda s: s["found"])).otherwise(none)


def total(items: Column, of: Callable[[Column], Column]) -> Column:
    """Sum of a function over the items of an array."""
    return F.aggregate(items, F.lit(0.0), lambda s, x: s + of(x).cast("double"))


def randomness_scores(values: Column, kinds: tuple[int, ...]) -> list[Column]:
    """Scores of three tests of symbol values; standard normal if the values are random.

    ``kinds`` are the sizes of the alphabet's kinds of symbols, in order of value. Names in
    program code have too many small letters, and too few changes between kinds.
    """
    size, n, free = sum(kinds), F.size(values), len(kinds) - 1
    ends = [sum(kinds[: k + 1]) for k in range(len(kinds))]
    shares = [k / size for k in kinds]

    def kind(value: Column) -> Column:
        return sum(((value >= end).cast("int") for end in ends[:-1]), F.lit(0))

    def of_kind(k: int) -> Column:
        return F.size(F.filter(values, lambda v: kind(v) == k))

    pairs = F.arrays_zip(F.slice(values, F.lit(1), n - 1).alias("a"), F.slice(values, F.lit(2), n - 1).alias("b"))

    # Uniform alphabet: chi-squared over the kinds of symbols, made normal by its cube root.
    chi = sum((F.pow(of_kind(k) - n * share, 2) / (n * share) for k, share in enumerate(shares)), F.lit(0.0))
    uniform = (F.pow(chi / free, 1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    # Runs: changes from one kind of symbol to another.
    same, thrice = sum(s**2 for s in shares), sum(s**3 for s in shares)
    changes = total(pairs, lambda p: kind(p["a"]) != kind(p["b"]))
    runs = (changes - (n - 1) * (1 - same)) / F.sqrt((n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same**2))
    # Serial correlation of neighbouring values.
    middle, variance = (size - 1) / 2, (size * size - 1) / 12
    serial = total(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle)) / (F.sqrt(n - 1) * variance)
    return [uniform, runs, serial]


def chance(q: Column) -> Column:
    """Probability that the squares of three independent normal scores add up to ``q`` or more."""
    x = F.sqrt(q / 2)
    t = 1 / (1 + 0.3275911 * x)  # complementary error function, by the usual polynomial in t
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return F.least(F.lit(1.0), F.exp(-q / 2) * (tail + F.sqrt(2 * q / math.pi)))


def values_in(symbols: str, token: Column) -> Column:
    """Places of the token's characters in the alphabet, from 0."""
    return F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(symbols)) - 1)


def odds_in(symbols: str, kinds: tuple[int, ...], token: Column) -> Column:
    """Probability that random data in this alphabet looks at least as irregular as the token."""

    def of_values(values: Column) -> Column:
        return let(total(F.array(*randomness_scores(values, kinds)), lambda z: z * z), chance)

    return let(values_in(symbols, token), of_values)


def test_tokens(text: Column, rank: int) -> Column:
    """Long tokens of a text with their length class and the probability of such a token by chance."""
    spans = find_shape(text, TOKEN, 0, 20, rank, "random")

    def tested(span: Column) -> Column:
        return let(F.substring(text, span["start"] + 1, span["end"] - span["start"]), lambda token: judged(span, token))

    def judged(span: Column, token: Column) -> Column:
        odds = F.lit(None).cast("double")
        for shape, symbols, kinds in reversed(ALPHABETS.values()):
            plain = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
            odds = F.when(token.rlike(shape), odds_in(symbols, kinds, plain)).otherwise(odds)
        return F.struct(span.alias("span"), F.floor(F.log2(F.char_length(token)) * 2).cast("int").alias("size"), odds.alias("odds"))

    return F.filter(F.transform(spans, tested), lambda t: t["odds"].isNotNull())


def dismissal_levels(tokens: DataFrame) -> dict[int, int]:
    """Per length class, the tenfold -log10 probability from which tokens count as not random.

    Random tokens have evenly spread probabilities, and others hardly ever one above a half.
    So twice the tokens above a half are the random ones, and what is reported beyond those
    is wrong. The mildest level with at most ``WRONG_REPORTS`` of such tokens counts, else the
    strictest. Classes keep short tokens, which prove little, apart from long ones. The driver
    gets at most 31 counts per class.
    """
    level = F.least(F.lit(MILDEST), F.floor(-10 * F.log10(F.greatest("odds", F.lit(1e-40))))).cast("int")
    counts: dict[int, dict[int, int]] = {}
    for r in tokens.groupBy("size", level.alias("level")).count().collect():
        counts.setdefault(r["size"], {})[r["level"]] = r["count"]

    def below(by_level: dict[int, int], end: int) -> int:
        return sum(n for level_, n in by_level.items() if level_ < end)

    def fits(by_level: dict[int, int], end: int) -> bool:
        reported, random = below(by_level, end), 2 * below(by_level, 3)  # 10 ** -0.3 is a half
        return reported - random * (1 - 10 ** (-end / 10)) <= WRONG_REPORTS * reported

    return {
        size: next((end for end in range(MILDEST, STRICTEST, -1) if fits(by_level, end)), STRICTEST)
        for size, by_level in counts.items()
    }


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of the secrets in every whole text.

    Returns ``id_col``, n_assign, n_access and n_hex (matches of the known shapes),
    base_spans (those matches) and spans (with kind ``random`` added: long tokens outside
    them that the randomness tests cannot tell from random data of their encoding). Spans are
    ordered by start, then kind. Null texts count as empty, repeated rows are all kept, and an
    empty table gives no rows. Long texts are read whole by one task each.
    """
    text = text_or_empty(text_col)
    base = [find_shape(text, *SHAPES[kind], rank, kind) for rank, kind in enumerate(SHAPES)]
    found = stored(
        docs.select(F.col(id_col), F.array_sort(F.concat(*base)).alias("base"), test_tokens(text, len(base)).alias("tokens")),
        "secret-spans",
    )
    levels = dismissal_levels(found.select(F.explode("tokens").alias("t")).select("t.*"))

    def random(token: Column) -> Column:
        dismissed = F.lit(False)
        for size, level in levels.items():
            dismissed = F.when(token["size"] == size, token["odds"] <= 10 ** (-level / 10)).otherwise(dismissed)
        apart = ~F.exists("base", lambda b: (b["start"] < token["span"]["end"]) & (token["span"]["start"] < b["end"]))
        return apart & ~dismissed

    added = F.transform(F.filter("tokens", random), lambda t: t["span"])

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda b: b["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(id_col, *map(count, SHAPES), F.col("base").alias("base_spans"), F.array_sort(F.concat("base", added)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
