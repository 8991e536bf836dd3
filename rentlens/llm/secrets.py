"""Find secrets in texts with Spark's built-in functions alone.

Fixed patterns find assignments to names such as password, access keys and long
hexadecimal strings. Secrets without such a shape are found by comparing two
character Markov models, one of random strings and one of ordinary identifiers:
a long token is a secret when the first explains it much better than the second.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ("password", "passwd", "secret", "token", "api_key", "apikey")
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LONG = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
MARGIN = 12.0  # how much likelier, as a logarithm, a secret is as a random string
MASK = "[secret]"


_NONE = "cast(array() as array<struct<start:int,end:int,found:string>>)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once even where use reads it for each element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _totals_before(numbers: Column) -> Column:
    """For each number the sum of those before it: sums of blocks first, so that no element rereads all others."""
    def by_block(x: Column, width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / width)), lambda b: _total(F.slice(x, (b * width + 1).cast("int"), width)))
        starts = _let(blocks, lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, 1, b))))
        return _let(starts, lambda at: F.transform(x, lambda _, i: F.get(at, F.floor(i / width).cast("int")) + _total(F.slice(x, i - i % width + 1, i % width))))

    return _let(numbers, lambda x: _let(F.ceil(F.sqrt(F.size(x) + F.lit(1))).cast("int"), lambda width: by_block(x, width)))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Spans of a pattern's leftmost matches: array<struct<start, end, found>>, found being a group's text."""
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)  # one more than there are matches
    steps = F.zip_with(gaps, sizes, lambda gap, size: gap + F.coalesce(size, F.lit(0)))
    parts = F.arrays_zip(_totals_before(steps).alias("at"), gaps.alias("gap"), sizes.alias("size"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"))
    return F.transform(
        F.filter(parts, lambda x: x["size"].isNotNull()),
        lambda x: F.struct((x["at"] + x["gap"]).alias("start"), (x["at"] + x["gap"] + x["size"]).alias("end"), x["found"].alias("found")),
    )


def with_pattern_spans(docs: DataFrame) -> DataFrame:
    """Add the spans of each fixed pattern as columns assign, access and hex."""
    text = F.col("text")
    small = F.lower(text)
    named = small.contains(NAMES[0])
    for name in NAMES[1:]:
        named = named | small.contains(name)
    return docs.select(
        "*",
        F.when(named, F.filter(_matches(text, ASSIGN, group=1), lambda x: F.length(x["found"]) >= 12)).otherwise(F.expr(_NONE)).alias("assign"),
        F.when(text.contains("AKIA"), _matches(text, ACCESS)).otherwise(F.expr(_NONE)).alias("access"),
        F.when(text.rlike(HEX), _matches(text, HEX)).otherwise(F.expr(_NONE)).alias("hex"),
    )


def labelled_samples(docs: DataFrame, most: int = 20_000) -> DataFrame:
    """Random strings and ordinary identifiers of the documents: rows (token, random).

    The values that the fixed patterns find are random; words of eight or more
    letters are ordinary. They come from about `most` documents, or from all if there
    are fewer, chosen by a hash of doc_id and text. The texts stay where they are read.
    """
    share = min(1.0, most / max(docs.count(), 1))
    chosen = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("doc_id").alias("doc_id"))
    if share < 1:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000))
    spans = F.transform(F.concat("assign", "access", "hex"), lambda x: F.struct(x["found"].alias("token"), F.lit(True).alias("random")))
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0)), lambda x: F.struct(x.alias("token"), F.lit(False).alias("random")))
    return with_pattern_spans(chosen.select("text")).select(F.inline(F.concat(spans, words)))


def fit_random_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of neighbouring characters, random over ordinary.

    samples has token and random. The result has a value for each pair of ALPHABET,
    row by row; a pair counts one occurrence more than was seen.
    """
    size = len(ALPHABET)
    letters = F.split("token", "")
    pairs = samples.select("random", F.explode(F.zip_with(letters, F.slice(letters, 2, F.length("token")), lambda x, y: F.concat(x, y))).alias("pair"))
    known = pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    rows = known.groupBy("random", "pair").count().collect()  # at most two for each pair of ALPHABET
    seen = {kind: [[1.0] * size for _ in ALPHABET] for kind in (True, False)}
    for row in rows:
        seen[row["random"]][ALPHABET.index(row["pair"][0])][ALPHABET.index(row["pair"][1])] += row["count"]
    chance = {kind: [[math.log(n / sum(line)) for n in line] for line in table] for kind, table in seen.items()}
    return [r - o for a, b in zip(chance[True], chance[False]) for r, o in zip(a, b)]


def _likelihood_ratio(token: Column, model: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")

    def step(seen: Column, letter: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), letter)
        ratio = F.when(seen["last"] > 0, F.element_at(table, (seen["last"] - 1) * len(ALPHABET) + place)).otherwise(0.0)
        return F.struct(place.alias("last"), (seen["total"] + ratio).alias("total"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(token, ""), start, step, lambda seen: seen["total"])


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """Add secrets, array<struct<start, kind, end>>, to the documents.

    Positions count characters from 0, end exclusive. kind is a place in KINDS.
    Spans are in order of start, then kind. A random token is left out if the spans of
    the fixed patterns cover all of it. A null text has none. An earlier column secrets
    is replaced; others may have any name.
    """
    found = with_pattern_spans(docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")))
    fixed = F.array_sort(F.concat("assign", "access", "hex"))
    long = F.filter(_matches(F.col("text"), LONG), lambda x: _likelihood_ratio(x["found"], model) > MARGIN)

    def uncovered(x: Column, spans: Column) -> Column:
        reached = F.aggregate(spans, x["start"], lambda at, y: F.when(y["start"] <= at, F.greatest(at, y["end"])).otherwise(at))
        return ~x["found"].rlike("^[0-9a-f]+$") & (reached < x["end"])  # the first test alone settles long dumps of hexadecimal lines

    random = _let(fixed, lambda spans: F.filter(long, lambda x: uncovered(x, spans)))
    found = found.withColumn("random", F.when(F.col("text").rlike(LONG), random).otherwise(F.expr(_NONE)))

    def numbered(k: int) -> Column:
        return F.transform(KINDS[k], lambda x: F.struct(x["start"].alias("start"), F.lit(k).alias("kind"), x["end"].alias("end")))

    spans = F.array_sort(F.concat(*[numbered(k) for k in range(len(KINDS))]))
    return found.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "secrets"], spans.alias("secrets"))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with each secret, or run of overlapping ones, replaced by MASK."""
    cut = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, x: F.struct(
            F.concat(acc["done"], F.when(x["start"] >= acc["at"], F.concat(F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit(MASK))).otherwise("")).alias("done"),
            F.greatest(acc["at"], x["end"]).alias("at"),
        ),
        lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, cut).otherwise(text)
