"""Secret scan: known forms of credentials, and other strings that pass as random.

Passwords, tokens and keys given by name, cloud access keys and long hex
strings are found by pattern.  A battery of randomness tests looks for the rest.
Each long string whose characters fit an encoding of random bytes is held
against the uniform draw from that encoding's alphabet: by the counts of its
characters (chi-squared), by its runs above and below the middle of the
alphabet, and by the correlation of neighbours.  Identifiers, paths and words
fail at least one test; keys pass.

How many tests a string may fail is not a fixed limit: among all strings of one
encoding and length band, those called ordinary text are chosen so that at most
``miss_rate`` of them are expected to be random (Benjamini-Hochberg).  All steps
are column expressions; only the cut-off of each band reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.llm.spans import find_all, replace_spans
from weekcast.llm.text import beside, read_table, restored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Any long string of the characters that encodings of bytes use.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: Kinds of span in the order in which those of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: The alphabet of each encoding, in its own order, and the form of its strings after ``-_`` became ``+/``.
ENCODINGS = {
    "base16": ("0123456789abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$|^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"),
    "base36": ("0123456789abcdefghijklmnopqrstuvwxyz", r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$"),
    "base62": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
               r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z]+$"),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
               r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[0-9A-Za-z+/]+$"),
}
#: p-values are counted in steps of a twentieth of a power of ten, down to 10**-20.
STEPS, LAST = 20, 400
SPANS = "array<struct<start:long,kind:int,end:long>>"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out a single time, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _tail(z: Column) -> Column:
    """P(|Z| > z) of the standard normal, by the approximation of Abramowitz and Stegun 7.1.26."""
    def tail(x: Column) -> Column:
        t = 1 / (1 + 0.3275911 * x)
        series = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return series * F.exp(-x * x)

    return _once(F.abs(z) / F.lit(2**0.5), tail)


def _battery(string: Column, alphabet: str) -> Column:
    """The p-value of the hypothesis that the string was drawn uniformly from the alphabet."""
    characters = F.split(string, "")
    counts = F.transform(F.array_distinct(characters), lambda c: F.length(string) - F.length(F.replace(string, c, F.lit(""))))
    same = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n.cast("double") * n)
    places = F.transform(characters, lambda c: F.position(c, F.lit(alphabet)) - 1)
    return _once(places, lambda places: _tests(places, same, len(alphabet)))


def _tests(places: Column, same: Column, size: int) -> Column:
    """The p-value from the characters' places in an alphabet of ``size`` and the sum of their squared counts."""
    length = F.size(places)
    uniform = (same * size / length - length - (size - 1)) / F.sqrt(2.0 * (size - 1) * (length - 1) / length)
    pairs = F.zip_with(F.slice(places, F.lit(1), length - 1), F.slice(places, F.lit(2), length - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    turns = F.size(F.filter(pairs, lambda p: (p.a >= size / 2) != (p.b >= size / 2)))
    run = (turns - (length - 1) / 2) / F.sqrt((length - 1) / 4)
    middle, spread = (size - 1) / 2, (size**2 - 1) / 12
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p.a - middle) * (p.b - middle)) / spread / F.sqrt(length - 1)
    upper = _once(uniform, lambda z: F.when(z > 0, _tail(z) / 2).otherwise(F.lit(0.5)))
    return F.least(3 * F.least(upper, _tail(run), _tail(serial)), F.lit(1.0))


def _judged(text: Column) -> Column:
    """Long encoded strings of the text: place, band (encoding and length) and step of the p-value."""
    def judge(found: Column, string: Column) -> Column:
        code, p = F.lit(None).cast("int"), F.lit(None).cast("double")
        for k, (alphabet, form) in reversed(list(enumerate(ENCODINGS.values()))):
            fits = string.rlike(form)
            code = F.when(fits, F.lit(k)).otherwise(code)
            p = F.when(fits, _battery(F.lower(string) if k == 0 else string, alphabet)).otherwise(p)
        band = code * 100 + F.least(F.floor(F.log2(F.length(string) / 20.0) * 2), F.lit(99))
        step = F.least(F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * STEPS), F.lit(LAST))
        return F.struct(found.start.alias("start"), found.end.alias("end"), band.cast("int").alias("band"), step.cast("int").alias("step"))

    return F.filter(F.transform(find_all(text, ENCODED), lambda x: _once(F.translate(x.text, "-_", "+/"), lambda s: judge(x, s))), lambda x: x.band.isNotNull())


def ordinary_from(docs: DataFrame, miss_rate: float) -> dict[int, int]:
    """Per band, the p-value step from which strings count as ordinary text; bands without one are left out."""
    counts = docs.select(F.explode(_judged(F.coalesce("text", F.lit("")))).alias("x")).groupBy("x.band", "x.step").count()
    up_to, band = Window.partitionBy("band").orderBy(F.desc("step")), Window.partitionBy("band")
    ranked = counts.select("band", "step", F.sum("count").over(up_to).alias("rank"), F.sum("count").over(band).alias("all"))
    allowed = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= F.col("rank") * miss_rate / F.col("all")
    return dict(ranked.where(allowed).groupBy("band").agg(F.min("step")).collect())


def with_secrets(docs: DataFrame, miss_rate: float = 0.01) -> DataFrame:
    """``docs`` with ``secrets``, the spans of secrets in ``text``, in place of any such column.

    Each has ``start``, ``kind`` (a place in ``KINDS``) and ``end``, in code
    points, ordered by start and then kind.  Spans of different pattern kinds may
    overlap; random strings are added only where no pattern matched.  Null and
    empty texts have none.  Random strings are judged beside those of the whole
    table, so a text's may change with its company; pattern kinds never do.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    limits = ordinary_from(docs, miss_rate)
    ordinary = F.create_map(*[F.lit(v) for pair in limits.items() for v in pair]) if limits else None

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda x: F.struct(x.start.alias("start"), F.lit(kind).alias("kind"), x.end.alias("end")))

    assigned = F.filter(find_all(text, ASSIGNED), lambda x: F.length(F.regexp_extract(x.text, ASSIGNED, 2)) >= 6)
    known = F.concat(spans(assigned, 0), spans(find_all(text, ACCESS_KEY), 1), spans(find_all(text, HEX), 2))
    docs = docs.withColumn("secrets", known)
    keeps = lambda x: (x.step < F.coalesce(ordinary[x.band], F.lit(LAST + 1)) if limits else F.lit(True)) & ~F.exists(
        "secrets", lambda s: (s.start < x.end) & (x.start < s.end))
    return docs.withColumn("secrets", F.array_sort(F.concat("secrets", spans(F.filter(_judged(text), keeps), 3))).cast(SPANS))


def redact_secrets(docs: DataFrame, by: str = "[SECRET]", miss_rate: float = 0.01) -> DataFrame:
    """The documents, in the columns of ``docs``, with every secret in ``text`` replaced."""
    found = with_secrets(beside(docs), miss_rate)
    text = F.when(F.size("secrets") > 0, replace_spans(F.col("text"), F.col("secrets"), by)).otherwise(F.col("text"))
    return restored(found, docs, text)


def _listed(secrets: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, and of which kind."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("secrets", lambda s: s.kind < 3)), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
