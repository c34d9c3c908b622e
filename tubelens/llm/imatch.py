"""I-Match document fingerprints over several randomised lexicons, in Spark expressions only.

A text is reduced to its distinct terms within a band of document
frequency: neither so common that they say nothing nor so rare that a typo
decides. The sorted terms that belong to a lexicon are hashed to one slot of
the fingerprint. Lexicons are random subsets of the band, of several
densities, so an edit changes only the slots whose lexicon holds a changed
term, and texts of any length have slots that a small edit leaves alone.

Terms within the band are few by construction: a term in at least the
share ``LEAST_SHARE`` of all documents leaves room for no more than the mean
number of distinct terms over that share, whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelens.session import materialize

LEAST_SHARE = 0.001
MOST_SHARE = 0.1
# A text with fewer terms in the band is known by all its terms.
FEWEST_TERMS = 4
# Each division deals the band's terms at random to so many lexicons, of which the first ones are used.
DIVISIONS = (16, 16, 64, 64, 256, 256)
LEXICONS_PER_DIVISION = 12
# Between two terms, as a pattern in SQL text; and the number that stands for a term.
NO_TERM = r"[^\\p{L}\\p{N}]+"
CODE = "hash(term) & 2147483647"


def distinct_terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits; always with the empty term."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), r"[^\p{L}\p{N}]+")))


def frequency_band(df: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Terms whose share of documents lies within the band, as ``term`` and a number ``code``.

    The empty term is added without a code: it keeps texts that have no
    term in the band. Null texts count as empty documents.
    """
    terms = df.select(F.explode(distinct_terms(F.coalesce(F.col(f"`{text}`"), F.lit("")))).alias("term"))
    counts = materialize(terms.groupBy("term").agg(F.count(F.lit(1)).alias("docs")), "terms")
    total = counts.where("term = ''").select(F.col("docs").alias("total"))  # every document has the empty term
    band = counts.join(F.broadcast(total)).where(
        (F.col("term") != "") & F.col("docs").between(least * F.col("total"), F.greatest(F.lit(1.0), most * F.col("total"))))
    return materialize(band.select("term", F.expr(CODE).alias("code")).unionByName(
        total.select(F.lit("").alias("term"), F.lit(None).cast("int").alias("code"))), "band")


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _filed_terms(codes: Column) -> Column:
    """All terms under each lexicon that holds them, sorted, with a mark before every lexicon's terms."""

    def terms_of(division: int, parts: int, first: int) -> Column:
        def part(code: Column) -> Column:
            return F.pmod(F.hash(code, F.lit(division)), F.lit(parts))

        return F.transform(F.filter(codes, lambda code: part(code) < LEXICONS_PER_DIVISION),
                           lambda code: F.shiftleft((part(code) + first).cast("long"), 32) + code)

    filed = [terms_of(i, parts, i * LEXICONS_PER_DIVISION) for i, parts in enumerate(DIVISIONS)]
    return F.sort_array(F.concat(_marks(), *filed))


def _marks() -> Column:
    return F.array(*[F.lit(i << 32).cast("long") for i in range(len(DIVISIONS) * LEXICONS_PER_DIVISION + 1)])


def _slots(filed: Column) -> Column:
    """One short hash per lexicon over its sorted terms; ``-`` where it has none of them."""

    def short_hash(terms: Column) -> Column:
        number = F.pmod(F.xxhash64(terms), F.lit(1 << 24))
        return F.when(F.size(terms) == 0, F.lit("-")).otherwise(F.lpad(F.lower(F.hex(number)), 6, "0"))

    def hashes(starts: Column) -> Column:
        lexicons = F.array(*[F.lit(i) for i in range(len(DIVISIONS) * LEXICONS_PER_DIVISION)])
        return F.transform(lexicons, lambda i: _with(
            F.slice(filed, starts[i] + 1, starts[i + 1] - starts[i] - 1), short_hash))

    return _with(F.transform(_marks(), lambda mark: F.array_position(filed, mark).cast("int")), hashes)


def fingerprint_texts(df: DataFrame, band: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """The fingerprint of every text, as ``row`` (the ``keep`` columns, by default all) and ``fingerprint``.

    Equal texts have equal fingerprints. A text with too few terms in the
    band, as in a language that few documents use, fills its slots from all
    its terms. One without any term, such as a null or empty text, is known
    by the hash of its whole text.
    The band becomes a set inside the expression (its size is bounded by its
    least share, see above), so texts are not shuffled.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    known = ", ".join(str(r["code"]) for r in band.where("code IS NOT NULL").select("code").distinct().collect())
    named = df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"), value.alias("text"))
    codes = F.expr(f"""transform(array(transform(split(lower(text), '{NO_TERM}'), term -> {CODE})), every ->
        transform(array(array_distinct(filter(every, code -> code IN ({known or "NULL"})))), own ->
            if(size(own) >= {FEWEST_TERMS}, own,
               array_distinct(array_remove(every, {CODE.replace("term", "''")}))))[0])[0]""")
    slots = _with(codes, lambda own: F.when(F.size(own) > 0, F.array_join(_with(_filed_terms(own), _slots), " ")))
    return named.select("row", F.coalesce(slots, F.concat(F.lit("="), F.hex(F.xxhash64("text")))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal slots among those that either fingerprint fills; 1 for equal fingerprints."""
    pairs = F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b"))
    filled = F.size(F.filter(pairs, lambda p: (p["a"] != "-") | (p["b"] != "-")))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != "-")))
    return F.when(one == other, F.lit(1.0)).when(filled > 0, equal / filled).otherwise(0.0)
