"""Near-duplicate groups by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles. Two texts are linked when their fingerprints differ in at most
two bits.

To find such pairs without comparing all, a fingerprint is cut into three
segments. Two wrong bits leave one segment intact, and of the other two at
least one has at most one wrong bit. So each of three keys joins one exact
segment with one that tolerates a wrong bit. Tolerance comes from the
perfect Golay code of 23 bits: every segment lies within three bits of
exactly one codeword, and a neighbour one bit away has either the same
codeword or one four bits off. Looking a segment up under its own codeword
and those at distance four therefore finds all neighbours; the distance of
each candidate pair is then checked.

A key that very many fingerprints share would still mean many pairs. Its
fingerprints are linked another exact way: two fingerprints differ in at
most two bits exactly if some 64-bit number is within one bit of both, and
at most 65 fingerprints are that near to one number.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tubelens.llm.common import map_texts, read_documents, ship_package
from tubelens.llm.components import connected_components
from tubelens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Bits of the three segments, and which (tolerant, exact) pairs make the keys.
SEGMENTS = (22, 21, 21)
KEYS = ((0, 2), (2, 1), (1, 0))
CODE_BITS = 23
GENERATOR = 0b110001110101
# Keys with more fingerprints than this are linked through common neighbours.
CROWDED = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 if it has no word.

    A-Z are lower-cased. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()  # bytes: exactly A-Z, and the six ASCII spaces
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        rows = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _fingerprints(batches, shingle_words):
    for texts in batches:
        yield [[fingerprint(t, shingle_words) for t in texts]]


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word, as a polynomial over two elements, by the generator."""
    rest = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GENERATOR << (bit - 11))
    return rest


@lru_cache(maxsize=1)
def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """Per syndrome: the error of at most three bits, and the errors of four (-1: none).

    Only errors of three bits have companions of four that matter here.
    """
    near = np.zeros(1 << 11, np.int64)
    far = np.full((1 << 11, 5), -1, np.int64)
    filled = np.zeros(1 << 11, np.int64)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(CODE_BITS), weight)], np.int64)
        for error, syndrome in zip(errors, _syndrome(errors)):
            if weight < 4:
                near[syndrome] = error
            elif bin(near[syndrome]).count("1") == 3:
                far[syndrome, filled[syndrome]] = error
                filled[syndrome] += 1
    return near, far


def golay_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword index of each value, and the indices four bits away (-1: none)."""
    near, far = _error_patterns()
    syndrome = _syndrome(values)
    companions = far[syndrome]
    return ((values ^ near[syndrome]) >> 11,
            np.where(companions < 0, -1, (values[:, None] ^ companions) >> 11))


def lookup_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of each fingerprint: positions, keys, and whether it is filed under that key."""
    unsigned = fingerprints.view(np.uint64)
    parts, shift = [], 0
    for bits in SEGMENTS:
        parts.append(((unsigned >> np.uint64(shift)) & np.uint64((1 << bits) - 1)).astype(np.int64))
        shift += bits
    at, keys, filed = [], [], []
    everyone = np.arange(len(fingerprints))
    for table, (tolerant, exact) in enumerate(KEYS):
        own, others = golay_keys(parts[tolerant])
        base = (table << 34) | (parts[exact] << 12)
        at.append(everyone)
        keys.append(base | own)
        filed.append(np.ones(len(own), bool))
        who, which = np.nonzero(others >= 0)
        at.append(who)
        keys.append(base[who] | others[who, which])
        filed.append(np.zeros(len(who), bool))
    return np.concatenate(at), np.concatenate(keys), np.concatenate(filed)


def _file_keys(batches):
    for batch in batches:
        values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        at, keys, filed = lookup_keys(values)
        yield pa.RecordBatch.from_arrays([pa.array(values[at]), pa.array(keys), pa.array(filed)],
                                         names=["fp", "key", "filed"])


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most two bits apart.

    ``distinct`` has one column, ``fp``, without repeats.
    """
    ship_package(distinct.sparkSession)
    rows = materialize(distinct.mapInArrow(_file_keys, "fp long, key long, filed boolean"), "keys")
    filed = rows.where("filed").select(F.col("fp").alias("other"), "key")
    crowded = materialize(filed.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
    pairs = (rows.join(filed.join(crowded, "key", "left_anti"), "key").where("fp <> other")
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= MAX_BITS)
             .select(F.col("fp").alias("a"), F.col("other").alias("b")))
    members = rows.join(crowded, "key", "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    near = members.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    groups = near.groupBy("middle").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)  # at most 65
    stars = groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a <> b")
    return pairs.union(stars)


def group_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The near-duplicate group of every row.

    Returns ``doc_id``, ``text_key`` (a hash of the text, which with the id
    names the row), ``fp``, ``group`` (the least fingerprint reachable) and
    ``component_id`` (the least id in the group; null if no member has one).
    Texts without words, null ones included, have fingerprint 0 and are
    linked like any other. Repeated rows stay.
    """
    narrow = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                       F.xxhash64(F.col(f"`{text}`")).alias("text_key"))
    prints = materialize(
        map_texts(narrow, F.col("text"), ["doc_id", "text_key"], [StructField("fp", LongType())],
                  lambda batches: _fingerprints(batches, shingle_words)).select("row.*", "fp"), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct")
    roots = connected_components(link_fingerprints(distinct.select("fp")))
    grouped = materialize(distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("group"), "first"), "grouped")
    least = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.select("fp", "group").join(least, "group"), "fp").select(
        "doc_id", "text_key", "fp", "group", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = group_near_duplicates(read_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
