"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds the majority of each bit over the hashes of a text's
shingles, so similar texts differ in few bits.  Close fingerprints are found by
the pigeonhole principle: of a few blocks more than the allowed number of
differing bits, a close pair has two in common, so only fingerprints with two
equal blocks are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.storage import carrying, written
from cairn.llm.words import SPACED, Words, column_words

HASH_SEED = 42
BITS = 64
#: Fingerprints with two equal blocks are compared one by one up to this many, and through shared neighbours beyond.
CROWD = 48

#: For each byte value its bits, one in each byte of a 64-bit number.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each document its fingerprint and the group of near copies it belongs to.

    Takes rows with ``doc_id`` (an integer) and ``text``; returns doc_id, the
    columns named in keep, fingerprint (a 64-bit integer), component (a
    fingerprint that stands for the group) and component_id: the smallest doc_id
    that can be reached over pairs of fingerprints with at most max_bits (0 to
    3) differing bits.

    A text of fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0 and is linked like any other.  Repeated
    rows each get the same result.  Rows without an id join a group but never
    name it; a group of only such rows has no component_id.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits has to be 0, 1, 2 or 3")
    prints = written(fingerprints(documents, shingle, keep), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(_close_pairs(classes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = classes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = written(grouped.join(names, "component").select("fingerprint", "component", "component_id"), "named")  # so that a frequent fingerprint can be split
    return prints.join(named, "fingerprint").select("doc_id", *keep, "fingerprint", "component", "component_id")


def fingerprints(documents: DataFrame, shingle: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, the columns named in keep and fingerprint of each row; A-Z count as lower case."""
    rows = documents.select(F.col("doc_id").cast("long"), *keep, "text")

    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in column_words(batch.column("text"), SPACED, lower=True):
                yield pa.RecordBatch.from_pydict({name: words.spread(batch.column(name)) for name in ("doc_id", *keep)} | {"fingerprint": _fingerprints(words, shingle)})

    return rows.mapInArrow(printed, carrying(rows, ["doc_id", *keep], "fingerprint long"))


def _fingerprints(words: Words, shingle: int) -> np.ndarray:
    spaced, starts, ends = words.joined()
    first = words.window_starts(shingle)
    last = first + shingle - 1
    short = (words.counts > 0) & (words.counts < shingle)
    first = np.concatenate([first, words.bounds[:-1][short]])
    last = np.concatenate([last, words.bounds[1:][short] - 1])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(spaced[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), dtype=np.uint64, count=len(first))
    return _majorities(hashes, words.rows[first], len(words.counts)).view(np.int64)


def _majorities(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """For each row the bits that are set in over half of its hashes."""
    result = np.zeros(n_rows, dtype=np.uint64)
    if not len(hashes):
        return result
    begins = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    totals = np.diff(np.append(begins, len(rows)))
    # bytes count up to 255, so longer rows are added up in runs
    place = np.arange(len(rows)) - np.repeat(begins, totals)
    runs = np.flatnonzero(place % 255 == 0)
    row_runs = np.searchsorted(runs, begins)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    set_bits = np.empty((len(begins), BITS), dtype=np.uint8)
    for k in range(8):
        sums = np.add.reduceat(_LANES[octets[:, k]], runs).view(np.uint8).reshape(-1, 8)
        set_bits[:, 8 * k : 8 * k + 8] = 2 * np.add.reduceat(sums.astype(np.int64), row_runs, axis=0) > totals[:, None]
    result[rows[begins]] = np.packbits(set_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return result


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def block_masks(max_bits: int) -> list[int]:
    """Each pair of max_bits + 2 blocks of a fingerprint, as a signed 64-bit mask."""
    edges = [BITS * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _close_pairs(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links a and b that connect all fingerprints which differ in max_bits or fewer."""
    keys = F.array(*[F.struct(F.lit(k).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")) for k, mask in enumerate(block_masks(max_bits))])
    keyed = classes.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.blocks", "key.value")
    crowds = keyed.groupBy("blocks", "value").agg(F.count("*").alias("members")).where("members > 1")
    keyed = written(keyed.join(written(crowds, "crowds"), ["blocks", "value"]), "blocks")
    few = keyed.where(F.col("members") <= CROWD)
    other = few.select("blocks", "value", F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    compared = few.join(other, ["blocks", "value"]).where((F.col("fingerprint") < F.col("other")) & near).select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))
    return compared.unionByName(_through_neighbours(keyed.where(F.col("members") > CROWD).select("fingerprint").distinct(), max_bits))


def _through_neighbours(crowded: DataFrame, max_bits: int) -> DataFrame:
    """The same links in a number that grows with the fingerprints, not with their pairs.

    Two fingerprints are close exactly if some value lies within half the
    distance of both (for an odd distance, up to one more bit).  Few
    fingerprints lie so near to one value, which bounds every group here.
    """
    bits = [F.lit(_signed(1 << k)) for k in range(BITS)]
    values = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(bit) for bit in bits]) if max_bits >= 2 else F.array("fingerprint")
    around = crowded.select("fingerprint", F.explode(values).alias("value")).withColumn("free", F.lit(-1))
    if max_bits % 2:
        freed = F.array(*[F.struct(F.lit(k).alias("free"), F.col("value").bitwiseAND(F.bitwise_not(bit)).alias("value")) for k, bit in enumerate(bits)])
        around = around.select("fingerprint", F.explode(freed).alias("at")).select("fingerprint", "at.free", "at.value").distinct()
    groups = around.groupBy("free", "value").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    return groups.select("a", F.explode("members").alias("b")).where("a < b").distinct()
