"""Near-duplicate documents by SimHash fingerprints.

Texts whose word sequences are alike get 64-bit fingerprints that differ in few bits.
Fingerprints are split into more blocks than bits may differ, so close pairs agree in
some of the blocks whole: they meet in a join on those blocks, and their distance in bits
is then verified.

A group of documents made from one template crowds many fingerprints onto one block
value, and comparing all of them would grow with the square of the group.  Fingerprints
in crowded blocks meet in another way, which is exact as well: two of them differ in at
most two bits just if flipping at most one bit of each can give the same value, so each
is sent to its 65 values with at most one flipped bit.
"""
from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.llm.batches import with_text_columns
from voltlake.llm.components import components
from voltlake.operators.joins import salted_join
from voltlake.session import cut_lineage

#: The seed of the shingles' hashes.
SEED = 42
#: Fingerprints that share a block value are compared pair by pair up to this number.
CROWD = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of a text: each bit is the majority of that bit in the hashes of its word shingles.

    A to Z count as lower case, and words are what ASCII white space separates.  A text with
    fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    whole = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i:j], SEED) for i, j in zip(starts[:len(words) - whole].tolist(), ends[whole:].tolist())]
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at:at + 65_536], "<u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Adds ``fingerprint``, the 64 bits as a signed number, to ``docs``; a column of that name is replaced."""
    def make(texts: list) -> dict:
        found = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
        return {"fingerprint": pa.array(found.view(np.int64))}

    return with_text_columns(docs, "fingerprint bigint", make)


def _block_masks(distance: int) -> list[int]:
    """The choices of blocks in which fingerprints within a distance agree for at least one choice.

    There are two blocks more than bits may differ, so that two whole blocks of each pair
    agree; with one block, a large corpus would give too many chance pairs.
    """
    count = distance + 2
    cuts = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within a distance of each other.

    ``prints`` has distinct values in ``fingerprint``.  Fingerprints from crowded blocks are
    linked through the smallest one that they meet, not pair by pair.
    """
    if not 0 <= distance <= 2:
        raise ValueError("fingerprints in crowded blocks are only found at up to 2 bits")
    masks = [F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
             for i, m in enumerate(_block_masks(distance))]
    keyed = prints.select("fingerprint", F.explode(F.array(*masks)).alias("block"))
    shared = keyed.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    members = cut_lineage(keyed.join(shared, "block").select("fingerprint", "block", "members"))

    few = members.where(F.col("members") <= CROWD)
    other = few.select("block", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= distance
    pairs = few.join(other, "block").where((F.col("fingerprint") < F.col("b")) & near)

    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64 if distance else 0)])
    meeting = (members.where(F.col("members") > CROWD).select("fingerprint").distinct()
               .select("fingerprint", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value")))
    met = meeting.groupBy("value").agg(F.collect_list("fingerprint").alias("found"))  # 65 values at most
    if distance == 2:  # all that meet are close to each other
        hung = met.select(F.array_min("found").alias("a"), F.explode("found").alias("b"))
    else:  # all that meet are close to the value itself
        hung = met.where(F.array_contains("found", F.col("value"))).select(
            F.col("value").alias("a"), F.explode("found").alias("b"))
    return pairs.select(F.col("fingerprint").alias("a"), "b").union(hung.where("a != b")).distinct()


def _grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Each row's id and text hash, its fingerprint and the smallest fingerprint that it is linked to."""
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = cut_lineage(add_fingerprints(keyed, shingle).select("doc_id", "text_hash", "fingerprint"))
    classes = prints.select("fingerprint").distinct()
    linked = components(close_links(classes, distance)).select(F.col("node").alias("fingerprint"), "component")
    named = salted_join(prints, linked, "fingerprint", "left", salt_by=["doc_id", "text_hash"])  # copies share one
    return named.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Groups documents whose fingerprints are linked at up to ``distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the smallest
    ``doc_id`` that can be reached over links, for each row of ``docs``.  Texts without words
    have fingerprint 0 and are linked like any other.  Rows without an id get the group of
    their fingerprint; a group in which no row has an id has a null ``component_id``.
    """
    grouped = _grouped(docs, shingle, distance)
    firsts = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return salted_join(grouped, firsts, "component", "left", salt_by=["doc_id", "text_hash"]).select(
        "doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows without an id go if another one of their group has one.  Of equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = _grouped(docs, shingle, distance).groupBy("component").agg(F.min(row).alias("first")).select(
        F.struct("first.doc_id", "first.text_hash").alias("__row"))
    keyed = docs.withColumn("__row", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    return keyed.join(firsts, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
