"""Near-duplicate documents by one-permutation MinHash, confirmed on the full shingle sets.

1. Every text becomes its set of word shingles. Documents with equal sets form one class and
   go on as one representative.
2. One hash of each shingle fills `BINS` bins with their minima; an empty bin borrows from the
   first filled one in its own fixed random order (optimal densification). Four bins make a band,
   and documents that share a band share a bucket.
3. Each bucket has a hub: the member that shares most buckets with others. Every member is
   compared in full with its hubs only. Links make connected components.
4. Two members of a bucket that lie in different components can only be linked if they share
   enough shingles that their hub lacks, or both hold nearly all they have in common with it.
   Shingles that few members hold are looked at first, so texts that merely resemble the same
   large group do not meet. The pairs that remain are compared by how they differ from the hub,
   which gives their exact similarity.

Pairs below the threshold are never linked. A pair at a similarity of 0.8 is missed with a
chance of about 1e-7: by sharing no band.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.components import connected_components
from cadenza.llm.hashing import mix, shingle_sets, text_blocks
from cadenza.llm.staging import staged

BINS, BANDS = 128, 32
# Pairs of texts that are cut into shingles at a time.
PAIRS = 256

_EDGES = (np.arange(BINS + 1, dtype=np.float64) * 2.0 ** 64 / BINS)[:-1].astype(np.uint64)
_DONORS = np.stack([np.random.default_rng(k).permutation(BINS) for k in range(BINS)])
_ROW_FACTORS = mix(np.arange(1, BINS // BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_SALTS = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The densified bins of a sorted, non-empty set of shingle hashes."""
    first = np.searchsorted(shingles, _EDGES)
    filled = first < np.append(first[1:], len(shingles))
    lowest = shingles[np.minimum(first, len(shingles) - 1)]
    if not filled.all():
        empty = np.flatnonzero(~filled)
        donors = _DONORS[empty]
        lowest[empty] = lowest[donors[np.arange(len(empty)), filled[donors].argmax(axis=1)]]
    return mix(lowest)


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One key for each band of bins."""
    return mix((bins.reshape(BANDS, -1) * _ROW_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_SALTS)


def _profiles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                sizes, digests, keys = [], [], []
                for s in shingle_sets(data, offsets, width):
                    sizes.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    keys.append(band_keys(bin_minima(s)).view(np.int64) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)).cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "bands"])
    return run


def _related(width: int, percent: int):
    """Compare each text `of_b` with its hub's, `of_a`, on their whole sets of shingles.

    Gives whether they are linked, a key of the hub's set, the size n of b's, the number `inside`
    that both hold, a bit for each of the hub's shingles that tells whether b has it (`held`), and
    b's other shingles (`extras`).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PAIRS) for b in batches for at in range(0, len(b), PAIRS)):
            # a hub's text comes once for each of its pairs but is cut into shingles once
            texts = pa.chunked_array([batch.column("of_a"), batch.column("of_b")]).combine_chunks().dictionary_encode()
            sets = [s for _, data, offsets in text_blocks(texts.dictionary) for s in shingle_sets(data, offsets, width)]
            at = texts.indices.to_pylist()
            keys = {i: int.from_bytes(hashlib.blake2b(sets[i].tobytes(), digest_size=8).digest(), "little", signed=True)
                    for i in set(at[:len(batch)])}
            rows = []
            for a, b, i, j in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), at[:len(batch)], at[len(batch):]):
                hub, own = sets[i], sets[j]
                if not len(hub) or not len(own):  # of another row with the same id
                    continue
                where = np.minimum(np.searchsorted(own, hub), len(own) - 1)
                held = own[where] == hub
                extra = np.ones(len(own), bool)
                extra[where[held]] = False
                both = int(held.sum())
                rows.append((a, b, 100 * both >= percent * (len(hub) + len(own) - both), keys[i], len(own), both,
                             np.packbits(held).tobytes(), own[extra].view(np.int64)))
            if rows:
                types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["a", "b", "linked", "hub", "n", "inside", "held", "extras"])
    return run


def _linked(percent: int):
    """Keep the pairs whose sets, given by what they hold of a common hub and what else, meet the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for k in range(len(batch)):
                n, m, x, y, u, v = (batch.column(c)[k] for c in ("n_a", "n_b", "held_a", "held_b", "extras_a", "extras_b"))
                held = np.frombuffer(x.as_py(), np.uint8) & np.frombuffer(y.as_py(), np.uint8)
                both = int(np.unpackbits(held).sum()) + len(np.intersect1d(u.values, v.values, assume_unique=True))
                keep.append(100 * both >= percent * (n.as_py() + m.as_py() - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _spokes(buckets: DataFrame) -> DataFrame:
    """Each member b of a bucket (bucket, id, members) with the bucket's hub a."""
    crowd = F.sum("members").over(Window.partitionBy("id"))
    hub = F.min(F.struct("rank", "id")).over(Window.partitionBy("bucket"))
    return (buckets.withColumn("rank", -crowd).select(hub["id"].alias("a"), F.col("id").alias("b"))
            .where("a != b").distinct())


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may be linked, with a hub that both were compared with.

    Linked sets share a shingle among the first n - percent / 100 * n + 1 of each, in any common
    order. Here a hub's members are ordered by how few of them hold a shingle, and all that the hub
    holds counts as one shingle at the end.
    """
    one = Window.partitionBy("hub", "id")
    facts = members.select("hub", "id", "component", "n", "inside")
    spread = (members.select("hub", "id", F.explode("extras").alias("shingle"))
              .withColumn("spread", F.count("*").over(Window.partitionBy("hub", "shingle"))).where("spread > 1"))
    # shingles that no other member holds come first and need no row
    before = F.col("n") - F.col("inside") - F.count("*").over(one) + F.row_number().over(one.orderBy("spread", "shingle")) - 1
    placed = spread.join(facts, ["hub", "id"]).withColumn("most", F.col("n") - before).drop("spread", "inside")
    placed = placed.unionByName(facts.withColumn("shingle", F.lit(0).cast("long")).withColumnRenamed("inside", "most"))
    placed = staged(placed.where(F.col("most") * 100 >= F.col("n") * percent), "shingles")

    def side(name: str) -> DataFrame:
        return placed.select("hub", "shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "component", "n", "most")))

    enough = F.least("most_a", "most_b") * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    a, b = side("a").alias("a"), side("b").alias("b")
    same = (F.col("a.hub") == F.col("b.hub")) & (F.col("a.shingle") == F.col("b.shingle"))
    return (a.join(b, same & (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b")) & enough)
            .groupBy(F.col("id_a").alias("a"), F.col("id_b").alias("b")).agg(F.min("a.hub").alias("hub")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when the Jaccard similarity of their sets of `width`-word shingles
    is at least `percent` / 100. `component_id` is the smallest id reachable by links, and `kept`
    marks the document that bears it.

    A null, empty or blank text has no shingles and is linked with nothing. Rows with a null id
    are left out; rows that repeat an id give a row each, and their texts count as copies of one
    document only if they agree. Other columns are ignored. An empty table gives an empty result.
    """
    texts = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = staged(texts.mapInArrow(
        _profiles(width), "doc_id long, n_shingles long, digest binary, bands array<long>"), "profiles")
    filled = profiles.where("n_shingles > 0")
    buckets = (filled.groupBy("digest").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
               .select(F.col("first.doc_id").alias("id"), F.explode("first.bands").alias("bucket")))
    buckets = staged(buckets.withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1"), "buckets")
    texts = staged(texts.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidates")
    pairs = (_spokes(buckets).join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("of_b")), "b")
             .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("of_a")), "a").select("a", "b", "of_a", "of_b"))
    related = staged(pairs.mapInArrow(_related(width, percent), "a long, b long, linked boolean, hub long, n long, "
                                      "inside long, held binary, extras array<long>"), "related")
    links = related.where("linked").select("a", "b")
    part = connected_components(links, "a", "b")

    members = (related.drop("a", "linked").withColumnRenamed("b", "id").join(part, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    split = members.groupBy("hub").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = staged(members.join(split.select("hub"), "hub"), "members")

    def side(name: str) -> DataFrame:
        return members.select("hub", F.col("id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("n", "held", "extras")))

    more = staged(_candidates(members, percent).join(side("a"), ["hub", "a"]).join(side("b"), ["hub", "b"])
                  .mapInArrow(_linked(percent), "a long, b long"), "links")
    if not more.isEmpty():
        part = connected_components(links.unionByName(more), "a", "b")
    heads = filled.groupBy("digest").agg(F.min("doc_id").alias("id")).join(part, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component"))
    # the digest of an empty set is in no class
    return profiles.select("doc_id", "n_shingles", "digest").join(heads, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))
