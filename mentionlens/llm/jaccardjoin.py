"""Near-duplicate texts: an n-gram Jaccard join with partition signatures.

A text's set holds the hashes of its word n-grams.  Two texts link when their sets'
Jaccard similarity reaches a threshold.

1. Signatures.  The feature domain is cut into partitions, half as many as the
   greatest size of a band of sets.  Sets this similar differ in at most k features, so
   of the first k + m non-empty partitions at least m are identical: their hashes
   are signatures both have.  A set near the end of its band also signs for the next
   one.  A set with at most k non-empty partitions signs its first k + 1 features too.
2. Evidence.  Signatures nobody shares are dropped, then sets that share fewer than
   the m signatures every link has, and of the others' signatures the m - 1 most
   frequent: the rest still holds one that both sides of a link keep.  So no link is
   lost, while a passage that thousands of unrelated texts quote does not tie them
   together.
3. Families.  Sets that still share a signature form a family, found by linking each
   to the least holder of the signature, never pair by pair.
4. Links.  Inside a family, in blocks, a breadth-first search compares exact sets:
   those reached against those not yet reached.  A family of close copies costs
   little more than one comparison each.

Texts with equal sets are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionlens.llm import wordarrays as wa
from mentionlens.llm.textmap import map_texts
from mentionlens.operators.graph import connected_components
from mentionlens.session import fresh_folder, shared_root

#: Greatest over least set size of a band.
BAND = 4
#: Sets compared with each other in one task at most: two blocks.
BLOCK = 2000
#: Candidate documents are broadcast up to this many rows, about 20 MB.
BROADCAST_ROWS = 500_000
#: The search for families calls sets by this many bits of their keys, to shuffle less.  Two sets of one name only
#: mean a few more comparisons.
NAME_BITS = 40


def ngram_sets(texts: list[str | None], n: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-word sequences; a shorter text's one sequence, or none."""
    found = []
    for _, held in wa.text_slices(texts):
        points, text_starts = wa.code_points(held)
        starts, ends = wa.runs(wa.ascii_visible()[points])
        words = wa.run_hashes(wa.lower_ascii(points), starts, ends)
        grams = wa.ngram_hashes(words, n)
        bounds = np.searchsorted(starts, text_starts)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            found.append(np.unique(grams[a:b - n + 1]) if b - a >= n else wa.ngram_hashes(words[a:b], b - a)[:b > a])
    return found


def set_key(grams: np.ndarray) -> int:
    """One 64-bit hash for the whole set."""
    total = wa.scramble(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(wa.scramble(np.array([total])).view(np.int64)[0])


def _most_differing(size: float, threshold: float) -> int:
    """How many features at most differ between a set of this size and a similar one that is no smaller."""
    return int(size * (1 - threshold) / threshold + 1e-9)


def _spare(size: float, threshold: float) -> int:
    """How many signatures a set has beyond those that differing features can spoil."""
    return 1 + _most_differing(size, threshold) // 4


def signatures(grams: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """The partition signatures of a set, and how many of them every similar set has too."""
    size = len(grams)
    allowed = _most_differing(size, threshold)
    # A similar set may be smaller and then has fewer to spare.
    common = _spare(np.ceil(size * threshold - 1e-9), threshold)
    bands = {int(np.log(s) / np.log(BAND) + 1e-9) for s in (size, size / threshold)}
    found = []
    for band in bands:
        partitions = np.uint64(BAND ** (band + 1) // 2)
        place = ((grams >> np.uint64(32)) * partitions) >> np.uint64(32)
        firsts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        signed = allowed + _spare(size, threshold)
        sums = np.add.reduceat(wa.scramble(grams), firsts)[:signed]
        found.append(wa.scramble(sums + place[firsts][:signed] * np.uint64(0x9E3779B97F4A7C15) + partitions))
        common = min(common, len(firsts) - allowed)
        if len(firsts) <= allowed:
            found.append(wa.scramble(grams[:allowed + 1] ^ partitions))
    return np.concatenate(found).view(np.int64), max(common, 1)


def _describe(texts: list[str | None], n: int, threshold: float) -> dict:
    """Size, key and signatures of each text's set; of equal sets in a batch only the first signs."""
    out: dict = {"n_shingles": [], "key": [], "signatures": [], "common": []}
    seen = set()
    for grams in ngram_sets(texts, n):
        key = set_key(grams) if len(grams) else None
        signed, common = (None, None) if key is None or key in seen else signatures(grams, threshold)
        for name, value in zip(out, (len(grams), key, signed, common)):
            out[name].append(value)
        seen.add(key)
    return out


def family_links(keys: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join every two sets with a path of similar sets between them, by breadth-first search.

    A set meets the others through the holders of its features.  Lists of holders
    are made anew whenever half of the sets have been reached.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    features = np.split(column, np.cumsum(sizes)[:-1])
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, waiting, links, listed = np.ones(len(sets), bool), [], [], 2 * len(sets)
    for start in range(len(sets)):
        if left[start]:
            waiting.append(start)
            left[start] = False
        while waiting:
            now, remaining = waiting.pop(), int(left.sum())
            if not remaining:
                return links
            if 2 * remaining <= listed:
                held, listed = left[owner], remaining
                owner, column = owner[held], column[held]
                ends = np.cumsum(np.bincount(column, minlength=len(count)))
                begins = np.concatenate(([0], ends[:-1]))
            first, length = begins[features[now]], ends[features[now]] - begins[features[now]]
            at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            common = np.bincount(owner[at], minlength=len(sets))
            hit = np.flatnonzero(left & (common >= threshold * (sizes + sizes[now] - common) - 1e-9) & (common > 0))
            links += [(int(keys[now]), int(keys[i])) for i in hit]
            waiting += hit.tolist()
            left[hit] = False
    return links


def _families(described: DataFrame, signing: DataFrame) -> DataFrame:
    """``(key, family)`` of the sets that share enough signatures with others.

    ``signing`` makes ``(key, signatures)`` from the texts when it is read: that costs
    less than keeping the signatures, which don't compress.
    """
    name = F.shiftrightunsigned("key", 64 - NAME_BITS).alias("name")
    signed = described.where("common is not null").select("key", "common", name)
    pairs = signing.select(F.explode("signatures").alias("signature"), name)
    # Copies of one set count as sharing too.  Counted beside the pairs, so that every signature is shuffled only once.
    shared = pairs.withColumn("n", F.count("*").over(Window.partitionBy("signature"))).where("n > 1")
    needs = signed.groupBy("name").agg(F.min("common").alias("need"))
    rarest = Window.partitionBy("name").orderBy("n", "signature")
    held = (shared.distinct().join(needs, "name")
            .withColumn("rank", F.row_number().over(rarest))
            .withColumn("total", F.count("*").over(Window.partitionBy("name")))
            .where(F.col("rank") <= F.col("total") - F.col("need") + 1).select("name", "signature"))
    path = fresh_folder(described.sparkSession, "evidence")
    held.write.parquet(path)
    held = described.sparkSession.read.parquet(path)
    first = held.groupBy("signature").agg(F.min("name").alias("first"))
    edges = held.join(first, "signature").where("name != first").select(F.col("name").alias("src"), F.col("first").alias("dst"))
    found = connected_components(edges.distinct()).select(F.col("id").alias("name"), F.col("component").alias("family"))
    return signed.select("key", "name").distinct().join(found, "name").select("key", "family")


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  A text of fewer than ``n`` words has its whole sequence as its one
    n-gram; a missing text or one without words has none and links with nothing.
    Repeated rows are each reported.  Rows without an id link with nothing and have
    no component.
    """
    spark = docs.sparkSession
    shared_root(spark)
    path = fresh_folder(spark, "sets")
    map_texts(docs, id_col, text_col, "n_shingles long, key long, common int",
              lambda texts: _describe(texts, n, threshold)).withColumnRenamed(id_col, "id").write.parquet(path)
    described = spark.read.parquet(path)
    named = described.where("id is not null and key is not null")
    signing = map_texts(docs.where(F.col(id_col).isNotNull()), id_col, text_col, "key long, signatures array<long>",
                        lambda texts: _describe(texts, n, threshold))
    families = _families(named, signing)
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    families = families.join(sizes, "family").checkpoint(eager=True)
    holders = (named.select("id", "key").join(families.select("key"), "key").groupBy("key").agg(F.min("id").alias("id"))
               .select("id").distinct())
    if families.count() <= BROADCAST_ROWS:
        holders = F.broadcast(holders)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(holders, "id")

    def sets_of(held: list[str | None]) -> dict:
        found = ngram_sets(held, n)
        return {"key": [set_key(g) if len(g) else None for g in found], "grams": [g.tobytes() for g in found]}

    def links_of(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("key")
        links = family_links(group["key"].to_numpy(), [np.frombuffer(g, np.uint64) for g in group["grams"]], threshold)
        return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")

    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sets = (map_texts(texts, "id", "text", "key long, grams binary", sets_of).join(families, "key")
            .select("key", "grams", "family", own.alias("own"), other)
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))
    links = sets.groupBy("family", "low", "high").applyInPandas(links_of, "src long, dst long")
    groups = connected_components(links)
    members = (named.select("id", "key").distinct().join(groups, F.col("key") == groups["id"], "left")
               .select(named["id"], "key", F.coalesce("component", "key").alias("component")))
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = (members.select("key", "component").distinct().join(least, "component").select("key", "component_id"))
    return (described.select("id", "n_shingles", "key").join(classes, "key", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
