"""Ranked search for texts over an index of compressed quadtrees.

The index cuts the documents into blocks.  A block is a grid with a row per term and
a column per document, whose cells hold the term's impact on the document's score.
A K2-treap keeps it: a quadtree over the grid that stores only quarters with
something in them, each with its greatest impact, as bit masks whose ranks lead
from a node to its children.

A query follows the rows of all its terms down the tree at once, next to other queries.  A range of
documents can score at most the sum of its terms' weighted maxima there, so the
search splits the most promising ranges first and drops those that can't reach the
best documents found so far.  What it returns is exact.

Terms are known by 64-bit hashes.  Scores are whole numbers; see ``search``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mentionlens.llm import wordarrays as wa
from mentionlens.llm.textmap import map_texts
from mentionlens.session import fresh_folder

#: A term is a run of letters, digits and characters beyond ASCII; only A-Z are lower-cased.
TERM = r"[\p{Alnum}\x80-\x{10FFFF}]+"
#: Cells per tree; a document with more makes a tree of its own.
BLOCK_CELLS = 500_000
#: Queries that meet a block at once, and ranges of a query split at once.
QUERIES_AT_ONCE = 1_000
RANGES_AT_ONCE = 256
#: Queries go down a tree together while their terms have at most this many cells, besides those of one query.
CELLS_AT_ONCE = 100_000

TREE = "terms array<long>, documents array<int>, height int, masks binary, drops binary"
_ONES = np.array([bin(i).count("1") for i in range(16)], np.uint8)


@lru_cache(maxsize=None)
def _term_characters() -> np.ndarray:
    table = np.ones(sys.maxunicode + 1, np.uint8)
    table[:128] = [chr(c).isalnum() for c in range(128)]
    return table


def term_counts(texts: Sequence[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: first text, number of texts, and each text's distinct terms as (text, term, occurrences)."""
    for first, part in wa.text_slices(texts):
        points, starts = wa.code_points(part)
        begin, end = wa.runs(_term_characters()[points])
        terms = wa.run_hashes(wa.lower_ascii(points), begin, end).view(np.int64)
        owner = wa.rows_of(begin, starts)
        order = np.lexsort((terms, owner))
        terms, owner = terms[order], owner[order]
        fresh = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])][:len(terms)])
        yield first, len(part), owner[fresh], terms[fresh], np.diff(fresh, append=len(terms))


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers with a gap after each."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def build_tree(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Height, child masks and drops of the K2-treap of a grid's cells, level by level from the root.

    A node's drop is how far its maximum lies below its parent's; the root's is minus its maximum.
    """
    height = max(int(max(rows.max(), columns.max())).bit_length(), 1)
    cells = (_spread(rows) << np.uint64(1)) | _spread(columns)
    order = np.argsort(cells)
    cells, most = cells[order], values[order]
    masks, drops = [], []
    for _ in range(height):
        parents = cells >> np.uint64(2)
        firsts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        above = np.maximum.reduceat(most, firsts)
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), firsts))
        drops.append(np.repeat(above, np.diff(firsts, append=len(cells))) - most)
        cells, most = parents[firsts], above
    drops.append(-most)
    return height, np.concatenate(masks[::-1]), np.concatenate(drops[::-1]).astype(np.int32)


def _places(groups: np.ndarray) -> np.ndarray:
    """Each entry's place in its group, from 0; entries of a group stand together."""
    firsts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][:len(groups)])
    return np.arange(len(groups)) - np.repeat(firsts, np.diff(firsts, append=len(groups)))


class Tree:
    """A block's tree, ready for searches."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, height: int, masks: bytes, drops: bytes):
        self.terms, self.documents, self.height = terms, documents, height
        unpack = zstandard.ZstdDecompressor().decompress
        self.masks, self.drops = np.frombuffer(unpack(masks), np.uint8), np.frombuffer(unpack(drops), np.int32)
        children = _ONES[self.masks]
        # The root is node 0; the children of all nodes follow in order.
        self.first_child = (np.cumsum(children, dtype=np.int64) - children + 1).astype(np.int32)

    def top(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The ``k`` best documents of each query by score, equal ones by position: query, document and score.

        ``query`` numbers the query of each term, in ascending order.
        """
        rows = np.searchsorted(self.terms, terms)
        known = (rows < len(self.terms)) & (self.terms[np.minimum(rows, len(self.terms) - 1)] == terms) & (weights > 0)
        query, rows, weights = query[known], rows[known], weights[known]
        share = np.cumsum(np.bincount(query, self.documents[rows]))[query] // CELLS_AT_ONCE
        cuts = np.flatnonzero(np.diff(share)) + 1
        parts = zip(*(np.split(x, cuts) for x in (query, rows, weights)))
        return tuple(map(np.concatenate, zip(*(self._descend(*part, k) for part in parts))))

    def _descend(self, query: np.ndarray, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        queries, owner = np.unique(query, return_inverse=True)
        best_of, best, best_scores = np.zeros((3, 0), np.int64)
        # The score and position that a query's documents must beat, once it has k.
        least, last = np.full(len(queries), -1), np.zeros(len(queries), np.int64)
        # Ranges of documents, each of one query, and for each range the nodes that its terms' rows pass.
        seeker, start, depth = np.arange(len(queries)), *np.zeros((2, len(queries)), np.int64)
        bound = np.full(len(queries), np.inf)
        term, node = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        value = np.full(len(rows), -int(self.drops[0]), np.int64)
        while len(node):
            chosen = np.ones(len(start), bool)
            if len(start) > RANGES_AT_ONCE:
                order = np.lexsort((-bound, seeker))
                chosen[order] = _places(seeker[order]) < RANGES_AT_ONCE
            split = chosen[owner]
            o, t, n, v = owner[split], term[split], node[split], value[split]
            below = self.height - 1 - depth[o]
            masks, half = self.masks[n], 2 * ((rows[t] >> below) & 1)
            parts = []
            for side in (0, 1):
                there = np.flatnonzero((masks >> (half + side)) & 1)
                quarter = half[there] + side
                child = self.first_child[n[there]] + _ONES[masks[there] & ((1 << quarter) - 1)]
                parts.append((2 * o[there] + side, t[there], child, v[there] - self.drops[child]))
            o, t, n, v = (np.concatenate(x) for x in zip(*parts))
            scores = np.bincount(o, weights=v * weights[t], minlength=2 * len(start))
            new = np.flatnonzero(scores)
            new_seeker, new_depth = seeker[new >> 1], depth[new >> 1] + 1
            new_start = start[new >> 1] + ((new & 1) << (self.height - new_depth))
            leaf = new_depth == self.height
            if leaf.any():
                best_of = np.concatenate([best_of, new_seeker[leaf]])
                best = np.concatenate([best, new_start[leaf]])
                best_scores = np.concatenate([best_scores, scores[new[leaf]].astype(np.int64)])
                order = np.lexsort((best, -best_scores, best_of))
                place = _places(best_of[order])
                order, place = order[place < k], place[place < k]
                best_of, best, best_scores = best_of[order], best[order], best_scores[order]
                full = place == k - 1
                least[best_of[full]], last[best_of[full]] = best_scores[full], best[full]
            # Join what was not split with what is new, numbering ranges afresh.
            number = np.full(len(start) + 2 * len(start), -1)
            seeker = np.concatenate([seeker[~chosen], new_seeker[~leaf]])
            start_kept = np.concatenate([start[~chosen], new_start[~leaf]])
            bound = np.concatenate([bound[~chosen], scores[new[~leaf]]])
            kept = (bound > least[seeker]) | ((bound == least[seeker]) & (start_kept < last[seeker]))
            places = np.concatenate([np.flatnonzero(~chosen), len(start) + new[~leaf]])[kept]
            number[places] = np.arange(len(places))
            owner = number[np.concatenate([owner[~split], len(start) + o])]
            stays = owner >= 0
            owner = owner[stays]
            term, node, value = (np.concatenate([x[~split], y])[stays] for x, y in ((term, t), (node, n), (value, v)))
            depth = np.concatenate([depth[~chosen], new_depth[~leaf]])[kept]
            seeker, start, bound = seeker[kept], start_kept[kept], bound[kept]
        return queries[best_of], best, best_scores


@dataclass(frozen=True)
class SearchIndex:
    """Blocks of the index with their documents' ids, the number of documents with terms and of all terms."""

    blocks: DataFrame
    documents: int
    terms: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SearchIndex:
    """Index the whole texts of ``docs``; documents without a term, or without text, can't be found.

    Only the two named columns are read.  Rows repeated with one id are documents of their own.
    """
    spark = docs.sparkSession
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = (chosen.select(F.regexp_count("text", F.lit(TERM)).cast("long").alias("n"))
             .agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first())
    n_documents, n_terms = total["documents"], max(total["terms"], 1)
    schema = T.StructType([T.StructField("ids", T.ArrayType(chosen.schema["id"].dataType)), *T.StructType.fromDDL(TREE)])
    arrow = to_arrow_schema(schema)

    def pack(numbers: np.ndarray) -> bytes:
        # Most nodes have one child with the same maximum, so a tree shrinks to a fraction.
        return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())

    def block(ids: list[pa.Array], cells: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        names = pa.concat_arrays(ids)
        order = pc.sort_indices(names).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        column, term, impact = (np.concatenate(x) for x in zip(*cells))
        known, row, documents = np.unique(term, return_inverse=True, return_counts=True)
        height, masks, drops = build_tree(row, place[column], impact)
        values = [names.take(pa.array(order)).to_pylist(), known, documents, height, pack(masks), pack(drops)]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow)], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells, size, n_ids = [], [], 0, 0
        for batch in batches:
            for first, count, text, term, occurrences in term_counts(batch.column(1).to_pylist()):
                if cells and size + len(term) > BLOCK_CELLS:
                    yield block(ids, cells)
                    ids, cells, size, n_ids = [], [], 0, 0
                if not len(term):
                    continue
                length = np.bincount(text, weights=occurrences, minlength=count).astype(np.int64)[text]
                slowed = 75 + (25 * length * n_documents) // n_terms
                ids.append(batch.column(0).slice(first, count))
                cells.append((text + n_ids, term, (1_000_000_000 * occurrences) // (1000 * occurrences + 12 * slowed)))
                size, n_ids = size + len(term), n_ids + count
        if cells:
            yield block(ids, cells)

    folder = fresh_folder(spark, "search-index")
    chosen.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id()).write.parquet(folder)
    return SearchIndex(spark.read.parquet(folder), n_documents, total["terms"])


def _query_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    def work(texts: list[str | None]) -> Mapping[str, Sequence]:
        found = [[] for _ in texts]
        for first, _, text, term, occurrences in term_counts(texts):
            for i, t, n in zip((text + first).tolist(), term.tolist(), occurrences.tolist()):
                found[i].append({"term": t, "n": n})
        return {"found": found}

    one_each = items.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(text_col).alias("text"))
    return (map_texts(one_each, id_col, "text", "found array<struct<term: long, n: long>>", work)
            .select(F.col(id_col).alias("item"), F.inline("found")))


def _number(column: str, n: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def search(index: SearchIndex, items: DataFrame, k: int = 20, id_col: str = "item_id", text_col: str = "text",
           doc_col: str = "doc_id") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` documents that score highest for each item, equal ones by id, those without one last.

    With N documents that have terms, L terms in all of them, a document's n terms and
    a term's tf occurrences in it and df documents, a term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact is
    ``1e9 * tf div (1000 * tf + 12 * (75 + 25 * n * N div L))``.  A score sums weight
    times impact over the item's terms, repeats included; only scores above 0 count.
    Items without an id or a term find nothing; of items with one id the least text counts.
    """
    spark = items.sparkSession
    folder = fresh_folder(spark, "queries")
    _query_terms(items, id_col, text_col).write.parquet(folder)
    terms = spark.read.parquet(folder)
    held = (index.blocks.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("documents").alias("documents"))))
            .join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("documents").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
    queries = (terms.join(held, "term").groupBy("item")
               .agg(F.collect_list("term").alias("terms"), F.collect_list(weight * F.col("n")).alias("weights")))
    # Every query meets every block: both sides carry the number of their pack and their share.
    n_shares, n_packs = max(index.blocks.count(), 1), terms.select("item").distinct().count() // QUERIES_AT_ONCE + 1
    blocks = index.blocks.select("ids", *T.StructType.fromDDL(TREE).fieldNames(), _number("block", n_shares).alias("share"),
                                 _every(n_packs).alias("pack"))
    asked = queries.select("*", _number("item", n_packs).alias("pack")).select("*", _every(n_shares).alias("share"))
    types = {"item": terms.schema["item"].dataType, "id": index.blocks.schema["ids"].dataType.elementType}
    schema = T.StructType([*(T.StructField(n, t) for n, t in types.items()), T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def meet(queries: pa.Table, blocks: pa.Table) -> pa.Table:
        if not queries.num_rows:
            return arrow.empty_table()
        found = [arrow.empty_table()]
        terms, weights = (queries[c].combine_chunks() for c in ("terms", "weights"))
        asked = [x.to_numpy() for x in (pc.list_parent_indices(terms), terms.flatten(), weights.flatten())]
        for ids, terms, documents, *tree in zip(*(blocks[c] for c in blocks.column_names[:6])):
            tree = Tree(terms.values.to_numpy(), documents.values.to_numpy(), *(part.as_py() for part in tree))
            query, best, scores = tree.top(*asked, k)
            found.append(pa.table([queries["item"].take(pa.array(query)).cast(arrow.field(0).type),
                                   ids.values.take(pa.array(best)).cast(arrow.field(1).type), pa.array(scores)], schema=arrow))
        return pa.concat_tables(found)

    meeting = ["share", "pack"]
    found = asked.groupBy(*meeting).cogroup(blocks.groupBy(*meeting)).applyInArrow(meet, schema)
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(id_col), "rank", F.col("id").alias(doc_col), "score"))
