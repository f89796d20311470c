"""Exact BM25 search by whole texts: an inverted index per shard, pruned by the lists' highest weights, merged by global statistics.

Texts and queries are stored once, in packs. Every pair of a part of the texts and a block of queries is
one task, which reads both from there, so nothing is copied or shuffled for each pair, and which keeps
only the best documents of its part.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.texts import slices, text_lengths

K1, B = 1.2, 0.75
#: Words of letters and digits, lower case.
_WORD = re.compile(r"[^\W_]+")
SHARD_ROWS, BLOCK_QUERIES = 12_000, 10_000
#: A shard also ends at about this many bytes of text, a pack at a quarter of both.
SHARD_BYTES = 64 << 20
#: Each block of queries is searched by this many tasks, each over its part of the texts.
PARTS = 12
#: A term that one document in this many holds gets a column of weights.
COLUMN_SHARE = 16
#: Documents are first dropped when this share of the highest possible score is still to come, then at each further such step.
FIRST_CHECK, NEXT_CHECK = 0.1, 0.5


def _counts(text: str | None) -> Counter:
    return Counter(_WORD.findall((text or "").lower()))


def term_statistics(docs: DataFrame) -> DataFrame:
    """(term, docs, words): documents that hold each term; the row of the null term counts all documents and words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n_docs, n_words = Counter(), 0, 0
        give = lambda: pa.RecordBatch.from_pydict({"term": pa.array([None, *seen], pa.string()), "docs": pa.array([n_docs, *seen.values()], pa.int64()), "words": pa.array([n_words] + [0] * len(seen), pa.int64())})
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                counts = _counts(text)
                seen.update(counts.keys())
                n_docs, n_words = n_docs + 1, n_words + counts.total()
            if len(seen) > 1_000_000:
                yield give()
                seen, n_docs, n_words = Counter(), 0, 0
        yield give()

    partial = docs.select("text").mapInArrow(rows, "term string, docs long, words long")
    return partial.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("words").alias("words"))


def asked_terms(queries: DataFrame, statistics: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, term, idf): all distinct terms of each whole text that any document holds."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            terms = [list(_counts(text)) for text in part.column("text").to_pylist()]
            keys = np.repeat(part.column("doc_id").to_numpy(zero_copy_only=False), [len(t) for t in terms])
            yield pa.RecordBatch.from_pydict({"query_id": pa.array(keys, pa.int64()), "term": pa.array(chain.from_iterable(terms), pa.string())})

    asked = queries.select("doc_id", "text").mapInArrow(rows, "query_id long, term string")
    idf = F.log(1 + (F.lit(float(n_docs)) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    return asked.join(statistics.select("term", idf.alias("idf")), "term").select("query_id", "term", "idf")


class PostingList:
    """Postings of one term by ascending document (numbered from 0), with their highest weight.

    A list that holds many of the ``size`` documents also has a column with a weight for each of them.
    """

    def __init__(self, docs: np.ndarray, weights: np.ndarray, size: int = 0):
        self.docs, self.weights, self.highest = docs, weights, float(weights.max())
        self.column = None
        if len(docs) * COLUMN_SHARE > size > 0:
            self.column = np.zeros(size)
            self.column[docs] = weights

    def add(self, scores: np.ndarray, idf: float) -> None:
        if self.column is None:
            scores[self.docs] += self.weights * idf
        else:
            scores += self.column * idf

    def weights_of(self, docs: np.ndarray) -> np.ndarray:
        """The weight of each of ``docs``, 0 for those that lack the term."""
        if self.column is not None:
            return self.column[docs]
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.weights[at], 0.0)


def best_documents(lists: list[tuple[PostingList, float]], k: int, without: int | None = None) -> list[tuple[float, int]]:
    """The ``k`` documents of the highest summed weight x idf; ties go to the smaller document.

    Lists are added in the given order, best those of high idf first. Now and then the documents are
    dropped that the highest weights of all lists to come can't lift to the k-th best sum so far.
    """
    if not lists:
        return []
    size = max(int(terms.docs[-1]) if terms.column is None else len(terms.column) - 1 for terms, _ in lists) + 1
    # The rare terms, up to the first with a column, are added in one go and in the same order.
    rare = next((i for i, (terms, _) in enumerate(lists) if terms.column is not None), len(lists))
    scores, docs = np.zeros(size), None
    if rare:
        weights = np.concatenate([terms.weights for terms, _ in lists[:rare]])
        weights *= np.repeat([idf for _, idf in lists[:rare]], [len(terms.docs) for terms, _ in lists[:rare]])
        scores = np.bincount(np.concatenate([terms.docs for terms, _ in lists[:rare]]), weights, size)
    if without is not None and without < size:
        scores[without] = -np.inf
    to_come = np.cumsum([terms.highest * idf for terms, idf in reversed(lists)])[::-1]
    check = to_come[0] * FIRST_CHECK
    for i, (terms, idf) in enumerate(lists[rare:], rare):
        if to_come[i] < check and len(scores) > k:
            check = to_come[i] * NEXT_CHECK
            # The slack covers rounding, as bounds are summed in another order than scores.
            least = np.partition(scores, len(scores) - k)[-k] * (1 - 1e-9) - to_come[i] * (1 + 1e-9)
            if least > 0:
                kept = np.flatnonzero(scores >= least)
                scores, docs = scores[kept], kept if docs is None else docs[kept]
        if docs is None:
            terms.add(scores, idf)
        else:
            scores += terms.weights_of(docs) * idf
    if docs is None:
        docs = np.arange(size)
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[-k])
        scores, docs = scores[kept], docs[kept]
    best = np.lexsort((docs, -scores))[:k]
    return [(score, doc) for score, doc in zip(scores[best].tolist(), docs[best].tolist()) if score > 0]


def posting_lists(texts: pa.Table, numbers: dict[str, int], mean_words: float) -> dict[int, PostingList]:
    """The postings of the terms in ``numbers`` by their number; a weight is BM25's part without the idf.

    Documents are numbered by ascending id.
    """
    terms, times, held, words = array("i"), array("i"), [], []
    places = np.argsort(np.argsort(texts["doc_id"].to_numpy())).astype(np.int32)
    for part in slices(iter(texts.to_batches()), "text"):
        for text in part.column("text").to_pylist():
            counts = _counts(text)
            known = [t for t in counts if t in numbers]
            terms.extend(map(numbers.__getitem__, known))
            times.extend(map(counts.__getitem__, known))
            held.append(len(known))
            words.append(counts.total())
    if not terms:
        return {}
    terms, times = np.frombuffer(terms, np.int32), np.frombuffer(times, np.int32)
    docs, norms = np.repeat(places, held), np.repeat(K1 * (1 - B + B * np.array(words) / mean_words), held)
    norms += times
    weights = times * (K1 + 1)
    weights /= norms
    del norms, times
    order = np.lexsort((docs, terms))
    docs, weights, terms = docs[order], weights[order], terms[order]
    del order
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    present = terms[starts]
    ends = [*starts[1:].tolist(), len(docs)]
    return {t: PostingList(docs[i:j], weights[i:j], len(held)) for t, i, j in zip(present.tolist(), starts.tolist(), ends)}


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def packed_texts(docs: DataFrame, rows: int, size: int) -> DataFrame:
    """(texts): the rows of ``docs`` (doc_id, text) in packs of at most ``rows`` rows and about ``size`` bytes."""

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_rows, n_bytes = [], 0, 0
        give = lambda: pa.RecordBatch.from_pydict({"texts": pa.array([_packed(pa.Table.from_batches(held))], pa.binary())})
        for part in slices(batches, "text", size):
            for start in range(0, part.num_rows, rows):
                piece = part.slice(start, rows)
                more = int(text_lengths(piece.column("text")).sum())
                if held and (n_rows + piece.num_rows > rows or n_bytes + more > size):
                    yield give()
                    held, n_rows, n_bytes = [], 0, 0
                held, n_rows, n_bytes = [*held, piece], n_rows + piece.num_rows, n_bytes + more
        if held:
            yield give()

    return docs.select("doc_id", "text").mapInArrow(packs, "texts binary")


def packed_queries(asked: DataFrame, blocks: int) -> DataFrame:
    """(block, queries): the rows of ``asked`` (query_id, term, idf) dealt to ``blocks`` packs, each in a partition of its own."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(batch.num_rows for batch in held):
            rows = pa.Table.from_batches(held)
            terms = rows["term"].combine_chunks().dictionary_encode()
            queries = pa.table({"query_id": rows["query_id"], "term": terms, "idf": rows["idf"]})
            yield pa.RecordBatch.from_pydict({"block": rows["block"].slice(0, 1).combine_chunks(), "queries": pa.array([_packed(queries)], pa.binary())})

    dealt = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    return dealt.repartitionById(blocks, F.col("block")).mapInArrow(pack, "block int, queries binary")


class BlockSearch:
    """The best ``k`` documents so far for each query of a block (query_id, term, idf), over texts that come in packs."""

    def __init__(self, queries: pa.Table, mean_words: float, k: int, shard_rows: int, shard_bytes: int):
        coded = queries["term"].combine_chunks()
        names = coded.dictionary.to_pylist()
        self.numbers = {t: i for i, t in enumerate(names)}
        # One order of terms in all shards, so that equal texts get equal sums.
        place = np.empty(len(names), np.int64)
        place[sorted(range(len(names)), key=names.__getitem__)] = np.arange(len(names))
        terms, idf, asking = coded.indices.to_numpy(), queries["idf"].to_numpy(), queries["query_id"].to_numpy()
        order = np.lexsort((place[terms], -idf, asking))
        self.terms, self.idf, asking = terms[order], idf[order], asking[order]
        self.keys, starts = np.unique(asking, return_index=True)
        self.bounds = np.append(starts, len(asking))
        self.mean_words, self.k, self.shard_rows, self.shard_bytes = mean_words, k, shard_rows, shard_bytes
        self.waiting: list[pa.Table] = []
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def add(self, texts: pa.Table) -> None:
        """Take in more texts (doc_id, text); they are searched once they fill a shard."""
        held = [*self.waiting, texts]
        if self.waiting and (sum(t.num_rows for t in held) > self.shard_rows or sum(t.nbytes for t in held) > self.shard_bytes):
            self._search()
        self.waiting.append(texts)

    def _search(self) -> None:
        texts, self.waiting = pa.concat_tables(self.waiting), []
        ids = np.sort(texts["doc_id"].to_numpy())
        lists = posting_lists(texts, self.numbers, self.mean_words)
        found: list[tuple[int, int, float]] = []
        for query, i, j in zip(self.keys.tolist(), self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            wanted = [(lists[t], x) for t, x in zip(self.terms[i:j].tolist(), self.idf[i:j].tolist()) if t in lists]
            own = int(np.searchsorted(ids, query))
            best = best_documents(wanted, self.k, own if own < len(ids) and ids[own] == query else None)
            found += [(query, int(ids[doc]), score) for score, doc in best]
        if found:
            queries, docs, scores = (np.concatenate(pair) for pair in zip(self.best, map(np.array, zip(*found))))
            order = np.lexsort((docs, -scores, queries))
            queries = queries[order]
            place = np.arange(len(queries)) - np.searchsorted(queries, queries)
            kept = order[place < self.k]
            self.best = queries[place < self.k], docs[kept], scores[kept]

    def result(self) -> pa.RecordBatch:
        """(query_id, doc_id, score) over all texts taken in."""
        if self.waiting:
            self._search()
        return pa.RecordBatch.from_arrays([pa.array(column) for column in self.best], ["query_id", "doc_id", "score"])


def similar_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score): for each text of ``queries`` the ``k`` documents of the highest BM25 score.

    A query asks for every distinct term of its whole text. The result is exact: all rows of ``docs``
    (doc_id, text) are searched, document counts and the mean length are those of ``docs``, and ties
    go to the smaller doc_id. A query's own doc_id is left out, and documents without any asked term
    don't appear. Null and empty texts find nothing; rows without an id are left out; the ids of each
    side must be distinct.
    """
    docs, queries = docs.where("doc_id is not null"), queries.where("doc_id is not null")
    statistics = term_statistics(docs).checkpoint()
    total = statistics.where("term is null").first()
    n_docs, n_words = (total["docs"], total["words"]) if total else (0, 0)
    mean_words = max(n_words, 1) / max(n_docs, 1)
    asked = asked_terms(queries, statistics, n_docs).checkpoint()

    shard_rows, shard_bytes = SHARD_ROWS, SHARD_BYTES

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, BlockSearch] = {}
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                if block not in blocks:
                    blocks[block] = BlockSearch(_unpacked(batch.column("queries")[i].as_buffer()), mean_words, k, shard_rows, shard_bytes)
                blocks[block].add(_unpacked(batch.column("texts")[i].as_buffer()))
        for searched in blocks.values():
            yield searched.result()

    n_queries = asked.select(F.count_distinct("query_id")).first()[0]
    blocks = packed_queries(asked, max(1, math.ceil(n_queries / BLOCK_QUERIES))).checkpoint()
    texts = packed_texts(docs, max(1, shard_rows // 4), shard_bytes // 4).repartition(PARTS).checkpoint()
    # Joined as they are stored: each task reads its packs of texts one by one beside its block of queries.
    found = texts.hint("shuffle_replicate_nl").crossJoin(blocks).mapInArrow(search, "query_id long, doc_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
