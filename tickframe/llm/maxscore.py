"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Vectors are sparse: ``id``, distinct ``terms`` and their signed integer ``weights``. The corpus is
partitioned into shards and the queries into blocks, both of bounded size. Each task indexes one
shard and runs one block of queries against it, then Spark merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tickframe.workspace import materialize

POSTINGS_PER_SHARD = 1_000_000
QUERIES_PER_BLOCK = 4_096

# Number of documents fully scored per requested result to set the initial threshold.
_SEEDS_PER_RESULT = 8
# Score bounds are summed as doubles, so they are widened by more than any rounding error.
_BOUND_MARGIN = 1 + 1e-9
_NO_THRESHOLD = -(2**62)


def quantize(
    vectors: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to ``id``, ``terms`` (positions) and ``weights`` (floor(scale * x)).

    Vectors that are null or contain a null, NaN or infinity are dropped. Vectors may differ in
    length; missing components are treated as 0.
    """
    dense = vectors.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    return dense.filter(forall("vector", lambda x: F.abs(x) < math.inf)).select(
        "id",
        transform("vector", lambda _, position: position).alias("terms"),
        transform("vector", lambda x: floor(x * scale)).alias("weights"),
    )


def top_k_search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    postings_per_shard: int = POSTINGS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k`` hits.

    Every vector except the one with the query's id is a candidate, scoring 0 if it shares no terms.
    Ties resolve to the smaller id, and a query returns fewer than ``k`` rows only if the corpus is
    too small. Duplicate ids are deduplicated by keeping the greatest vector. Rows containing a null
    are excluded, as are vectors with an L2 norm of 2^31 or more, whose scores could overflow 64
    bits. Other columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus = _clean_vectors(corpus)
    queries = _clean_vectors(queries)
    num_postings = corpus.agg(F.sum(size("terms") + 1)).first()[0] or 1
    num_shards = math.ceil(num_postings / postings_per_shard)
    num_blocks = math.ceil(max(queries.count(), 1) / queries_per_block)

    def search_shard(documents: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(documents):
            index = InvertedIndex(documents)
            for query in query_block.to_pylist():
                terms, weights = (
                    np.array(query[name], np.int64) for name in ("terms", "weights")
                )
                ids, scores = index.search(terms, weights, k + 1)
                hits = np.stack((np.full(len(ids), query["id"]), ids, scores))
                results.append(hits[:, ids != query["id"]][:, :k])
        return pa.table(list(np.hstack(results)), ["query_id", "id", "score"])

    corpus_shards = corpus.withColumns(
        {
            "shard": _hash_partition_id(num_shards),
            "block": _explode_partition_ids(num_blocks),
        }
    )
    query_blocks = queries.withColumns(
        {
            "shard": _explode_partition_ids(num_shards),
            "block": _hash_partition_id(num_blocks),
        }
    )
    cogrouped = corpus_shards.groupBy("shard", "block").cogroup(
        query_blocks.groupBy("shard", "block")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, id long, score long")
        .select("query_id", row_number().over(rank_window).alias("rank"), "id", "score")
        .filter(col("rank") <= k)
    )


class Postings:
    """Posting list for one term: the sorted documents containing it and its weight in each.

    A list covering more than half of its shard is also stored as a dense array for direct lookup.
    """

    def __init__(self, documents: np.ndarray, weights: np.ndarray, shard_size: int):
        self.documents = documents
        self.weights = weights
        self._by_position = None
        if 2 * len(documents) > shard_size:
            self._by_position = np.zeros(shard_size, np.int64)
            self._by_position[documents] = weights

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        """Add ``query_weight`` times each posting's weight to its document's score, in place."""
        if self._by_position is None:
            np.add.at(scores, self.documents, query_weight * self.weights)
        else:
            scores += query_weight * self._by_position

    def probe(self, candidates: np.ndarray) -> np.ndarray:
        """Look up the term's weight in each candidate document."""
        if self._by_position is not None:
            return self._by_position[candidates]
        positions = self.documents[:-1].searchsorted(candidates)
        return (self.documents[positions] == candidates) * self.weights[positions]


Query = list[tuple[Postings, int]]


class InvertedIndex:
    """One shard's posting lists, each sorted by document and with its min and max weights."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by("id")
        self._ids = documents["id"].to_numpy()
        terms = pc.list_flatten(documents["terms"]).to_numpy()
        weights = pc.list_flatten(documents["weights"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        order = order[weights[order] != 0]
        self._documents = pc.list_parent_indices(documents["terms"]).to_numpy()[order]
        self._weights = weights[order]
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._offsets = np.append(starts, len(order)).tolist()
        self._lowest = np.minimum.reduceat(self._weights, starts)
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._opened: dict[int, Postings] = {}

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int):
        """Return the ids and scores of the top ``k`` documents in descending score order."""
        term_indices = np.searchsorted(self._terms, terms)
        is_indexed = term_indices < np.searchsorted(self._terms, terms, "right")
        term_indices = term_indices[is_indexed]
        weights = weights[is_indexed]
        upper_bounds = np.maximum(
            weights * self._lowest[term_indices], weights * self._highest[term_indices]
        ).clip(0)
        order = np.argsort(upper_bounds)
        query = list(
            zip(
                map(self._postings, term_indices[order].tolist()),
                weights[order].tolist(),
            )
        )
        # Upper bound on the combined score contribution of each term and all lower-impact terms.
        cumulative_bounds = np.cumsum(upper_bounds[order], dtype=float) * _BOUND_MARGIN

        threshold = _compute_initial_threshold(query, k)
        num_nonessential = int(np.searchsorted(cumulative_bounds, threshold))
        scores = np.zeros(len(self._ids), np.int64)
        for postings, weight in query[num_nonessential:]:
            postings.traverse(weight, scores)

        # By construction, a document in no essential list cannot reach a positive threshold.
        nonessential_bound = (
            cumulative_bounds[num_nonessential - 1] if num_nonessential else 0
        )
        candidates = np.flatnonzero(threshold - scores <= nonessential_bound)
        scores = scores[candidates]
        if len(candidates) > k:
            partial_top_k = np.argpartition(scores, -k)[-k:]
            full_scores = scores[partial_top_k] + _score_candidates(
                query[:num_nonessential], candidates[partial_top_k]
            )
            threshold = max(threshold, full_scores.min())
        for i in reversed(range(num_nonessential)):
            is_competitive = threshold - scores <= cumulative_bounds[i]
            candidates = candidates[is_competitive]
            scores = scores[is_competitive] + _score_candidates([query[i]], candidates)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self._ids[candidates[top_k]], scores[top_k]

    def _postings(self, term_index: int) -> Postings:
        if term_index not in self._opened:
            term_slice = slice(self._offsets[term_index], self._offsets[term_index + 1])
            self._opened[term_index] = Postings(
                self._documents[term_slice], self._weights[term_slice], len(self._ids)
            )
        return self._opened[term_index]


def _compute_initial_threshold(query: Query, k: int) -> int:
    """Return a lower bound on the k-th best score, seeded from the highest-impact term."""
    if not query or len(query[-1][0].documents) < k:
        return _NO_THRESHOLD
    postings, weight = query[-1]
    num_seeds = min(k * _SEEDS_PER_RESULT, len(postings.documents))
    seeds = postings.documents[
        np.argpartition(weight * postings.weights, -num_seeds)[-num_seeds:]
    ]
    return np.sort(_score_candidates(query, seeds))[-k]


def _score_candidates(query: Query, candidates: np.ndarray) -> np.ndarray:
    """Compute the given query terms' contribution to each candidate's score."""
    scores = np.zeros(len(candidates), np.int64)
    for postings, weight in query:
        scores += weight * postings.probe(candidates)
    return scores


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(id) AS id", "terms", "CAST(weights AS array<long>)"
    )
    squared_norm = aggregate("weights", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    is_complete = expr("id IS NOT NULL AND size(array_compact(terms)) = size(weights)")
    return materialize(
        typed.filter(is_complete & (squared_norm < 2.0**62))
        .groupBy("id")
        .agg(F.max(struct("weights", "terms")).alias("vector"))
        .select("id", "vector.*"),
        "vectors",
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))
