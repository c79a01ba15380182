"""Exact top-k BM25 search over a sharded inverted index.

Shards are built within each input partition, without a shuffle. Document frequencies and lengths are
aggregated across shards, so scores match those of an unsharded index. Queries are batched into blocks,
each block is run against every shard (see `wand`), and the per-shard top hits are merged by tree aggregation.
Shards are searched in stages of increasing size. A query's k-th best score so far is the threshold (`floors`)
for the next stage, which prunes anything below it. The cost still scales with queries times documents.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.llm.arrays import sizes_to_offsets
from cardsieve.llm.blocks import chunk_by_size, slice_batches
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import Batches, Columns, map_columns
from cardsieve.llm.scratch import materialize
from cardsieve.llm.wand import BM25, MAX_DOCUMENTS, InvertedIndex, ShardSearcher

_INDEX = "doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, slots binary, counts binary"
_HITS = "query_id long, block long, slot int, shard long, hits array<struct<cost: double, doc_id: long>>"
_FLOORS = "array<struct<slot: int, score: double>>"
_QUERY_BLOCK_BYTES = 24 << 20
_LISTS_PER_MERGE = 1024
_STAGE_GROWTH = 8


class SearchIndex:
    """A materialized document index that can be reused across query sets.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are identified
    by 64-bit hashes. Null and empty texts count towards corpus statistics but never match. See `Corpus` for
    how null and duplicate document or query ids are handled.

    Args:
        docs: the documents to index.
        k1: term frequency saturation. Higher values saturate more slowly.
        b: strength of document length normalisation, from 0 to 1.
        shard_bytes: approximate maximum bytes of text per shard.
    """

    def __init__(
        self,
        docs: DataFrame,
        k1: float = 1.2,
        b: float = 0.75,
        shard_bytes: int = 32 << 20,
    ):
        self._shards = _build_index_table(Corpus.of(docs).texts, shard_bytes)
        word_count = aggregate(
            "lengths", lit(0).cast("long"), lambda acc, length: acc + length
        )
        totals = self._shards.agg(
            count("*"), F.sum(F.size("lengths")), F.sum(word_count)
        ).first()
        n_shards, n_documents, n_words = (total or 0 for total in totals)
        self._ranking = BM25(
            n_documents, n_words / n_documents if n_words else 1.0, k1, b
        )
        self._stages = _split_into_stages(self._shards, n_shards)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the top `k` documents for each row of `queries`, a DataFrame of `query_id` and `text`.

        Each distinct query term counts once. Only documents that share a term with the query match, so a
        query may return fewer than `k` rows, or none. Ties are broken by ascending `doc_id`.

        Returns:
            `query_id`, `rank` (1-based), `doc_id` and `score`.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        blocks, top_k = self._query_blocks(queries), None
        for shards, n_shards in self._stages:
            stage_queries = _with_score_thresholds(blocks, top_k, k).select(
                struct("*").alias("queries")
            )
            # Both sides are materialized, so each task reads its shard and query block directly, with no broadcast.
            pairs = stage_queries.hint("shuffle_replicate_nl").join(
                shards.select(struct("*").alias("shard"))
            )
            hits = map_columns(pairs, partial(_search_shards, self._ranking, k), _HITS)
            top_k = (
                _merged(hits, n_shards, k)
                if top_k is None
                else _merged(hits.unionByName(top_k), n_shards + 1, k)
            )
            if shards is not self._stages[-1][0]:
                top_k = materialize(top_k)
        ranked = top_k.select("query_id", posexplode("hits").alias("place", "hit"))
        return ranked.selectExpr(
            "query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score"
        )

    def _query_blocks(self, queries: DataFrame) -> DataFrame:
        """Index the queries in blocks and add the corpus document `frequencies` of each block's terms."""
        query_corpus = Corpus.of(
            queries.select(col("query_id").alias("doc_id"), "text")
        )
        repartitioned = query_corpus.texts.repartition(
            max(1, math.ceil(query_corpus.n_bytes / _QUERY_BLOCK_BYTES))
        )
        blocks = _build_index_table(repartitioned, 2 * _QUERY_BLOCK_BYTES)
        shard_terms = self._shards.select(inline(arrays_zip("terms", "sizes")))
        doc_frequencies = shard_terms.groupBy(col("terms").alias("term")).agg(
            F.sum("sizes").alias("frequency")
        )
        entry = struct("term", coalesce("frequency", lit(0)).alias("frequency"))
        block_frequencies = (
            blocks.select("number", explode("terms").alias("term"))
            .join(doc_frequencies, "term", "left")
            .groupBy("number")
            .agg(sort_array(collect_list(entry)).frequency.alias("frequencies"))
        )
        # Each query term counts once, so clear the term counts to avoid sending them to the shards.
        return materialize(
            blocks.withColumn("counts", lit(b"")).join(block_frequencies, "number")
        )


def _split_into_stages(shards: DataFrame, n_shards: int) -> list[tuple[DataFrame, int]]:
    """Split the shards into stages, returned as (shards, shard count) pairs. A small index has a single stage."""
    ends = [n_shards]
    while ends[0] >= 2 * _STAGE_GROWTH:
        ends.insert(0, ends[0] // _STAGE_GROWTH)
    stages, remaining = [], shards
    for start, end in pairwise([0, *ends[:-1]]):
        last_shard_id = (
            shards.select("number").orderBy("number").offset(end - 1).first()[0]
        )
        stages.append(
            (materialize(remaining.filter(col("number") <= last_shard_id)), end - start)
        )
        remaining = shards.filter(col("number") > last_shard_id)
    return [*stages, (remaining, n_shards - sum(size for _, size in stages))]


def _with_score_thresholds(
    blocks: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add `floors` to each block: the slot and k-th best score of each query that has `k` hits in `top_k`."""
    empty = array().cast(_FLOORS)
    if top_k is None:
        return blocks.withColumn("floors", empty)
    thresholds = (
        top_k.filter(F.size("hits") == k)
        .groupBy(col("block").alias("number"))
        .agg(
            collect_list(
                struct("slot", (-get("hits", k - 1).cost).alias("score"))
            ).alias("floors")
        )
    )
    return materialize(
        blocks.join(thresholds, "number", "left").withColumn(
            "floors", coalesce("floors", empty)
        )
    )


def _merged(hits: DataFrame, lists: int, k: int) -> DataFrame:
    """Tree-aggregate up to `lists` rows per query into one row with its top `k` hits."""
    while lists > 1:
        lists = math.ceil(lists / _LISTS_PER_MERGE)
        hits = hits.groupBy(
            "query_id",
            "block",
            "slot",
            pmod(xxhash64("shard"), lit(lists)).alias("shard"),
        ).agg(F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits"))
    return hits


def _build_index_table(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Build and materialize a table with one inverted index per row, each identified by a unique `number`."""

    def build_indexes(batches: Batches) -> Iterator[Columns]:
        chunks = chunk_by_size(
            slice_batches(batches, max_bytes // 8 + 1),
            lambda part: part["text"].nbytes,
            max_bytes,
        )
        for batch in map(pa.concat_batches, chunks):
            for offset in range(0, batch.num_rows, MAX_DOCUMENTS):
                rows = batch.slice(offset, MAX_DOCUMENTS)
                index = InvertedIndex.of(
                    rows["doc_id"].to_numpy(), rows["text"].to_pylist()
                )
                fields = vars(index) | {
                    "slots": index.slots.tobytes(),
                    "counts": index.counts.tobytes(),
                }
                yield {
                    name: [value]
                    for name, value in (
                        fields | {"sizes": index.sizes.astype(np.int32)}
                    ).items()
                }

    return materialize(
        map_columns(texts, build_indexes, _INDEX).withColumn(
            "number", monotonically_increasing_id()
        )
    )


def _read_index(row: pa.StructScalar) -> InvertedIndex:
    arrays = {
        name: row[name].values.to_numpy().astype(np.int64)
        for name in ("doc_ids", "lengths", "terms", "sizes")
    }
    slots = row["slots"].as_buffer()
    counts = row["counts"].as_buffer()
    return InvertedIndex(
        **arrays,
        slots=np.frombuffer(slots, np.uint16),
        counts=np.frombuffer(counts, np.uint32)
    )


def _search_shards(ranking: BM25, k: int, batches: Batches) -> Iterator[Columns]:
    """Run each query block against its paired shard. Scores are negated so an ascending sort gives rank order."""
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["queries"]):
            queries = _read_index(block)
            weights = ranking.weights(block["frequencies"].values.to_numpy())
            thresholds = np.zeros(len(queries.doc_ids))
            known_thresholds = block["floors"].values
            thresholds[known_thresholds.field("slot").to_numpy()] = (
                known_thresholds.field("score").to_numpy()
            )
            scores, doc_ids = ShardSearcher(_read_index(shard), ranking).search(
                queries, weights, k, thresholds
            )
            is_hit = scores > 0
            slots = np.flatnonzero(is_hit[:, 0])
            hits = pa.StructArray.from_arrays(
                [-scores[is_hit], doc_ids[is_hit]], ["cost", "doc_id"]
            )
            yield {
                "query_id": queries.doc_ids[slots],
                "block": np.full(len(slots), block["number"].as_py()),
                "slot": slots,
                "shard": np.full(len(slots), shard["number"].as_py()),
                "hits": pa.ListArray.from_arrays(
                    sizes_to_offsets(is_hit[slots].sum(axis=1)), hits
                ),
            }
