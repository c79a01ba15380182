"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Shingles are sorted by ascending corpus frequency. Two similar sets must share one of their first
few shingles, so only those *prefix* shingles are used as join keys. Each candidate pair must then pass

- the length filter: the sets are of similar size;
- the positional filter: enough shingles remain from the shared one onwards;
- the suffix filter: the Hamming distance between the suffixes' parity bitmaps is small enough;

before a single exact comparison of its sets. A large group of near-duplicates would still produce a
quadratic number of mostly redundant pairs. To avoid this, identical sets are deduplicated first, and each
document is compared with the pivot of its longest posting list. The main join then skips pairs already
connected by those edges, since they cannot change the connected components.

Per-key aggregates are materialised before being joined back to the rows. This lets Spark split skewed
join partitions automatically, which handles hot keys that fall below the salting threshold.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from cardsieve.llm.arrays import sizes_to_offsets, is_run_start
from cardsieve.llm.blocks import (
    Totals,
    aggregate_corpus_counts,
    map_blocks,
    read_totals,
    to_blocks,
)
from cardsieve.llm.corpus import Corpus
from cardsieve.llm.exchange import Columns
from cardsieve.llm.scratch import Scratch, materialize
from cardsieve.llm.words import hash_windows, hash_words
from cardsieve.operators.graph import find_connected_components
from cardsieve.operators.skew import skew_aware_join

_BITMAP_WORDS = 4
_MEMBERS_PER_SALT = 1024


@dataclass(frozen=True)
class _SimilarityThreshold:
    """A Jaccard threshold stored as the fraction `above / below`, so filters use exact integer arithmetic."""

    above: int
    below: int

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees a shared shingle with any similar set."""
        return size - -(-size * self.above // self.below) + 1

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.above + self.below) >= (size + other_size) * self.above

    def admits(self, x: Column, y: Column) -> Column:
        """Apply the length, positional and suffix filters to two postings of the same shingle.

        A similar pair always passes on its first shared shingle.
        """
        min_size = least(x.size, y.size)
        max_size = greatest(x.size, y.size)
        hamming_distance = sum(
            bit_count(x[f"bits_{i}"].bitwiseXOR(y[f"bits_{i}"]))
            for i in range(_BITMAP_WORDS)
        )
        return (
            (min_size * self.below >= max_size * self.above)
            & self.reached(least(x.rest, y.rest), x.size, y.size)
            & self.reached(
                shiftright(x.rest + y.rest - hamming_distance, 1), x.size, y.size
            )
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least `threshold`.

    Each document is represented by its set of `shingle_words`-word shingles, as 64-bit hashes. Words are
    split on ASCII whitespace, with A-Z lowercased. A shorter text forms a single shingle. Text that is null
    or has no words matches nothing. See `Corpus` for how null and duplicate ids are handled.

    Returns:
        One row per document: `doc_id`, `n_shingles`, and `component_id`, the smallest id in its group.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the threshold must be above 0 and at most 1"
        )
    limit = _SimilarityThreshold(
        *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
    )
    with Scratch(docs.sparkSession) as scratch:
        shingle_sets = _build_ordered_sets(
            Corpus.of(docs), shingle_words, limit, scratch
        )
        members = scratch.table(_with_representatives(shingle_sets, scratch))
        duplicates = members.filter(col("doc_id") != col("representative"))
        roots = _find_connected_components(
            shingle_sets.filter(F.size("prefix") > 0), duplicates, limit, scratch
        ).toDF("representative", "root")
        members_with_roots = skew_aware_join(
            members, roots, ["representative"], spread="doc_id", how="left"
        )
        component_id = coalesce("root", "representative").alias("component_id")
        return materialize(
            members_with_roots.select(
                "doc_id", col("size").alias("n_shingles"), component_id
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Rows with a null id are dropped. Among rows with the same id, one whose text sorts last is kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    canonical_ids = groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    # The sort-merge join leaves rows sorted by id, so deduplicating by id needs no second shuffle.
    retained_df = docs.join(canonical_ids.hint("merge"), "doc_id", "left_semi")
    row = max_by(struct(docs["*"]), coalesce("text", lit("")))
    return retained_df.groupBy("doc_id").agg(row.alias("row")).select("row.*")


def _build_shingle_sets(rows: pa.RecordBatch, shingle_words: int) -> list[np.ndarray]:
    shingle_sets = []
    for text in rows["text"].to_pylist():
        word_hashes = hash_words(text.lower())
        shingles = np.sort(
            hash_windows(word_hashes, min(shingle_words, len(word_hashes)))
        )
        shingle_sets.append(
            shingles[is_run_start(shingles)]
            + np.uint64(max(shingle_words - len(word_hashes), 0))
        )
    return shingle_sets


def _build_ordered_sets(
    corpus: Corpus, shingle_words: int, limit: _SimilarityThreshold, scratch: Scratch
) -> DataFrame:
    """Compute the `size` and `digest` of each document's shingle set.

    These columns are also populated for documents that may be similar to another:

    - `shingles`: the set, in ascending order of corpus frequency.
    - `prefix`: the prefix shingles that also occur in another document, starting at position `skipped`.
    - `bitmaps`: for each of those shingles, the parity bitmap of the suffix starting there.
    """

    def count_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            np.concatenate(_build_shingle_sets(rows, shingle_words)), return_counts=True
        )

    array_fields = "shingles array<long>, prefix array<long>, bitmaps array<long>"
    schema = f"doc_id long, size long, digest binary, skipped long, {array_fields}"
    with Scratch(corpus.texts.sparkSession) as local_scratch:
        blocks = local_scratch.table(to_blocks(corpus.texts))
        # Any ordering shared by all documents produces the same edges, so 32-bit keys are sufficient.
        blocks_with_counts = blocks.join(
            local_scratch.table(
                aggregate_corpus_counts(
                    blocks, count_shingles, corpus.shards, np.uint32
                )
            ),
            "block",
            "left",
        )
        return scratch.table(
            map_blocks(
                blocks_with_counts,
                partial(_order_block_sets, shingle_words, limit),
                schema,
            )
        )


def _order_block_sets(
    shingle_words: int,
    limit: _SimilarityThreshold,
    rows: pa.RecordBatch,
    totals: Totals,
) -> Columns:
    shingle_sets = _build_shingle_sets(rows, shingle_words)
    sizes = [len(shingles) for shingles in shingle_sets]
    frequencies = read_totals(totals)[
        np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    ]
    result = {
        name: [] for name in ("digest", "skipped", "shingles", "prefix", "bitmaps")
    }
    for shingles, frequency in zip(
        shingle_sets, np.split(frequencies, sizes_to_offsets(sizes)[1:-1])
    ):
        n_skipped = np.count_nonzero(frequency == 1)
        prefix_length = min(limit.prefix_length(len(shingles)), len(shingles))
        sorted_shingles = prefix = bitmaps = ()
        if n_skipped < prefix_length:
            sorted_shingles = shingles[np.argsort(frequency, kind="stable")].view(
                np.int64
            )
            prefix = sorted_shingles[n_skipped:prefix_length]
            bitmaps = _suffix_bitmaps(sorted_shingles)[n_skipped:prefix_length].ravel()
        result["digest"].append(blake2b(shingles, digest_size=16).digest())
        result["skipped"].append(n_skipped)
        result["shingles"].append(sorted_shingles)
        result["prefix"].append(prefix)
        result["bitmaps"].append(bitmaps)
    return {"doc_id": rows["doc_id"], "size": sizes, **result}


def _suffix_bitmaps(shingles: np.ndarray) -> np.ndarray:
    """Compute the parity bitmap of each suffix, where every shingle in the suffix toggles one bit."""
    bit_masks = np.zeros((len(shingles), _BITMAP_WORDS), np.int64)
    bit_masks[np.arange(len(shingles)), (shingles >> 6) % _BITMAP_WORDS] = 1 << (
        shingles & 63
    )
    return np.bitwise_xor.accumulate(bit_masks[::-1])[::-1]


def _with_representatives(shingle_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `doc_id` with its `size` and `representative`, the smallest id with an identical set.

    A document with an empty set is its own representative.
    """
    groups = (
        shingle_sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("copies"))
    )
    representatives = scratch.table(groups.filter("copies > 1").drop("copies"))
    members = skew_aware_join(
        shingle_sets.select("doc_id", "size", "digest"),
        representatives,
        ["digest"],
        spread="doc_id",
        how="left",
    )
    return members.select(
        "doc_id", "size", coalesce("first", "doc_id").alias("representative")
    )


def _find_connected_components(
    shingle_sets: DataFrame,
    duplicates: DataFrame,
    limit: _SimilarityThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Map each `node` to its component's `root`, excluding `duplicates` and the smallest id in each component."""
    postings = scratch.table(
        _find_candidate_postings(
            shingle_sets.join(duplicates, "doc_id", "left_anti"), limit, scratch
        )
    )
    pivot_pairs = scratch.table(_find_pivot_pairs(postings, limit))
    pivot_edges = scratch.table(_verify_pairs(pivot_pairs, shingle_sets, limit))
    roots = find_connected_components(pivot_edges)
    remaining_pairs = _find_unconnected_pairs(postings, roots, limit, scratch).join(
        pivot_pairs, ["a", "b"], "left_anti"
    )
    new_edges = scratch.table(
        _verify_pairs(scratch.table(remaining_pairs), shingle_sets, limit)
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_connected_components(roots.toDF("a", "b").unionByName(new_edges))
    )


def _find_candidate_postings(
    shingle_sets: DataFrame, limit: _SimilarityThreshold, scratch: Scratch
) -> DataFrame:
    """Return each `posting` of a prefix `shingle` that could match the smallest set in its posting list.

    `members` is the length of the posting list, and `pivot` is the posting where the shingle ranks earliest.
    """
    prefix_index = col("place")
    posting_struct = struct(
        (col("skipped") + prefix_index).alias("position"),
        "doc_id",
        "size",
        (col("size") - col("skipped") - prefix_index).alias("rest"),
        *(
            get("bitmaps", prefix_index * _BITMAP_WORDS + i).alias(f"bits_{i}")
            for i in range(_BITMAP_WORDS)
        ),
    )
    postings = shingle_sets.select("*", posexplode("prefix").alias("place", "shingle"))
    postings = postings.select("shingle", "doc_id", posting_struct.alias("posting"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("members"),
        F.min("posting").alias("pivot"),
        F.min("posting.size").alias("smallest"),
    )
    posting = col("posting")
    return (
        skew_aware_join(
            postings,
            scratch.table(shingle_stats.filter("members > 1")),
            ["shingle"],
            spread="doc_id",
        )
        .filter(limit.reached(posting.rest, posting.size, col("smallest")))
        .drop("smallest")
    )


def _pairs(a: Column, b: Column) -> list[Column]:
    return [least(a, b).alias("a"), greatest(a, b).alias("b")]


def _find_pivot_pairs(postings: DataFrame, limit: _SimilarityThreshold) -> DataFrame:
    """Pair each document with at most one pivot, from the longest posting list where the pair passes the filters."""
    posting, pivot = col("posting"), col("pivot")
    return (
        postings.filter((posting.doc_id != pivot.doc_id) & limit.admits(posting, pivot))
        .groupBy("doc_id")
        .agg(
            F.max(struct("members", pivot.doc_id.alias("partner"))).partner.alias(
                "partner"
            )
        )
        .select(*_pairs(col("doc_id"), col("partner")))
        .distinct()
    )


def _find_unconnected_pairs(
    postings: DataFrame, roots: DataFrame, limit: _SimilarityThreshold, scratch: Scratch
) -> DataFrame:
    """Find all pairs that share a prefix shingle, pass the filters and are not yet in the same component.

    At least one document of each pair is outside the largest component in the shingle's posting list, so
    only those documents form the probe side of the join. Long posting lists are salted: their members are
    hashed into salt buckets, and the probe rows are replicated to every bucket.
    """
    labelled_postings = scratch.table(
        postings.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).select(
            "shingle",
            "doc_id",
            "posting",
            coalesce("root", "doc_id").alias("group"),
            ceil(col("members") / _MEMBERS_PER_SALT).alias("salts"),
        )
    )
    multi_group_shingles = scratch.table(
        labelled_postings.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(struct("count", "group")).group.alias("largest"),
            count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    probe_postings = skew_aware_join(
        labelled_postings, multi_group_shingles, ["shingle"], spread="doc_id"
    ).filter(col("group") != col("largest"))
    salted_probes = probe_postings.select(
        "shingle",
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
        col("posting").alias("probe"),
        col("group").alias("probe_group"),
        "largest",
    )
    salted_members = labelled_postings.select(
        "shingle", pmod(xxhash64("doc_id"), "salts").alias("salt"), "posting", "group"
    )
    probe = col("probe")
    member = col("posting")
    group = col("group")
    return (
        salted_probes.join(salted_members, ["shingle", "salt"])
        .filter(
            ((group == col("largest")) | (group > col("probe_group")))
            & limit.admits(probe, member)
        )
        .select(*_pairs(probe.doc_id, member.doc_id))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, limit: _SimilarityThreshold
) -> DataFrame:
    """Return the candidate pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold."""
    exploded_pairs = pairs.select(
        "a",
        "b",
        explode(array("a", "b")).alias("doc_id"),
        xxhash64("a", "b").alias("pair"),
    )
    joined_df = skew_aware_join(
        exploded_pairs,
        shingle_sets.select("doc_id", "shingles"),
        ["doc_id"],
        spread="pair",
    )
    x, y = col("sets")[0], col("sets")[1]
    sizes = (
        F.size(shingles).cast("long") for shingles in (array_intersect(x, y), x, y)
    )
    pairs_with_sets = (
        joined_df.repartition("a", "b")
        .groupBy("a", "b")
        .agg(collect_list("shingles").alias("sets"))
    )
    return pairs_with_sets.filter(limit.reached(*sizes)).select("a", "b")
