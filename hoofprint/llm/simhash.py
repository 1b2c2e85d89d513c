"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

Each table row holds one fingerprint's Hamming distances to a set of reference fingerprints (pivots). By the
triangle inequality, the difference between two rows in any column is a lower bound on the distance between their
fingerprints. Pairs whose largest difference exceeds the threshold are pruned, and the rest are verified exactly.

Pivot distances are too concentrated to use as a partition key, so tables are built per bucket (the `cell` column).
Two fingerprints within d bits must match on at least one of d + 1 disjoint bands, so they share that band's bucket.
Oversized buckets are split recursively on their remaining bits. No links are lost, and candidate pairs are never
materialised as rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.sql import aliased_columns, struct
from hoofprint.llm.batches import map_column
from hoofprint.llm.components import connected_components, merge_labels
from hoofprint.llm.documents import KEY, key, pack_documents, text
from hoofprint.operators.rows import first_per_key
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

BITS = 64
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Settings for SimHash near-duplicate detection.

    Documents are fingerprinted from shingles of `shingle_words` words and linked if their fingerprints differ in at
    most `max_distance` bits. `pivots` and `cell_rows` affect only performance, not results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    pivots: int = 32
    cell_rows: int = 1024

    def __post_init__(self):
        in_range = 0 <= self.max_distance < BITS and 0 < self.pivots <= BITS
        if not in_range or min(self.shingle_words, self.cell_rows) < 1:
            raise ValueError(f"Not possible with {BITS} bits: {self}")


def fingerprint(content: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes."""
    words = content.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def compute_pivot_distances(fingerprints: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return each fingerprint's Hamming distance to the first `n_pivots` rows of a Hadamard matrix.

    Any two of these rows are 32 bits apart, so no pivot is redundant.
    """
    hadamard_rows = np.bitwise_count(np.arange(n_pivots)[:, None] & np.arange(BITS)) & 1
    pivots = np.packbits(hadamard_rows, axis=1).view(np.uint64).ravel()
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def _link_buckets(
    buckets: np.ndarray, fingerprints: np.ndarray, rule: SimHash
) -> pa.RecordBatch:
    """Return the edges of a spanning forest of the near-duplicate pairs in each bucket. Buckets must be complete."""
    distances = compute_pivot_distances(fingerprints, rule.pivots)
    order = np.lexsort((distances[:, 0], buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    bits = fingerprints.view(np.uint64)
    labels = np.arange(len(buckets))

    # Compare each row with later rows while they share a bucket and are within the threshold on the first pivot.
    left, offset = np.arange(len(buckets)), 0
    while len(left):
        offset += 1
        left = left[left + offset < len(buckets)]
        left = left[
            (buckets[left + offset] == buckets[left])
            & (distances[left + offset, 0] - distances[left, 0] <= rule.max_distance)
        ]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= rule.max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= rule.max_distance
        ]
        merge_labels(labels, matches, matches + offset)
    linked = np.flatnonzero(labels != np.arange(len(buckets)))
    return pa.record_batch(
        [fingerprints[linked], fingerprints[labels[linked]]], names=["node", "other"]
    )


def _link_partition(
    rule: SimHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by bucket, buffering each batch's last bucket until it is complete."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["cell"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _link_buckets(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], rule
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _link_buckets(buckets, fingerprints, rule)


def _split_buckets(df: DataFrame, n_bands: int, width: int) -> DataFrame:
    """Explode each row into one sub-bucket per `width`-bit band of `rest`, removing that band from `rest`."""

    def low_bits(n_bits: int, value: str) -> str:
        return value if n_bits == BITS else f"({value} & {(1 << n_bits) - 1}L)"

    def build_sub_bucket(start: int) -> str:
        high_bits = (
            f"shiftleft(shiftrightunsigned(rest, {start + width}), {start})"
            if start + width < BITS
            else "0L"
        )
        band = low_bits(width, f"shiftrightunsigned(rest, {start})")
        return struct(
            cell=f"xxhash64(cell, {start}, {band})",
            rest=f"{high_bits} | {low_bits(start, 'rest')}",
        )

    return df.selectExpr(
        "fingerprint",
        f"inline(array({', '.join(build_sub_bucket(i * width) for i in range(n_bands))}))",
    )


def _assign_buckets(fingerprints: DataFrame, rule: SimHash) -> DataFrame:
    """Assign distinct fingerprints to small buckets so that every near-duplicate pair shares at least one."""
    n_bands = rule.max_distance + 1
    bits_left = BITS
    completed = []
    pending = fingerprints.selectExpr(
        "fingerprint", "0L AS cell", "fingerprint AS rest"
    )
    while width := bits_left // n_bands:
        pending, bits_left = _split_buckets(pending, n_bands, width), bits_left - width
        bucket_sizes = (
            pending.groupBy("cell").count().filter(f"count > {rule.cell_rows}")
        )
        oversized, stats = materialize_with_metrics(
            materialize, bucket_sizes, total="sum(count)"
        )
        if not stats["total"]:
            break
        hot_keys = find_hot_keys(oversized, ["cell"], stats["total"])
        joined = materialize(
            salted_join(pending, oversized, ["cell"], ["fingerprint"], "left", hot_keys)
        )
        completed.append(joined.filter("count IS NULL"))
        pending = joined.filter("count IS NOT NULL")
    return reduce(
        DataFrame.union,
        (level.select("cell", "fingerprint") for level in [*completed, pending]),
    )


def group_fingerprints(fingerprints: DataFrame, rule: SimHash = SimHash()) -> DataFrame:
    """Map each linked `fingerprint` to `root`, the smallest fingerprint in its connected component.

    The input must contain distinct signed fingerprints. Those with no near-duplicate are omitted.
    """
    edges = (
        _assign_buckets(fingerprints, rule)
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_link_partition, rule), "node bigint, other bigint")
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _compute_fingerprints(docs: DataFrame, rule: SimHash) -> DataFrame:
    def fingerprint_batch(texts: pa.Array) -> list[list[int]]:
        return [
            [
                fingerprint(content, rule.shingle_words)
                for content in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return map_column(
        docs.select("doc_id", *key(), text()),
        "text",
        fingerprint_batch,
        "fingerprint bigint",
    )


def _find_group_representatives(df: DataFrame, rule: SimHash) -> DataFrame:
    """Return each distinct `fingerprint`, its row `count`, and its group representative's id and `KEY` as `first`."""
    first_doc = f"min(struct(doc_id IS NULL AS unnamed, doc_id, {', '.join(KEY)}))"
    distinct = materialize(
        df.groupBy("fingerprint").agg(
            *aliased_columns(count="count(*)", first=first_doc)
        )
    )

    linked = materialize(
        group_fingerprints(distinct, rule).join(distinct, "fingerprint")
    )
    representatives = linked.groupBy("root").agg(*aliased_columns(leader="min(first)"))
    assignments = salted_join(
        linked.select("root", "fingerprint"), representatives, ["root"], ["fingerprint"]
    )
    return distinct.join(assignments, "fingerprint", "left").selectExpr(
        "fingerprint", "count", "nvl(leader, first) AS first"
    )


def near_duplicate_groups(docs: DataFrame, rule: SimHash = SimHash()) -> DataFrame:
    """Return each document's signed `fingerprint` and `component_id`, the smallest id in its connected component.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a
    single shingle. Null or blank text has fingerprint zero and is linked like any other. A bit set in exactly half
    the hashes is zero. Rows are linked by text alone, whether or not they share an id. A group with only null ids
    has a null `component_id`.
    """
    fingerprints = materialize(_compute_fingerprints(docs, rule))
    groups, stats = materialize_with_metrics(
        materialize, _find_group_representatives(fingerprints, rule), total="sum(count)"
    )
    joined = salted_join(
        fingerprints,
        groups,
        ["fingerprint"],
        KEY,
        hot=find_hot_keys(groups, ["fingerprint"], stats["total"]),
    )
    return joined.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(docs: DataFrame, rule: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the smallest id, even if duplicated."""
    representative_keys = materialize(
        _find_group_representatives(_compute_fingerprints(docs, rule), rule)
        .select("first.*")
        .select(*KEY)
        .distinct()
    )
    representatives = pack_documents(docs).join(representative_keys, KEY, "left_semi")
    tie_breaker = F.to_json(F.col("document").dropFields("text"))
    return first_per_key(
        representatives.withColumn("others", tie_breaker), KEY, ["others"]
    ).select("document.*")
