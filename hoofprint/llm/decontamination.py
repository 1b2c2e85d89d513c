"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A single corpus scan extracts excerpts around seeds that may occur in the benchmark. The distinct windows of those
excerpts are joined to the benchmark windows by seed, and each candidate pair is verified once, word by word.

Benchmarks contain many shared phrases, and joining on one would pair every document containing it with every item
containing it. Windows with a hot (high-frequency) seed are therefore joined on their complete masks, which include the
surrounding words and match only true overlaps. In both cases a document window joins to a bounded number of *passages*:
single benchmark windows, or groups of windows that are equal under a complete mask. This is enough to flag contaminated
documents. Only the reports resolve individual items, once per group of regions with the same passages and positions.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hoofprint.functions.sql import columns, transform_array, aliased_columns
from hoofprint.llm.batches import lists_of, map_column, lengths_to_offsets
from hoofprint.llm.documents import KEY, key, text, exclude_documents
from hoofprint.llm.spaced_seeds import (
    SpacedSeeds,
    build_bloom_filter,
    probe_bloom_filter,
    rolling_seeds,
    window_seeds,
)
from hoofprint.llm.words import WordHasher, Words
from hoofprint.operators.rows import first_per_key
from hoofprint.operators.skew import salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

SEED_KEY = ["seed", "mask"]

_EXCERPTS_TYPE = "array<struct<words: array<bigint>, starts: array<int>, ends: array<int>, sizes: array<int>>>"
_OVERLAP_TYPE = "struct<first_word: int, last_word: int, matched_words: int, substituted_words: int, item_words: int>"


class BenchmarkIndex(NamedTuple):
    """Tokenized benchmark `items`, index `entries` mapping seeds to windows and passages, and the window sizes.

    The Bloom filter contains the seeds of all windows, plus the bitwise complement of each hot seed.
    """

    rule: SpacedSeeds
    items: DataFrame
    entries: DataFrame
    sizes: list[int]
    bloom: Broadcast


def _explode_word_windows(rows: DataFrame, *kept: str) -> DataFrame:
    """Explode `words` into sliding windows for each of the row's `sizes`, with a `position` and `window` hash."""
    sized = rows.selectExpr(*kept, "words", "explode(sizes) AS size").filter(
        "size BETWEEN 1 AND size(words)"
    )
    windows_expr = (
        "transform(sequence(1, size(words) - size + 1), at -> slice(words, at, size))"
    )
    windows = sized.selectExpr(
        *kept, f"posexplode({windows_expr}) AS (position, words)"
    )
    return windows.withColumns(columns(window="xxhash64(words)"))


def _with_seeds(
    windows: DataFrame, seed_fn: Callable[[pa.ListArray], np.ndarray]
) -> DataFrame:
    """Deduplicate the windows and return one row per window and seed."""

    def build_seed_lists(words: pa.ListArray) -> list:
        seed_matrix = seed_fn(words)
        window_indices, *seeds = seed_matrix[
            :, np.argsort(seed_matrix[0], kind="stable")
        ]
        offsets = np.searchsorted(window_indices, np.arange(len(words) + 1))
        return [words, lists_of(pa.StructArray.from_arrays(seeds, SEED_KEY), offsets)]

    output_schema = (
        "words array<bigint>, seeds array<struct<seed: bigint, mask: bigint>>"
    )
    seeded = map_column(
        windows.select("window", "words").distinct(),
        "words",
        build_seed_lists,
        output_schema,
    )
    return seeded.selectExpr("window", "words", "inline(seeds)")


def _hash_words(hasher: WordHasher, texts: pa.Array) -> list:
    words = hasher(texts)
    return [lists_of(words.hashes.view(np.int64), words.word_offsets)]


def index_benchmark(benchmark: DataFrame, rule: SpacedSeeds) -> BenchmarkIndex:
    items = (
        benchmark.select("item_id", text())
        .distinct()
        .selectExpr("*", "xxhash64(item_id, text) AS item")
    )
    items = map_column(
        items, "text", partial(_hash_words, WordHasher()), "words array<bigint>"
    )
    sized = items.filter("size(words) > 0").withColumns(
        columns(sizes=f"array(least(size(words), {rule.window}))")
    )
    items, item_metrics = materialize_with_metrics(
        materialize, sized, sizes="array_join(collect_set(string(sizes[0])), ' ')"
    )

    placed_seeds = materialize(
        _with_seeds(
            _explode_word_windows(items), partial(window_seeds, masks_of=rule.placings)
        )
    )
    hot_seeds = placed_seeds.groupBy(*SEED_KEY).count().filter(f"count > {rule.crowd}")
    complete_seeds = _with_seeds(
        placed_seeds.join(hot_seeds, SEED_KEY, "left_semi"),
        partial(window_seeds, masks_of=rule.complete_masks),
    )
    entries = (
        placed_seeds.join(hot_seeds, SEED_KEY, "left_anti")
        .withColumns(columns(passage="window"))
        .unionByName(
            complete_seeds.withColumns(columns(passage="xxhash64(seed, mask)"))
        )
    )
    entries, entry_metrics = materialize_with_metrics(
        materialize, entries, seeds="approx_count_distinct(seed)"
    )
    bloom_keys = entries.select("seed").union(
        hot_seeds.selectExpr("explode(array(seed, ~seed))")
    )
    bloom = benchmark.sparkSession.sparkContext.broadcast(
        build_bloom_filter(bloom_keys, entry_metrics["seeds"], rule.filter_bits)
    )
    return BenchmarkIndex(
        rule, items, entries, sorted(map(int, item_metrics["sizes"].split())), bloom
    )


def _find_candidate_hits(
    words: Words, masks: list[tuple[int, str]], bloom: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, position and window size of each seed passing the Bloom filter, sorted by position."""
    hits = [np.empty((3, 0), np.int64)]
    for size, mask in masks:
        positions = probe_bloom_filter(
            rolling_seeds(words.hashes.view(np.int64), mask), bloom
        )
        text_indices = np.searchsorted(words.word_offsets, positions, "right") - 1
        in_bounds = positions + len(mask) <= words.word_offsets[text_indices + 1]
        hits.append(
            np.stack([text_indices, positions, np.full(len(text_indices), size)])[
                :, in_bounds
            ]
        )
    hits = np.hstack(hits)
    return tuple(hits[:, np.argsort(hits[1], kind="stable")])


def _slice_excerpts(
    hasher: WordHasher, masks: list[tuple[int, str]], bloom: Broadcast, texts: pa.Array
) -> list:
    """Extract the excerpts around each text's candidate hits, covering every window that contains a hit."""
    words = hasher(texts)
    max_window = max((size for size, _ in masks), default=0)
    text_indices, positions, sizes = _find_candidate_hits(words, masks, bloom.value)
    starts_excerpt = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(positions, prepend=0) > 2 * max_window
    )
    excerpts = [[] for _ in range(len(texts))]
    for hit_start, hit_end in pairwise(
        [*np.flatnonzero(starts_excerpt), len(positions)]
    ):
        text_index = text_indices[hit_start]
        start = max(positions[hit_start] - max_window, words.word_offsets[text_index])
        end = min(
            positions[hit_end - 1] + max_window, words.word_offsets[text_index + 1]
        )
        word_bounds = [
            (offsets[start:end] - words.text_offsets[text_index]).tolist()
            for offsets in (words.starts, words.ends)
        ]
        excerpts[text_index].append(
            (
                words.hashes[start:end].view(np.int64),
                *word_bounds,
                np.unique(sizes[hit_start:hit_end]).tolist(),
            )
        )
    return [excerpts]


def extract_candidate_excerpts(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Materialize the document excerpts that may overlap the benchmark, each with a unique `excerpt` ID."""
    masks = [
        (size, mask) for size in index.sizes for mask in index.rule.masks_for(size)
    ]
    slice_fn = partial(_slice_excerpts, WordHasher(), masks, index.bloom)
    return materialize(
        map_column(
            docs.select("doc_id", *key(), text()),
            "text",
            slice_fn,
            f"excerpts {_EXCERPTS_TYPE}",
        )
        .selectExpr("doc_id", *KEY, "inline(excerpts)")
        .selectExpr("*", "monotonically_increasing_id() AS excerpt")
    )


def _get_probe_seeds(
    rule: SpacedSeeds, bloom: Broadcast, windows: pa.ListArray
) -> np.ndarray:
    """Return seeds passing the Bloom filter, including complete-mask seeds for windows that may have a hot seed."""
    placed_seeds = window_seeds(windows, rule.placings)
    hot_window_indices = np.unique(
        placed_seeds[0, probe_bloom_filter(~placed_seeds[1], bloom.value)]
    )
    complete_seeds = window_seeds(windows.take(hot_window_indices), rule.complete_masks)
    complete_seeds[0] = hot_window_indices[complete_seeds[0]]
    seeds = np.hstack([placed_seeds, complete_seeds])
    return seeds[:, probe_bloom_filter(seeds[1], bloom.value)]


def find_candidate_pairs(excerpts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the distinct (`window`, `passage`) pairs that share a seed, with per-word match flags in `equal`."""
    probes = materialize(
        _with_seeds(
            _explode_word_windows(excerpts),
            partial(_get_probe_seeds, index.rule, index.bloom),
        )
    )
    deduplicated_entries = first_per_key(
        index.entries, [*SEED_KEY, "passage"], ["window"]
    )
    passages = deduplicated_entries.selectExpr(*SEED_KEY, "passage", "words AS theirs")
    hits = (
        salted_join(probes, passages, SEED_KEY, ["window"]).drop(*SEED_KEY).distinct()
    )
    return hits.selectExpr(
        "window",
        "passage",
        "zip_with(words, theirs, (word, other) -> word = other) AS equal",
    )


def _find_overlapping_windows(excerpts: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return each excerpt position whose window overlaps the benchmark, with the matching passages in `matches`."""
    verified = find_candidate_pairs(excerpts, index).filter(
        index.rule.tolerates("equal")
    )
    matches_expr = (
        "sort_array(collect_list(struct(passage, xxhash64(equal) AS agreement)))"
    )
    matches_by_window = verified.groupBy("window").agg(
        *aliased_columns(matches=matches_expr)
    )
    window_positions = _explode_word_windows(excerpts, "excerpt", *KEY).drop("words")
    return salted_join(
        window_positions, matches_by_window, ["window"], ["excerpt", "position"]
    )


def _find_overlap_regions(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return the overlapping excerpts, trimmed to start at their first matching window.

    Regions with the same match signature (`kind`) overlap every item identically.
    """
    excerpts = extract_candidate_excerpts(docs, index)
    aggregations = aliased_columns(
        first="min(position)",
        evidence="sort_array(collect_list(struct(position, matches)))",
    )
    overlapping = excerpts.join(
        _find_overlapping_windows(excerpts, index)
        .groupBy("excerpt")
        .agg(*aggregations),
        "excerpt",
    )
    trimmed_arrays = {
        name: f"slice({name}, first + 1, size({name}))"
        for name in ("words", "starts", "ends")
    }
    shifted_evidence = transform_array(
        "evidence", "struct(item.position - first AS position, item.matches AS matches)"
    )
    regions = overlapping.select(
        "doc_id",
        *KEY,
        "excerpt",
        *aliased_columns(**trimmed_arrays, evidence=shifted_evidence),
    )
    return materialize(regions.withColumns(columns(kind="xxhash64(evidence)")))


def _get_match_positions(
    is_match: np.ndarray, window: int, min_matches: int
) -> tuple[np.ndarray, int]:
    """Return the matching word positions and the mismatch count across windows with at least `min_matches`."""
    prefix_sums = lengths_to_offsets(is_match)
    accepted = prefix_sums[window:] - prefix_sums[:-window] >= min_matches
    if not accepted.any():
        return np.empty(0, int), 0
    covered = np.convolve(accepted, np.ones(window, int)) > 0
    return np.flatnonzero(covered & is_match), np.count_nonzero(covered & ~is_match)


def _find_best_overlap(rule: SpacedSeeds, pair: dict) -> tuple | None:
    """Score each item-to-region alignment implied by a hit and return the first with the most matching words."""
    region_words = np.array(pair["words"])
    item_words = np.array(pair["item_words"])
    window = min(rule.window, len(item_words))
    min_matches = window - rule.tolerated(window)
    is_candidate_shift = np.zeros(len(region_words) + len(item_words), bool)
    for hit in pair["hits"]:
        positions = np.array(hit["positions"]) + len(item_words)
        for item_position in hit["item_positions"]:
            is_candidate_shift[positions - item_position] = True

    best_overlap, max_matches = None, 0
    for shift in np.flatnonzero(is_candidate_shift) - len(item_words):
        start = max(shift, 0)
        end = min(shift + len(item_words), len(region_words))
        if end - start > max_matches:
            matched, substituted = _get_match_positions(
                region_words[start:end] == item_words[start - shift : end - shift],
                window,
                min_matches,
            )
            if len(matched) > max_matches:
                max_matches = len(matched)
                best_overlap = (
                    start + matched[0],
                    start + matched[-1],
                    max_matches,
                    substituted,
                    len(item_words),
                )
    return best_overlap


def _score_overlaps(rule: SpacedSeeds, pairs: pa.Array) -> list:
    return [[_find_best_overlap(rule, pair.as_py()) for pair in pairs]]


def _item_overlaps(regions: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return one row per match signature (`kind`) and overlapping benchmark item."""
    unique_regions = first_per_key(
        regions.select("kind", "excerpt", "words", "evidence"), ["kind"], ["excerpt"]
    )
    region_passages = (
        unique_regions.selectExpr("kind", "inline(evidence)")
        .selectExpr("kind", "position", "explode(matches.passage) AS passage")
        .groupBy("kind", "passage")
        .agg(*aliased_columns(positions="collect_list(position)"))
    )
    item_passages = (
        _explode_word_windows(index.items, "item")
        .join(index.entries.select("window", "passage").distinct(), "window")
        .groupBy("item", "passage")
        .agg(*aliased_columns(item_positions="collect_list(position)"))
    )
    aggregations = aliased_columns(
        hits="collect_set(struct(positions, item_positions))"
    )
    pairs = materialize(
        region_passages.join(item_passages, "passage")
        .groupBy("kind", "item")
        .agg(*aggregations)
    )
    pairs_with_words = (
        salted_join(
            pairs,
            index.items.selectExpr("item", "item_id", "words AS item_words"),
            ["item"],
            ["kind"],
        )
        .join(unique_regions, "kind")
        .selectExpr(
            "kind", "item", "item_id", "struct(words, item_words, hits) AS pair"
        )
    )
    scored = map_column(
        pairs_with_words,
        "pair",
        partial(_score_overlaps, index.rule),
        f"overlap {_OVERLAP_TYPE}",
    )
    return scored.filter("overlap IS NOT NULL").selectExpr(
        "* EXCEPT (overlap)", "overlap.*"
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document region and overlapping benchmark item (`item_id`, `text`).

    `start` and `end` are code point offsets into the document. `matched_words` and `substituted_words` describe the
    best alignment (the first on ties), and `item_words` is the item's length. Case and punctuation are ignored.
    Null and empty texts never match, duplicate items count once, and a null `item_id` is preserved.
    """
    index = index_benchmark(benchmark, rule)
    regions = _find_overlap_regions(docs, index)
    return salted_join(
        regions, _item_overlaps(regions, index), ["kind"], ["excerpt"]
    ).select(
        "doc_id",
        "item_id",
        *aliased_columns(start="starts[first_word]", end="ends[last_word]"),
        "matched_words",
        "substituted_words",
        "item_words",
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Report whether each document is `contaminated`, and by how many items; see `find_benchmark_overlaps`.

    `item_id` is the item with the most `matched_words` (the smallest ID on ties), or null for a clean document.
    If the benchmark is empty, all documents are clean. Item counts are computed once per group of documents
    with the same set of match signatures.
    """
    index = index_benchmark(benchmark, rule)
    regions = _find_overlap_regions(docs, index)
    doc_signatures = materialize(
        regions.groupBy(*KEY).agg(
            *aliased_columns(kinds="sort_array(collect_set(kind))")
        )
    )
    signature_stats = (
        doc_signatures.select("kinds")
        .distinct()
        .selectExpr("xxhash64(kinds) AS case_id", "kinds")
        .selectExpr("case_id", "explode(kinds) AS kind")
        .join(_item_overlaps(regions, index), "kind")
        .groupBy("case_id")
        .agg(
            *aliased_columns(
                n_items="count(DISTINCT item)",
                worst="min(struct(-matched_words AS lack, item_id))",
            )
        )
    )
    doc_stats = salted_join(
        doc_signatures.selectExpr(*KEY, "xxhash64(kinds) AS case_id"),
        signature_stats,
        ["case_id"],
        KEY,
    )
    return (
        docs.select("doc_id", *key())
        .join(doc_stats, KEY, "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "nvl(n_items, 0) AS n_items",
            "worst.item_id",
            "nvl(-worst.lack, 0) AS matched_words",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that `find_benchmark_overlaps` would flag, without computing document-item pairs."""
    index = index_benchmark(benchmark, rule)
    return exclude_documents(
        docs,
        materialize(
            _find_overlapping_windows(extract_candidate_excerpts(docs, index), index)
            .select(*KEY)
            .distinct()
        ),
    )
