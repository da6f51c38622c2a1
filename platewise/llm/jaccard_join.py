"""Jaccard similarity self-join on word shingles, with Bayesian pruning of candidate pairs.

Documents that match on a band of MinHash values are candidates. Each pair's signatures are compared
incrementally, and the pair is pruned once it is unlikely to reach the threshold (Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012). The remaining pairs
are verified against their full texts.

Pairs are never materialized as rows. Each candidate is assigned to a home block of bounded size, usually
with its near duplicates, and pruning only outputs the blocks it must be compared against. A text is
therefore shuffled once per such block, regardless of how many bands or candidates it matches there. In an
oversized bucket, near-identical documents are compared with a single pivot only (see ``cores``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    struct,
    substring,
    xxhash64,
)

from platewise.functions.values import unique_column_name
from platewise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    strings_to_buffers,
    run_starts,
    slice_by_weight,
    text_or_empty,
)
from platewise.llm.cores import LARGE_GROUP_BLOCKS, SAFETY_MARGIN, find_cores, with_core
from platewise.llm.links import (
    LinkFinder,
    collapse_exact_duplicates,
    assign_clusters,
    find_tile_links,
)
from platewise.llm.tiles import (
    get_core_ids,
    assign_tiles,
    map_tiles,
    assign_block_pair_tile,
)
from platewise.llm.words import (
    GOLDEN_GAMMA,
    SHINGLE_WORDS,
    mix64,
    random_uint64,
    shingle_hashes,
)
from platewise.operators.joins import balanced_join, fits_broadcast
from platewise.storage import materialize, scratch_scope

N_HASHES = 128
HASHES_PER_STEP = 16

# Signatures store the lower 16 bits of each value. The resulting collisions can only add candidates, never drop them.
_SIGNATURE_DTYPE = np.dtype("<u2")
_BLOCK_BYTES = 2 << 20
_PAIRS_PER_BATCH = 1 << 17
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class BayesianFilter:
    """LSH band layout for candidate generation, and the minimum matches a pair needs after each pruning step."""

    band_size: int
    n_bands: int
    min_matches: tuple[int, ...]

    @classmethod
    def calibrated(cls, threshold: float, tolerance: float) -> BayesianFilter:
        """Choose the largest band size whose false negative rate at the threshold is at most ``tolerance``."""
        if not (0 < threshold <= 1 and 0 < tolerance < 1):
            raise ValueError("Threshold and tolerance must lie between 0 and 1.")
        layouts = (
            (size, n)
            for size in range(N_HASHES, 0, -1)
            for n in range(1, N_HASHES // size + 1)
        )
        layout = next(
            (
                (size, n)
                for size, n in layouts
                if (1 - threshold**size) ** n <= tolerance
            ),
            None,
        )
        if layout is None:
            raise ValueError(
                f"{N_HASHES} hashes cannot find a similarity of {threshold} that surely."
            )
        min_matches = (
            next(
                (
                    k
                    for k in range(n_compared)
                    if posterior_tail_probability(threshold, k, n_compared) >= tolerance
                ),
                n_compared,
            )
            for n_compared in range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
        )
        return cls(*layout, tuple(min_matches))

    def buckets(self, signature_col: str) -> Column:
        """Return a signature's bucket key for each band: a hash with the band index in its lowest byte."""
        band_bytes = self.band_size * _SIGNATURE_DTYPE.itemsize
        hashes = (
            xxhash64(substring(signature_col, 1 + band * band_bytes, band_bytes))
            for band in range(self.n_bands)
        )
        return array(
            *(
                shiftleft(band_hash, 8).bitwiseOR(band)
                for band, band_hash in enumerate(hashes)
            )
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of row indices that reach the minimum match count at every step."""
        n_matches = np.zeros(len(left), np.uint8)
        for hashes, n_required in zip(
            np.split(signatures, len(self.min_matches), axis=1), self.min_matches
        ):
            n_matches += (hashes[left] == hashes[right]).sum(axis=1, dtype=np.uint8)
            passed = n_matches >= n_required
            left = left[passed]
            right = right[passed]
            n_matches = n_matches[passed]
        return left, right

    def find_meetings(
        self, tiles: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Prune the pairs in bucket tiles and yield each document id with the home blocks of its remaining candidates."""
        signatures = (
            strings_to_buffers(tiles["signature"])[0]
            .view(_SIGNATURE_DTYPE)
            .reshape(-1, N_HASHES)
        )
        bands = signatures[:, : self.n_bands * self.band_size].reshape(
            -1, self.n_bands, self.band_size
        )
        band_keys = np.ascontiguousarray((bands @ random_uint64(self.band_size, 0)).T)
        bucket_band = tiles["group"].to_numpy() & 0xFF
        core_ids = get_core_ids(tiles)
        block_ids, block_idx = np.unique(tiles["home"].to_numpy(), return_inverse=True)
        for left, right in _iter_tile_pairs(tiles, offsets):
            is_cross_core = core_ids[left] != core_ids[right]
            left = left[is_cross_core]
            right = right[is_cross_core]
            # Deduplicate across bands: evaluate each pair only in its first matching band.
            for band, keys in enumerate(band_keys[: bucket_band[left].max(initial=0)]):
                is_new = (keys[left] != keys[right]) | (bucket_band[left] <= band)
                left, right = left[is_new], right[is_new]
            left, right = self.prune(signatures, left, right)
            row_block_keys = np.concatenate(
                [
                    left * len(block_ids) + block_idx[right],
                    right * len(block_ids) + block_idx[left],
                ]
            )
            rows, target_idx = np.divmod(np.unique(row_block_keys), len(block_ids))
            yield tiles.select(["id"]).take(rows).append_column(
                "other", pa.array(block_ids[target_idx])
            )


def posterior_tail_probability(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``, under a uniform prior.

    The tail of the beta posterior is computed as the equivalent binomial sum.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n_matches + 1)
    )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = 1e-6,
    block_size: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link and cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on whitespace and lowercased; a text shorter than a shingle counts as one shingle. Shingles
    are compared by their 64-bit hashes. Pairs below the threshold are never linked. A pair exactly at the
    threshold is missed with a probability of a few dozen times ``tolerance``, and more similar pairs far less
    often. ``block_size``, the number of documents per block, only affects how the work is partitioned.

    Returns one row per integer id with ``n_links``, the number of other documents directly linked to it,
    including exact duplicates; ``class_id``, the smallest id in its connected component; and ``kept``, true
    for that smallest id. A document has no links if its id is null or its text is null or blank. Rows that
    share an id count as one document.
    """
    bayes_filter = BayesianFilter.calibrated(threshold, tolerance)
    texts_df = docs.select(
        col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    sketch = map_texts(
        "text",
        lambda batch: _compute_signatures(batch, shingle_words, seed),
        "digest array<long>, signature binary",
    )

    def make_link_finder(min_similarity: float) -> LinkFinder:
        return (
            lambda tile, *indices: jaccard_matrix(
                *shingle_hashes(tile["text"], shingle_words), *indices
            )
            >= min_similarity
        )

    with scratch_scope(docs.sparkSession) as persist_result:
        sketches_df = texts_df.select(
            "id",
            "text_hash",
            octet_length("text").alias("n_bytes"),
            sketch.alias("sketch"),
        )
        deduped = collapse_exact_duplicates(
            sketches_df.select("id", "text_hash", "n_bytes", "sketch.*")
        )
        candidates_df, bucket_sizes_df = _find_candidates(
            deduped.originals, bayes_filter, block_size
        )
        cores = find_cores(
            entries=candidates_df.select(
                "id", "weight", explode("buckets.group").alias("group")
            ),
            crowds=bucket_sizes_df.filter(
                col("count") > LARGE_GROUP_BLOCKS * block_size
            ),
            contents=lambda ids_df: _lookup_candidate_texts(
                texts_df, candidates_df, ids_df
            ),
            within_half=make_link_finder((1 + threshold) / 2 + SAFETY_MARGIN),
        )
        assigned_df = _assign_home_blocks(with_core(candidates_df, cores))

        tiles_df = assign_tiles(
            assigned_df.select("id", "core", "home", "signature", inline("buckets")),
            4 * block_size,
        )
        target_blocks_df = map_tiles(
            tiles_df, "block", bayes_filter.find_meetings, "id long, other long"
        )
        target_blocks_df = target_blocks_df.groupBy("id").agg(
            collect_set("other").alias("others")
        )
        target_blocks_df = materialize(
            target_blocks_df.join(
                assigned_df.select("id", "text_hash", "copies", "core", "home"), "id"
            )
        )

        to_verify_df = texts_df.join(
            target_blocks_df.hint("shuffle_hash"), ["id", "text_hash"]
        ).dropDuplicates(["id", "text_hash"])
        exploded_df = to_verify_df.select(
            "id", "copies", "core", "text", "home", explode("others").alias("other")
        )
        tiles_df = assign_block_pair_tile(
            exploded_df.withColumn("group", lit(0)), col("home")
        ).drop("home")
        clusters_df = assign_clusters(
            deduped, cores, find_tile_links(tiles_df, make_link_finder(threshold))
        )
        return persist_result(clusters_df.toDF(id_col, "n_links", "class_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    clusters_df = cluster_by_jaccard(docs, threshold, id_col=id_col, text_col=text_col)
    key_col = unique_column_name(docs, "key")
    temp_col = unique_column_name(docs, "place")
    duplicate_ids_df = (
        clusters_df.filter(~col("kept"))
        .select(col(id_col).alias(temp_col))
        .hint("shuffle_hash")
    )
    # Partition rows with a null id by their text hash to avoid skew.
    keyed_df = docs.withColumn(
        key_col, coalesce(col(id_col).cast("long"), xxhash64(text_col))
    )
    deduped_df = keyed_df.join(
        duplicate_ids_df,
        (col(key_col) == col(temp_col)) & col(id_col).isNotNull(),
        "left_anti",
    )
    deduped_df = deduped_df.withColumn(
        temp_col,
        row_number().over(
            Window.partitionBy(key_col).orderBy(asc_nulls_last(text_col))
        ),
    )
    return deduped_df.filter((col(temp_col) == 1) | col(id_col).isNull()).drop(
        key_col, temp_col
    )


def jaccard_matrix(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarities between the texts indexed by ``left`` and ``right``.

    ``shingles`` holds the concatenated shingle hashes of all texts, delimited by ``offsets``. Intersection sizes
    are products of a binary incidence matrix with one column per shingle that occurs in multiple texts.
    """
    n_texts = len(offsets) - 1
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_idx = np.repeat(np.arange(n_texts), np.diff(offsets))[order]
    is_new = np.append(
        True, (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    )
    shingles = shingles[is_new]
    text_idx = text_idx[is_new]
    set_sizes = np.bincount(text_idx, minlength=n_texts)

    doc_freq = np.diff(run_starts(shingles), append=len(shingles))
    text_idx = text_idx[np.repeat(doc_freq > 1, doc_freq)]
    doc_freq = doc_freq[doc_freq > 1]
    starts = lengths_to_offsets(doc_freq)
    intersections = np.zeros((len(left), len(right)))
    for columns in slice_by_weight(np.full(len(doc_freq), n_texts), _CELLS_PER_BATCH):
        incidence = np.zeros((n_texts, columns.stop - columns.start), np.float32)
        column_idx = np.repeat(np.arange(incidence.shape[1]), doc_freq[columns])
        incidence[
            text_idx[starts[columns.start] : starts[columns.stop]], column_idx
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    intersections = np.where(left[:, None] == right, set_sizes[right], intersections)
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _compute_signatures(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    """Return each text's 128-bit shingle digest (null if it has no words) and its MinHash signature."""
    shingles, offsets = shingle_hashes(texts, shingle_words)
    starts = offsets[:-1]
    sums = np.column_stack(
        [
            np.add.reduceat(shingles, starts),
            np.add.reduceat(mix64(shingles + GOLDEN_GAMMA), starts),
        ]
    )
    digest_offsets = np.arange(0, sums.size + 1, 2, dtype=np.int32)
    digests = pa.ListArray.from_arrays(
        digest_offsets,
        sums.ravel().view(np.int64),
        mask=pa.array(shingles[starts] == 0),
    )

    values = shingles.astype(np.uint32) | 1
    minima = np.empty((len(texts), N_HASHES), _SIGNATURE_DTYPE)
    permuted = np.empty_like(values)
    for hash_idx, multiplier in enumerate(
        random_uint64(N_HASHES, seed).astype(np.uint32) | 1
    ):
        minima[:, hash_idx] = (
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            >> 1
        )
    signatures = pa.array(map(bytes, minima), pa.binary())
    return pa.StructArray.from_arrays([digests, signatures], ["digest", "signature"])


def _find_candidates(
    distinct_df: DataFrame, bayes_filter: BayesianFilter, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents that share an LSH bucket, and the sizes of those buckets as ``group, count``.

    Each document row includes its shared ``buckets`` and its ``weight``, the fraction of a block it occupies.
    """
    entries_df = distinct_df.select(
        "id", explode(bayes_filter.buckets("signature")).alias("group")
    )
    shared_buckets_df = entries_df.groupBy("group").agg(
        count("*").alias("count"), F.min("id").alias("leader")
    )
    shared_buckets_df = materialize(shared_buckets_df.filter(col("count") > 1))
    doc_buckets = balanced_join(
        entries_df, shared_buckets_df, "group", key_counts=shared_buckets_df
    ).groupBy("id")
    doc_buckets = doc_buckets.agg(
        collect_list(struct("group", "count")).alias("buckets"),
        F.min("leader").alias("leader"),
    )
    weight = greatest(lit(1 / block_size), col("n_bytes") / _BLOCK_BYTES).alias(
        "weight"
    )
    candidates_df = distinct_df.select(
        "id", "text_hash", "copies", "signature", weight
    ).join(doc_buckets, "id")
    return materialize(candidates_df), shared_buckets_df.drop("leader")


def _lookup_candidate_texts(
    texts_df: DataFrame, candidates_df: DataFrame, ids_df: DataFrame
) -> DataFrame:
    """Return one ``id, copies, text`` row for each candidate in ``ids_df``."""
    join_keys = ["id", "text_hash"]
    lookup_df = materialize(
        candidates_df.select(*join_keys, "copies").join(
            ids_df.hint("shuffle_hash"), "id"
        )
    )
    lookup_df = (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df)
        else lookup_df.hint("shuffle_hash")
    )
    return (
        texts_df.join(lookup_df, join_keys).dropDuplicates(join_keys).drop("text_hash")
    )


def _assign_home_blocks(candidates_df: DataFrame) -> DataFrame:
    """Assign each candidate to a ``home`` block.

    Members of a core are co-located, using as many blocks as their total weight requires. The remaining
    documents are grouped in the same way by the smallest id across their buckets.
    """
    keyed_df = candidates_df.withColumn(
        "family", xxhash64(col("core").isNull(), coalesce("core", "leader"))
    )
    large_groups_df = keyed_df.groupBy("family").agg(
        count("*").alias("count"), ceil(F.sum("weight")).alias("n_blocks")
    )
    large_groups_df = materialize(large_groups_df.filter(col("n_blocks") > 1))
    home_block = xxhash64("family", pmod(xxhash64("id"), "n_blocks"))
    joined_df = balanced_join(
        keyed_df, large_groups_df, "family", "left", key_counts=large_groups_df
    )
    return joined_df.select(
        "id",
        "text_hash",
        "copies",
        "signature",
        "buckets",
        "core",
        home_block.alias("home"),
    )


def _iter_tile_pairs(
    tiles: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices to compare within each tile, in bounded batches. Tiles must be sorted by block."""
    block, low, high = (tiles[name].to_numpy() for name in ("block", "low", "high"))
    row_idx = np.arange(len(block))
    tile_sizes = np.diff(offsets)
    tile_end = np.repeat(offsets[1:], tile_sizes)
    high_start = np.repeat(
        offsets[:-1] + np.add.reduceat(block == low, offsets[:-1], dtype=np.int64),
        tile_sizes,
    )
    right_start = np.where(
        low == high, row_idx + 1, np.where(block == low, high_start, tile_end)
    )
    n_pairs = tile_end - right_start
    for batch in slice_by_weight(n_pairs, _PAIRS_PER_BATCH):
        yield np.repeat(row_idx[batch], n_pairs[batch]), concat_ranges(
            right_start[batch], n_pairs[batch]
        )
