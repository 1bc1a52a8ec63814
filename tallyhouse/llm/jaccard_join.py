"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Each text is represented by its set of ``width``-word shingles after ASCII lowercasing. A shorter
text forms a single shingle, and a text with no words matches nothing. Two texts are linked when
their intersection is at least ``percent`` of their union. Shingles are compared by 64-bit hashes.

Identical texts are deduplicated before the join. Candidate pairs share a token-combination
signature and are verified against their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus_counts import (
    apply_with_totals,
    compress_texts,
    count_hashes,
    partition_into_blocks,
    decompress_texts,
)
from tallyhouse.llm.frames import (
    join_by_text_key,
    broadcast_if_small,
    sliced_udf,
    slices,
    text_key,
    temp_column_name,
    with_struct_fields,
    written,
)
from tallyhouse.llm.prefix_signatures import CLASS_LIMITS, prefix_signatures
from tallyhouse.llm.ragged import (
    RaggedArray,
    hash_lowercase_words,
    hash_shingles,
    factorize_hashes,
)
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import (
    lookup_join,
    salted_many_to_many_join,
    assign_shard,
)
from tallyhouse.storage import Folder, temporary_folder

_MAX_HUB_PASSES = 8
# For smaller signature buckets, comparing all pairs is cheaper than a hub pass.
_CROWD = 30
_PAIRS_PER_SHARD = 2_000
_SHINGLES_PER_TILE = 250_000
_TEXTS_PER_TILE = 64
_BITMAP_BITS = 2_048
_SIGNED = "text_key binary, size long, signatures array<long>, reaches array<long>"
_OVERLAPS = "a binary, b binary, shared long, either long"
_SET_FIELDS = ("shingles", "bitmap")
_POSTING = ("signature", "text_key", "size", "reach")
_HOLDER = ("text_key", "size", "reach", "component")


def find_similarity_components(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's lowest id).

    Rows are linked by text, so a duplicate id can appear in more than one component. The component
    id is null only if the component has no non-null ids.
    """
    component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return _join_to_docs(docs, _build_duplicate_groups(docs, width, percent)).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate to one row per component, keeping the lowest id. Rows with no words are kept."""
    groups = _build_duplicate_groups(docs, width, percent).where(
        "size > 0 AND n_rows > 1"
    )
    group_lookup = groups.select(
        "text_key", "first_id", expr("text_key = first_key AS kept")
    )
    temp_col = temp_column_name()
    group = col(temp_col)
    joined = join_by_text_key(docs, written(group_lookup, "duplicate-groups"), temp_col)
    canonical_docs = joined.where(
        group["kept"] & col("doc_id").eqNullSafe(group["first_id"])
    )
    return (
        joined.where(group.isNull())
        .unionByName(canonical_docs.dropDuplicates([temp_col]))
        .drop(temp_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    class_limits: Sequence[int] = CLASS_LIMITS,
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every linked pair of distinct texts.

    Each text is identified by its lowest id. The number of pairs is quadratic in the number of
    near-duplicates of a text; computing components does not require enumerating them all.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        return written(
            _SignatureIndex(docs, width, percent, class_limits, temp_dir).links(),
            "pairs",
        )


def count_links(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it.

    Exact duplicates, including repeated rows, are counted without generating pairs. Rows with no
    words get 0. As in ``find_similar_pairs``, every link between distinct texts is verified.
    """
    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        index = _SignatureIndex(docs, width, percent, CLASS_LIMITS, temp_dir)
        counts = written(index.link_counts(), "link-counts")
    return _join_to_docs(docs, counts).select("doc_id", "n_links")


def _join_to_docs(docs: DataFrame, text_attributes: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` with the columns of ``text_attributes``, joined on text key."""
    return join_by_text_key(
        docs.select("doc_id", "text"), text_attributes, "own"
    ).select("doc_id", "own.*")


def _build_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``text_key``, ``size`` and the component's ``n_rows``, ``first_id`` and ``first_key``."""
    with temporary_folder(docs.sparkSession, "jaccard") as temp_dir:
        return written(
            _SignatureIndex(docs, width, percent, CLASS_LIMITS, temp_dir).groups(),
            "groups",
        )


class _SignatureIndex:
    """Inverted index from shared signatures to distinct texts, plus the candidates' shingle sets."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        percent: int,
        class_limits: Sequence[int],
        temp_dir: Folder,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be at least 1 and percent from 1 to 100")
        self._percent = percent
        self._write = write = partial(written, within=temp_dir)
        self._texts = write(_deduplicate_texts(docs), "texts")
        self._signed = write(
            _compute_text_signatures(self._texts, width, percent, class_limits),
            "signatures",
        )
        self._postings = write(self._useful_postings(), "postings")
        candidates = write(
            self._postings.select("text_key", "size").distinct(), "suspects"
        )
        self._regions = (
            candidates.agg(ceil(F.sum(_tile_fill_fraction()))).first()[0] or 1
        )
        candidates = self._texts.join(
            broadcast_if_small(candidates), "text_key", "left_semi"
        )

        def build_sets_and_bitmaps(texts: pa.Array) -> pa.Array:
            sets = _build_shingle_sets(decompress_texts(texts), width)
            return pa.StructArray.from_arrays(
                [sets.to_binary(), _build_bitmaps(sets)], _SET_FIELDS
            )

        shingle_struct = sliced_udf(
            build_sets_and_bitmaps, "shingles binary, bitmap array<long>"
        )("text")
        sets = with_struct_fields(candidates, shingle_struct).select(
            "text_key", *_SET_FIELDS
        )
        self._sets = write(sets, "sets")

    def links(self) -> DataFrame:
        links = self._all_links()
        for side in "ab":
            ids = self._texts.selectExpr(
                f"text_key AS {side}", f"first_id AS id_{side}"
            )
            links = links.join(ids, side)
        return links.selectExpr(
            "if(id_b < id_a, id_b, id_a) AS doc_id",
            "if(id_b < id_a, id_a, id_b) AS other_id",
            "jaccard",
        )

    def link_counts(self) -> DataFrame:
        edges = self._all_links().selectExpr(
            "stack(2, a, b, b, a) AS (text_key, partner)"
        )
        row_counts = self._texts.selectExpr("text_key AS partner", "n_rows AS n_links")
        near_counts = edges.join(row_counts, "partner").select("text_key", "n_links")
        texts = self._texts.join(self._signed.select("text_key", "size"), "text_key")
        exact_counts = texts.selectExpr(
            "text_key", "if(size > 0, n_rows - 1, 0) AS n_links"
        )
        return (
            near_counts.union(exact_counts)
            .groupBy("text_key")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def groups(self) -> DataFrame:
        texts = self._texts.join(self._signed.select("text_key", "size"), "text_key")
        texts = _with_component(texts, self._components())
        canonical = F.min(struct(isnull("first_id"), "first_id", "text_key"))
        component_stats = texts.groupBy("component").agg(
            F.sum("n_rows").alias("n_rows"),
            canonical["first_id"].alias("first_id"),
            canonical["text_key"].alias("first_key"),
        )
        members = texts.select("text_key", "size", "component")
        return lookup_join(members, component_stats, "component").drop("component")

    def _all_links(self) -> DataFrame:
        unresolved = self._write(
            _get_cross_component_postings(self._postings, None), "unsettled"
        )
        return self._verified(self._remaining_pairs(unresolved)).where("linked")

    def _components(self) -> DataFrame | None:
        """Compute connected components, skipping verification of already connected pairs.

        The first pass compares each text with one hub, connecting a cluster of near-duplicates in
        a linear number of comparisons. Later passes compare texts outside a cluster with all of
        its hubs and with each other's hubs. The final pass verifies every candidate pair that
        still spans two components, so the result is exact.
        """
        components, verified_passes = None, []

        def verify_and_merge(pairs: DataFrame) -> int:
            nonlocal components
            new_pairs = reduce(
                lambda acc, df: acc.join(df, ["a", "b"], "anti"), verified_passes, pairs
            )
            verified_passes.append(
                self._write(self._verified(new_pairs), "verified-pairs")
            )
            links = verified_passes[-1].where("linked").select("a", "b")
            if n_links := links.count():
                components = connected_components(
                    links.union(components) if components else links
                )
            return n_links

        n_new_links = verify_and_merge(self._first_pairs())
        while True:
            unresolved = self._write(
                _get_cross_component_postings(self._postings, components), "unsettled"
            )
            max_bucket_size = unresolved.agg(F.max("n_members")).first()[0]
            if max_bucket_size is None:
                return components
            if (
                min(max_bucket_size, n_new_links) > _CROWD
                and len(verified_passes) < _MAX_HUB_PASSES
            ):
                candidates = self._hub_offers(
                    unresolved.where("outsider"), unresolved, "outsider"
                )
                if n_new_links := verify_and_merge(_deduplicate_pairs(candidates)):
                    continue
            verify_and_merge(self._remaining_pairs(unresolved))
            return components

    def _may_link(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the threshold given ``overlap`` shared shingles."""
        return overlap * (100 + self._percent) >= self._percent * (size + other_size)

    def _pair_may_link(self) -> Column:
        max_overlap = least("reach", "other.reach")
        return self._may_link(max_overlap, col("size"), col("other.size"))

    def _useful_postings(self) -> DataFrame:
        """Return postings of shared signatures whose set sizes and overlap bound allow a link."""
        entries = inline(arrays_zip("signatures", "reaches")).alias(
            "signature", "reach"
        )
        postings = self._signed.select("text_key", "size", entries)
        max_overlap, size = col("reach"), col("size")
        min_size = F.min(when(self._may_link(max_overlap, size, size), size)).alias(
            "smallest"
        )
        buckets = postings.groupBy("signature").agg(
            F.count("*").alias("members"), min_size
        )
        buckets = buckets.where("members > 1 AND smallest IS NOT NULL")
        shared_postings = lookup_join(postings, buckets, "signature")
        return shared_postings.where(
            self._may_link(max_overlap, size, col("smallest"))
        ).select(*_POSTING)

    def _hub_offers(
        self, probes: DataFrame, postings: DataFrame, *group_cols: str
    ) -> DataFrame:
        """Pair each probe with its signature's hub, the posting with the lowest ``size - reach``.

        With ``group_cols``, one hub is selected per signature and group.
        """
        sort_key = struct(expr("size - reach AS oddity"), *_HOLDER)
        hubs = postings.groupBy("signature", *group_cols).agg(
            F.min(sort_key).alias("other"), F.count("*").alias("holders")
        )
        candidates = lookup_join(probes, hubs.drop(*group_cols), "signature")
        n_probes = col("n_outsiders" if group_cols else "holders")
        candidates = candidates.where("component <> other.component").where(
            self._pair_may_link()
        )
        return candidates.select("*", self._tile("other.text_key", n_probes, lit(1)))

    def _first_pairs(self) -> DataFrame:
        """Pair each text with the hub of its rarest shared signature."""
        postings = _with_component(self._postings, None)
        best_hub = F.min(struct(-col("reach"), "other", "tile")).alias("best")
        candidates = (
            self._hub_offers(postings, postings).groupBy("text_key").agg(best_hub)
        )
        return _deduplicate_pairs(
            candidates.select("text_key", "best.other", "best.tile")
        )

    def _remaining_pairs(self, unresolved: DataFrame) -> DataFrame:
        """Generate cross-component candidate pairs per signature, salting large buckets.

        A text just below the threshold for a cluster shares signatures with all of its members.
        Applying the bitmap filter in the join prunes most of those pairs before they are emitted.
        """
        members = unresolved.join(self._sets.select("text_key", "bitmap"), "text_key")
        members = self._write(members, "members")
        other = struct(*_HOLDER, "bitmap").alias("other")
        outsiders = members.where("outsider").select("signature", other)
        candidates = salted_many_to_many_join(
            members, outsiders, "signature", _PAIRS_PER_SHARD
        )
        is_canonical_pair = expr("NOT outsider OR component < other.component")
        bit_diffs = zip_with(
            "bitmap", "other.bitmap", lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        sizes = col("size"), col("other.size")
        max_overlap = (
            sum(sizes) - aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
        ) / 2
        candidates = candidates.where(
            is_canonical_pair
            & self._pair_may_link()
            & self._may_link(max_overlap, *sizes)
        )
        tile = self._tile("largest", col("n_members"), col("n_outsiders"))
        return _deduplicate_pairs(candidates.select("text_key", "other", tile))

    def _tile(
        self, cluster_col: str, left_count: Column, right_count: Column
    ) -> Column:
        """Assign each pair to a tile, a partition of pairs that covers few distinct texts.

        Small clusters share a tile, while large clusters are split into a grid of tiles.
        """

        def get_shard(key: str, count: Column) -> Column:
            return assign_shard(key, ceil(count * _tile_fill_fraction()))

        region = pmod(xxhash64(cluster_col), lit(self._regions))
        grid_cell = get_shard("text_key", left_count), get_shard(
            "other.text_key", right_count
        )
        return xxhash64(region, *grid_cell).alias("tile")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Compute exact Jaccard similarity, shuffling each set once per tile instead of per pair."""
        pairs = self._write(pairs, "pairs")
        tile_texts = pairs.selectExpr(
            "tile AS wanted_in", "explode(array(a, b)) AS text_key"
        )
        sets = (
            tile_texts.distinct()
            .join(self._sets.drop("bitmap"), "text_key")
            .groupBy("wanted_in")
        )
        overlaps = (
            pairs.groupBy("tile")
            .cogroup(sets)
            .applyInArrow(_compute_overlaps, _OVERLAPS)
        )
        linked_expr = f"100 * shared >= {self._percent} * either AS linked"
        return overlaps.selectExpr("a", "b", linked_expr, "shared / either AS jaccard")


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Compress and deduplicate texts. Partial aggregation shuffles one copy per text and task."""
    keyed_docs = compress_texts(
        docs.select("doc_id", "text", text_key().alias("text_key"))
    )
    return keyed_docs.groupBy("text_key").agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
        *(any_value(name).alias(name) for name in ("text", "text_bytes")),
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    return hash_shingles(hash_lowercase_words(texts), width).distinct()


def _build_bitmaps(sets: RaggedArray) -> pa.Array:
    """Build an XOR bitmap for each shingle set (Sandes, 2020).

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference.
    """
    bitmaps = np.zeros((len(sets), _BITMAP_BITS // 64), np.int64)
    word_idx, bit_idx = np.divmod((sets.values % _BITMAP_BITS).astype(np.int64), 64)
    np.bitwise_xor.at(bitmaps, (sets.owners, word_idx), 1 << bit_idx)
    return pa.array(list(bitmaps))


def _compute_text_signatures(
    texts: DataFrame, width: int, percent: int, class_limits: Sequence[int]
) -> DataFrame:
    """Compute each text's set size and signatures from shingle frequencies across distinct texts.

    Blocks are processed in slices because hashing and signature generation both use many times
    more memory than their output.
    """

    def iter_shingle_sets(block: pa.Table) -> Iterator[RaggedArray]:
        return (
            _build_shingle_sets(chunk, width)
            for chunk in slices(block["text"].combine_chunks())
        )

    def count_shingles(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        shingles = np.concatenate([sets.values for sets in iter_shingle_sets(block)])
        yield np.unique(shingles, return_counts=True)

    def compute_slice_signatures(
        sets: RaggedArray, frequencies: np.ndarray
    ) -> pa.Table:
        row_idx, hashes, max_overlaps = prefix_signatures(
            sets, frequencies, percent, class_limits
        )
        offsets = np.searchsorted(row_idx, np.arange(len(sets) + 1))
        return pa.table(
            {
                "size": sets.lengths,
                "signatures": RaggedArray(hashes.view(np.int64), offsets).to_lists(),
                "reaches": RaggedArray(max_overlaps, offsets).to_lists(),
            }
        )

    def compute_block_signatures(
        block: pa.Table, get_totals: Callable[[int], np.ndarray]
    ) -> pa.Table:
        set_slices = list(iter_shingle_sets(block))
        frequencies = get_totals(0)[
            factorize_hashes(np.concatenate([sets.values for sets in set_slices]))[1]
        ]
        slice_frequencies = np.split(
            frequencies, np.cumsum([len(sets.values) for sets in set_slices])[:-1]
        )
        signatures = pa.concat_tables(
            map(compute_slice_signatures, set_slices, slice_frequencies)
        )
        return signatures.add_column(0, "text_key", block["text_key"])

    blocks = partition_into_blocks(texts, "text_key")
    return apply_with_totals(
        blocks, count_hashes(blocks, count_shingles), compute_block_signatures, _SIGNED
    )


def _with_component(df: DataFrame, components: DataFrame | None) -> DataFrame:
    if components is None:
        return df.withColumn("component", col("text_key"))
    labelled = df.join(components.toDF("text_key", "component"), "text_key", "left")
    return labelled.withColumn("component", coalesce("component", "text_key"))


def _get_cross_component_postings(
    postings: DataFrame, components: DataFrame | None
) -> DataFrame:
    """Return postings whose signature spans multiple components.

    ``outsider`` flags postings that are not in the signature bucket's largest component.
    """
    labelled = _with_component(postings, components)
    buckets = (
        labelled.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
            F.max(struct("count", "component"))["component"].alias("largest"),
        )
    )
    cross_component = lookup_join(
        labelled, buckets.where("n_outsiders > 0"), "signature"
    )
    return cross_component.withColumn("outsider", expr("component <> largest"))


def _tile_fill_fraction() -> Column:
    """Return a text's share of one tile side's capacity, which bounds bytes and pairs per tile."""
    return greatest(col("size") / _SHINGLES_PER_TILE, lit(1 / _TEXTS_PER_TILE))


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    key_cols = ("text_key", "other.text_key")
    pairs = candidates.groupBy(
        least(*key_cols).alias("a"), greatest(*key_cols).alias("b")
    )
    return pairs.agg(F.min("tile").alias("tile"))


def _compute_overlaps(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    shingle_sets = RaggedArray.of_bytes(sets["shingles"].combine_chunks())
    shingles_by_key = dict(zip(sets["text_key"].to_pylist(), shingle_sets))
    overlaps, union_sizes = np.zeros((2, len(pairs)), np.int64)
    for i, (a, b) in enumerate(zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())):
        merged = np.sort(
            np.concatenate([shingles_by_key[a], shingles_by_key[b]]).view(np.uint64)
        )
        overlaps[i] = np.count_nonzero(merged[1:] == merged[:-1])
        union_sizes[i] = len(merged) - overlaps[i]
    return pa.table(
        {"a": pairs["a"], "b": pairs["b"], "shared": overlaps, "either": union_sizes}
    )
