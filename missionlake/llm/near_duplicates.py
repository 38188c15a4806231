"""Near-duplicate clustering with b-bit MinHash.

1. Collapse documents with identical shingle sets into a single node.
2. Group nodes that share an LSH band into candidate groups, and split each group into tiles of bounded size.
3. Within each tile, estimate similarity by popcount over the packed signatures. Fetch texts only for likely matches.
4. Verify edges against the full shingle sets. Each task skips pairs it has already connected and emits at most one
   edge per node, so candidate pairs are never materialized.
5. For groups that span multiple tiles, run a second pass across tiles to compare nodes that are still unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missionlake.llm import arrays, tiles
from missionlake.llm.documents import DOCUMENT_KEY, select_keyed_text, exclude_documents
from missionlake.llm.minhash import MinHash
from missionlake.llm.tasks import SLICE_BYTES, Columns, map_partitions, map_small_groups
from missionlake.operators.graphs import components
from missionlake.operators.joins import SaltedRows
from missionlake.operators.keyed import first_per_key, prefilter_by_keys
from missionlake.runtime.scratch import (
    materialize_with_count,
    materialized,
    materialize_with_metrics,
)

# Above this many unconnected nodes in a group, prefix filtering is cheaper than pairwise comparison.
CROWD = 1 << 14

# Added to a node's shingle count to get its weight, which bounds the number of short texts per tile.
_NODE_WEIGHT = 256
_SIGNATURE_BATCH_SIZE = 64
_SKETCH_SCHEMA = """
    doc_id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"""
_MEMBER_SCHEMA = (
    "tile bigint, label bigint, signature binary, doc_id bigint, text_hash bigint"
)
_DEFAULT_MINHASH = MinHash()


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. A text
    shorter than the shingle size forms a single shingle. Null, empty and blank texts have no shingles and match
    nothing. Rows with duplicate ids are each evaluated on their own text. A row with a null id can connect other rows,
    but is kept only if every id in its component is null. Other columns are ignored. Empty input returns no rows.
    """
    texts = select_keyed_text(docs).withColumn("text", F.col("text").cast("binary"))
    sketches, count = materialize_with_count(
        map_partitions(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    )
    non_empty = sketches.filter("n_shingles > 0").withColumn(
        "nameless", F.isnull("doc_id")
    )
    deduplicated = first_per_key(
        non_empty, ["fingerprint"], ["nameless", *DOCUMENT_KEY]
    )
    nodes, node_count = materialize_with_count(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    connected = (
        _NearDuplicateSearch(minhash, texts, nodes)
        .components(node_count)
        .join(nodes.select("node", "doc_id"), "node")
    )
    connected, connected_count = materialize_with_count(connected)
    min_doc_ids = connected.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    connected = (
        SaltedRows(connected, ["component"], ["node"], connected_count)
        .join(min_doc_ids)
        .select("node", "smallest")
    )
    component_lookup = nodes.join(connected, "node", "left").selectExpr(
        "fingerprint", "coalesce(smallest, doc_id) AS smallest"
    )
    joined = SaltedRows(sketches, ["fingerprint"], DOCUMENT_KEY, count).join(
        component_lookup, "left"
    )
    component_expr = "coalesce(smallest, doc_id)"
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
        "text_hash",
    )


def remove_near_duplicates(
    docs: DataFrame, minhash: MinHash = _DEFAULT_MINHASH
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` keeps, with their original columns."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs, minhash).filter("NOT kept")
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    minhash: MinHash
    texts: DataFrame
    nodes: DataFrame

    def components(self, node_count: int) -> DataFrame:
        """Return ``node`` and ``component`` for every node with at least one edge."""
        banded = self.nodes.select("node", F.explode("bands").alias("bucket"))
        members, count = materialize_with_count(
            self._weighed(
                _build_candidate_groups(banded, node_count * self.minhash.bands)
            )
        )
        members, metrics = materialize_with_metrics(
            tiles.with_block_count(members, count),
            divided=F.count_if(F.col("blocks") > 1),
        )
        edges, _ = self._links(
            tiles.tile_within_blocks(members.withColumn("label", F.col("node")))
        )
        if not metrics["divided"]:
            return components(edges)

        node_components = materialized(components(edges))
        unresolved = tiles.find_unresolved_groups(
            *materialize_with_count(
                _with_component_labels(members.filter("blocks > 1"), node_components)
            )
        )
        unresolved, metrics = materialize_with_metrics(
            unresolved,
            left=F.count("*"),
            crowded=F.count_if(F.col("outsiders") > CROWD),
        )
        if not metrics["left"]:
            return node_components
        if metrics["crowded"]:
            regrouped = self._weighed(
                self._by_rare_shingles(unresolved.filter(F.col("outsiders") > CROWD))
            )
            members = (
                unresolved.filter(F.col("outsiders") <= CROWD)
                .select(*regrouped.columns)
                .union(regrouped)
                .distinct()
            )
            unresolved = tiles.find_unresolved_groups(
                *materialize_with_count(
                    _with_component_labels(members, node_components)
                )
            )
        cross_block_edges, count = self._links(tiles.tile_across_blocks(unresolved))
        return components(edges.union(cross_block_edges)) if count else node_components

    def _weighed(self, members: DataFrame) -> DataFrame:
        return members.join(
            self.nodes.select(
                "node", (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
            ),
            "node",
        )

    def _links(self, tiled: DataFrame) -> tuple[DataFrame, int]:
        """Return edges (``a``, ``b``) connecting all labels that match within a tile, and the edge count."""
        with_signatures = tiled.join(
            self.nodes.select("node", "signature", *DOCUMENT_KEY), "node"
        ).drop("node")
        candidates_and_count = materialize_with_count(
            map_small_groups(
                with_signatures,
                "tile",
                partial(_filter_by_signature, self.minhash),
                _MEMBER_SCHEMA,
            )
        )
        verify = partial(_verify_candidates, self.minhash)
        return materialize_with_count(
            map_small_groups(
                self._with_texts(*candidates_and_count),
                "tile",
                verify,
                "a bigint, b bigint",
            )
        )

    def _with_texts(self, members: DataFrame, count: int) -> DataFrame:
        """Join members to their deduplicated texts, prefiltering to avoid shuffling the texts of other documents."""
        member_texts = first_per_key(
            prefilter_by_keys(self.texts, members, DOCUMENT_KEY),
            DOCUMENT_KEY,
            ["text_hash"],
        )
        return SaltedRows(members, DOCUMENT_KEY, members.columns, count).join(
            member_texts
        )

    def _by_rare_shingles(self, crowded: DataFrame) -> DataFrame:
        """Regroup nodes by their rarest shingles, preserving every match without grouping on shared boilerplate.

        Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): under any global shingle order, two matching
        sets have overlapping prefixes. Sorting by ascending frequency keeps boilerplate out of the prefixes.
        """
        keys_and_count = materialize_with_count(
            self.nodes.join(crowded.select("node"), "node", "left_semi").select(
                "node", *DOCUMENT_KEY
            )
        )
        shingles = map_partitions(
            self._with_texts(*keys_and_count),
            partial(_listed, self.minhash),
            "node bigint, size bigint, bucket bigint",
        )
        shingles, count = materialize_with_count(shingles)
        ranked = SaltedRows(shingles, ["bucket"], ["node"], count).join(
            shingles.groupBy("bucket").count()
        )
        ranked = ranked.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("node").orderBy("count", "bucket")),
        )
        prefixes = ranked.filter(
            f"rank <= size * {100 - self.minhash.threshold_percent} div 100 + 1 AND count > 1"
        )
        return _build_candidate_groups(
            *materialize_with_count(prefixes.select("node", "bucket"))
        )


def _build_candidate_groups(bucketed: DataFrame, count: int) -> DataFrame:
    """Build groups from multi-node buckets. Buckets with the same minimum node overlap heavily and are merged."""
    buckets = bucketed.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    members = SaltedRows(bucketed, ["bucket"], ["node"], count).join(
        buckets.filter("size > 1").drop("size")
    )
    return members.select("group", "node").distinct()


def _with_component_labels(members: DataFrame, node_components: DataFrame) -> DataFrame:
    joined = members.join(node_components, "node", "left")
    return joined.selectExpr(
        "group", "node", "weight", "coalesce(component, node) AS label"
    )


def _compute_sketches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        shingles, offsets = minhash.sets(chunk["text"])
        min_hashes = minhash.minima(shingles, offsets)
        yield {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, offsets[1:-1])
            ],
            "signature": [
                signature.tobytes() for signature in minhash.signatures(min_hashes)
            ],
            "bands": arrays.to_list_array(
                minhash.band_keys(min_hashes).ravel(),
                np.full(len(chunk), minhash.bands),
            ),
        }


def _listed(minhash: MinHash, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.slice_by_bytes(batch["text"], SLICE_BYTES)
    ):
        shingles, offsets = minhash.sets(chunk["text"])
        row_indices = arrays.owners(np.diff(offsets))
        yield {
            "node": chunk["node"].take(row_indices),
            "size": np.diff(offsets)[row_indices],
            "bucket": shingles.view(np.int64),
        }


def _filter_by_signature(
    minhash: MinHash, members: pa.RecordBatch, groups: list[slice]
) -> Columns:
    """Keep members whose signature is similar to that of a differently labelled member in the same tile."""
    signatures = minhash.unpacked(members["signature"])
    labels = members["label"].to_numpy()
    is_candidate = np.zeros(len(members), bool)
    for tile in groups:
        for start in range(tile.start, tile.stop - 1, _SIGNATURE_BATCH_SIZE):
            left = slice(start, min(start + _SIGNATURE_BATCH_SIZE, tile.stop))
            right = slice(start + 1, tile.stop)
            is_similar = (
                minhash.similarity(signatures[left], signatures[right])
                >= minhash.least_estimate
            )
            is_similar &= labels[left, None] != labels[right]
            is_candidate[left] |= is_similar.any(axis=1)
            is_candidate[right] |= is_similar.any(axis=0)
    return dict(
        zip(members.schema.names, members.filter(is_candidate).columns, strict=True)
    )


def _verify_candidates(
    minhash: MinHash, members: pa.RecordBatch, groups: list[slice]
) -> Columns:
    """Verify candidates and return an edge from each label to the smallest label connected to it in its tile."""
    signatures = minhash.unpacked(members["signature"])
    labels = members["label"].to_numpy()
    shingles, offsets = minhash.sets(members["text"])
    merged_labels = labels.copy()
    for tile in groups:
        tile_offsets = offsets[tile.start : tile.stop + 1]
        vocabulary, shingle_ids = np.unique(
            shingles[tile_offsets[0] : tile_offsets[-1]], return_inverse=True
        )
        _merge_linked_labels(
            minhash,
            np.split(shingle_ids, tile_offsets[1:-1] - tile_offsets[0]),
            len(vocabulary),
            signatures[tile],
            merged_labels[tile],
        )
    return {
        "a": labels[merged_labels != labels],
        "b": merged_labels[merged_labels != labels],
    }


def _merge_linked_labels(
    minhash: MinHash,
    shingle_sets: list[np.ndarray],
    vocabulary_size: int,
    signatures: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Merge, in place, the labels of sets that pass the signature filter and meet the Jaccard threshold."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_current_set = np.zeros(vocabulary_size, bool)
    for i in range(len(shingle_sets) - 1):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if len(candidates):
            candidates = candidates[
                minhash.similarity(signatures[[i]], signatures[candidates])[0]
                >= minhash.least_estimate
            ]
        if not len(candidates):
            continue
        in_current_set[shingle_sets[i]] = True
        is_shared = in_current_set[
            np.concatenate([shingle_sets[j] for j in candidates])
        ]
        in_current_set[shingle_sets[i]] = False
        overlap = np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= minhash.threshold_percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            matched_labels = labels[[i, *matches]]
            labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels.min()
