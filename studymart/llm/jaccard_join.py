"""Exact similarity self-join of documents on the Jaccard index of their word shingles.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id, their *representative*.
2. Similar sets must share one of their rarest shingles (prefix filtering). Representatives connected
   that way form a *neighbourhood*. A document with enough unique shingles belongs to none.
3. Each neighbourhood is partitioned by set size band into tiles of bounded size, and only tiles in the same or
   adjacent bands are compared. A neighbourhood that is large only because it is a long chain is subdivided first.
4. Within each tile comparison, popcounts of hashed bitmaps give an upper bound on each overlap, and the
   remaining candidate pairs are verified by exact intersection of sorted arrays.

No step introduces false negatives. Null and empty texts match nothing. Rows with a null id are dropped,
and rows with the same id are deduplicated, keeping the greatest text.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from studymart.llm.arrays import row_sums, find_run_offsets
from studymart.llm.blocks import DocumentBlocks
from studymart.llm.shingles import ShingleSets, Similarity, Tile
from studymart.operators.graph import connected_components
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.skew import stage_compacted
from studymart.session import default_settings
from studymart.sources.scratch import ScratchScope, observe_metrics, stage, tidy

DEFAULT_SIMILARITY = Similarity(shingle_words=5, threshold=0.8)
TILE_BYTES = 2 << 20

# Fixed overhead added to each text's byte size, which also caps the number of short texts per tile.
_BYTES_PER_TEXT = 256
# A neighbourhood is not worth subdividing if each text is shuffled to at most this many tile comparisons.
_TOLERATED_MOVES = 4
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "n_unique": pa.int64(),
        "digest": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "text": pa.string(),
    }
)
_BAND_KEYS = ["neighbourhood", "party", "band"]


class SimilarPairs(NamedTuple):
    """Join result. ``members`` maps each ``doc_id`` to its ``n_shingles`` and the ``representative`` of its set.

    ``links`` has one row per similar pair of representatives: ``doc_id``, a smaller ``other_id``, and ``jaccard``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> SimilarPairs:
    """Return all similar pairs. For deduplication, prefer ``similar_groups``, which does not enumerate pairs."""
    with ScratchScope() as scope:
        join = _JaccardJoin(docs, similarity, tile_bytes)
        tiled = join.tiles(join.unchained(join.neighbours))
        links = join.compare(
            _pair_candidate_tiles(tiled),
            _links,
            "doc_id long, other_id long, jaccard double",
        )
        return SimilarPairs(
            scope.keep(join.members()), scope.keep(stage(links.distinct()))
        )


@tidy
def similar_groups(
    docs: DataFrame,
    similarity: Similarity = DEFAULT_SIMILARITY,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The first pass compares each tile only with the next tile and its neighbourhood's centre, which connects most
    of a large group of near-duplicates in linear time. The exhaustive second pass skips pairs within such a group.
    """
    join = _JaccardJoin(docs, similarity, tile_bytes)
    find_edges = partial(
        join.compare, task=_find_component_edges, schema="src long, dst long"
    )
    tiled = join.tiles(join.neighbours)
    edges = find_edges(_pair_adjacent_tiles(tiled))
    if not join.has_split_neighbourhood:
        components = stage(edges)
    else:
        initial_components = connected_components(edges)
        split_docs = join.neighbours.filter("is_split").join(
            initial_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        split_docs = stage_compacted(
            split_docs.withColumn("label", coalesce("component", "doc_id")).drop(
                "component"
            )
        )
        label_stats = split_docs.groupBy("label").agg(
            (F.sum("weight") > tile_bytes).alias("is_large")
        )
        party_col = expr("if(is_large, string(label), party)")
        tiled = join.tiles(
            join.unchained(
                lookup_join(split_docs, label_stats, ["label"]).withColumn(
                    "party", party_col
                )
            )
        )
        remaining_edges = find_edges(_pair_candidate_tiles(tiled))
        components = connected_components(
            remaining_edges.union(initial_components.select("node", "component"))
        )
    labelled = lookup_join(
        join.members(),
        components.toDF("representative", "component"),
        ["representative"],
        "left",
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def drop_similar_documents(
    docs: DataFrame, similarity: Similarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Remove near-duplicates, keeping one row for the smallest id in each group, with all its columns."""
    retained_ids = (
        similar_groups(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select(col("doc_id").cast("long"), struct("*").alias("document")).join(
        retained_ids, "doc_id", "semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("document.text"))
    )
    return (
        rows.withColumn("position", row_number)
        .filter("position = 1")
        .select("document.*")
    )


class _JaccardJoin:
    """Staged shingle sets and candidate neighbourhoods for one corpus.

    A representative's ``label`` identifies the component it is known to belong to. Rows in the same ``party`` need
    no comparison with each other: either they share a label whose total size exceeds a tile, or each has so many
    unique shingles that it can be similar only to a smaller set. For all other rows, ``party`` is empty.
    """

    def __init__(self, docs: DataFrame, similarity: Similarity, tile_bytes: int):
        self._similarity = similarity
        self._tile_bytes = tile_bytes
        rows = docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).dropna(subset="doc_id")
        sets = DocumentBlocks(rows).with_frequencies(
            partial(_BlockShingleSets, shingle_words=similarity.shingle_words),
            partial(_summarize_sets, similarity=similarity),
            "doc_id long, n_shingles long, n_unique long, digest binary, rarest array<long>, text string",
        )
        with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            self._sets = stage(
                sets.withColumn(
                    "weight", octet_length("text").cast("long") + _BYTES_PER_TEXT
                )
            )
        representative = min_by(
            struct("doc_id", "n_shingles", "n_unique", "weight", "rarest"), "doc_id"
        ).alias("first")
        distinct_sets = (
            self._sets.dropna(subset="digest").groupBy("digest").agg(representative)
        )
        self._classes = stage_compacted(distinct_sets.select("digest", "first.*"))
        neighbours, observation = observe_metrics(
            self._neighbours(), split=count_if("is_split")
        )
        self.neighbours = stage_compacted(neighbours)
        self.has_split_neighbourhood = observation.get["split"] > 0

    def members(self) -> DataFrame:
        sets = self._sets.select("doc_id", "n_shingles", "digest")
        singletons = sets.filter("digest IS NULL").select(
            "doc_id", "n_shingles", col("doc_id").alias("representative")
        )
        representatives = self._classes.select(
            "digest", col("doc_id").alias("representative")
        )
        return stage_compacted(
            singletons.union(
                lookup_join(
                    sets.dropna(subset="digest"), representatives, ["digest"]
                ).drop("digest")
            )
        )

    def _neighbours(self) -> DataFrame:
        """Group candidate representatives into neighbourhoods. The ``centre`` has the lowest unique-shingle ratio."""
        postings = self._classes.select(
            col("doc_id").alias("src"), explode("rarest").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.min("src").alias("dst"), count("*").alias("holders")
        )
        edges = lookup_join(
            postings, stage_compacted(shingle_stats.filter("holders > 1")), ["shingle"]
        ).select("src", "dst")
        candidates = connected_components(edges.distinct()).selectExpr(
            "node AS doc_id", "string(component) neighbourhood"
        )
        candidates = stage_compacted(
            candidates.join(self._classes.drop("digest", "rarest"), "doc_id")
        )
        neighbourhood_stats = candidates.groupBy("neighbourhood").agg(
            (F.sum("weight") > self._tile_bytes).alias("is_split"),
            F.min(
                struct(col("n_unique") / col("n_shingles"), "doc_id", "n_shingles")
            ).alias("centre"),
        )
        # At threshold t, the overlap of two similar sets is at least 2t / (1 + t) of the smaller set.
        numerator, denominator = self._similarity.ratio
        below_min_overlap = f"(n_shingles - n_unique) * {numerator + denominator} < n_shingles * {2 * numerator}"
        party_col = expr(f"if(is_split AND {below_min_overlap}, 'distant', '')")
        return lookup_join(
            candidates, neighbourhood_stats, ["neighbourhood"]
        ).withColumns({"label": col("doc_id"), "party": party_col})

    def unchained(self, neighbours: DataFrame) -> DataFrame:
        """Subdivide a neighbourhood into one per prefix shingle where that reduces the bytes shuffled.

        Any two similar sets still share a neighbourhood. Shingles that occur in the same documents are deduplicated.
        """
        if not self.has_split_neighbourhood:
            return neighbours
        is_single_party = "min(nullif(party, '')) <=> max(nullif(party, ''))"
        replicated_bytes = (
            f"sum(if(party = '', weight, 0)) + if({is_single_party}, 0, sum(weight))"
        )
        shuffle_cost = expr(
            f"sum(weight) * (1 + ({replicated_bytes}) / {self._tile_bytes}) AS cost"
        )
        total_bytes = F.sum("weight").alias("total")
        baseline_costs = (
            neighbours.filter("is_split")
            .groupBy("neighbourhood")
            .agg(shuffle_cost, total_bytes)
        )
        baseline_costs, observation = observe_metrics(
            baseline_costs.filter(f"cost > {_TOLERATED_MOVES} * total"),
            costly=count("*"),
        )
        baseline_costs = stage_compacted(baseline_costs.drop("total"))
        if not observation.get["costly"]:
            return neighbours

        prefix_shingles = self._classes.select(
            "doc_id", explode("rarest").alias("shingle")
        )
        postings = stage_compacted(
            lookup_join(
                neighbours, baseline_costs, ["neighbourhood"], "left_semi"
            ).join(prefix_shingles, "doc_id")
        )
        doc_ids_hash = struct(
            *(bit_xor(xxhash64(lit(seed), "doc_id")) for seed in (1, 2))
        ).alias("who")
        has_multiple_labels = (F.min("label") != F.max("label")).alias("apart")
        shingle_groups = postings.groupBy("neighbourhood", "shingle").agg(
            doc_ids_hash, has_multiple_labels, shuffle_cost, total_bytes
        )
        shingle_groups = shingle_groups.filter("apart").groupBy(
            "neighbourhood", "who", "cost", "total"
        )
        shingle_groups = stage_compacted(
            shingle_groups.agg(F.min("shingle").alias("shingle"))
        )

        savings = baseline_costs.union(
            shingle_groups.select("neighbourhood", -col("cost"))
        ).groupBy("neighbourhood")
        to_subdivide = stage_compacted(
            savings.agg(F.sum("cost").alias("saved")).filter("saved > 0")
        )
        shingle_groups = lookup_join(
            shingle_groups, to_subdivide, ["neighbourhood"], "left_semi"
        ).select("shingle", "total")
        updated_cols = {
            "neighbourhood": format_string("#%d", "shingle"),
            "is_split": col("total") > self._tile_bytes,
        }
        subdivided = (
            lookup_join(postings, shingle_groups, ["shingle"])
            .withColumns(updated_cols)
            .select(neighbours.columns)
        )
        return stage_compacted(
            lookup_join(neighbours, to_subdivide, ["neighbourhood"], "left_anti").union(
                subdivided
            )
        )

    def tiles(self, neighbours: DataFrame) -> DataFrame:
        """Assign each set a size ``band`` and hash it into one of the band's ``slots``, separately per ``party``.

        A neighbourhood that fits in one tile is not split; the tile applies the size bands itself.
        """
        band_width = math.log(1.001 / self._similarity.threshold)
        band = when(col("is_split"), floor(log("n_shingles") / band_width)).otherwise(0)
        banded = neighbours.withColumn("band", band)
        if not self.has_split_neighbourhood:
            return banded.withColumns({"slots": lit(1), "slot": lit(0)})
        slot_counts = banded.groupBy(_BAND_KEYS).agg(
            ceil(F.sum("weight") / self._tile_bytes).alias("slots")
        )
        return stage_compacted(
            lookup_join(banded, slot_counts, _BAND_KEYS).withColumn(
                "slot", pmod(xxhash64("doc_id"), "slots")
            )
        )

    def compare(
        self,
        assignments: DataFrame,
        task: Callable[[Tile, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``task`` on the texts of each comparison group (one or two tiles, keyed by ``meeting``)."""
        similarity = self._similarity

        def compare_group(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("n_shingles")
            return task(Tile(rows["text"], rows["side"].to_numpy(), similarity), rows)

        texts = self._sets.dropna(subset="digest").select("doc_id", "text")
        assigned_texts = assignments.select(
            "doc_id", "n_shingles", "label", "side", "meeting"
        ).join(texts, "doc_id")
        return assigned_texts.groupBy("meeting").applyInArrow(compare_group, schema)


def _pair_adjacent_tiles(tiled: DataFrame) -> DataFrame:
    """Group each tile with the next tile in its band and with the centre, of which its texts may be variants."""
    pair_index = expr(
        "explode(sequence(greatest(slot - 1, 0), greatest(least(slot, slots - 2), 0))) AS link"
    )
    paired = tiled.select("*", pair_index).withColumn(
        "meeting", concat_ws(":", *_BAND_KEYS, "link")
    )
    centres = (
        paired.filter("is_split")
        .select("centre.doc_id", "centre.n_shingles", "meeting")
        .distinct()
    )
    return union_all([paired, centres.withColumn("label", col("doc_id"))]).withColumn(
        "side", lit(0)
    )


def _pair_candidate_tiles(tiled: DataFrame) -> DataFrame:
    """Pair each tile with itself and all tiles in the same or an adjacent band, unless they share a non-empty ``party``."""
    tiled = tiled.withColumn("tile", concat_ws(":", *_BAND_KEYS, "slot"))
    tiles = tiled.select(*_BAND_KEYS, "tile").distinct()
    nearby_tiles = tiles.selectExpr(
        "neighbourhood",
        "explode(sequence(band - 1, band + 1)) AS band",
        "party AS other_party",
        "tile AS other",
    )
    # Join on distinct band keys first, so that a large ``party`` is never cross-joined with its own tiles.
    bands = tiles.select(_BAND_KEYS).distinct()
    candidate_tiles = bands.join(nearby_tiles, ["neighbourhood", "band"]).filter(
        "party = '' OR party != other_party"
    )
    pair_key = concat_ws("/", least("tile", "other"), greatest("tile", "other"))
    side = expr("CASE WHEN tile < other THEN -1 WHEN tile > other THEN 1 ELSE 0 END")
    return lookup_join(tiled, stage_compacted(candidate_tiles), _BAND_KEYS).withColumns(
        {"meeting": pair_key, "side": side}
    )


class _BlockShingleSets(ShingleSets):
    def __init__(self, block: pa.Table, shingle_words: int):
        self.docs = block.take(find_run_offsets(block["doc_id"].to_numpy())[:-1])
        super().__init__(self.docs["text"], shingle_words)


def _summarize_sets(
    sets: _BlockShingleSets, levels: np.ndarray, similarity: Similarity
) -> pa.Table:
    """Return each set's size and, if it can have a match, its digest, text and non-unique prefix shingles."""
    prefix_lengths = sets.sizes - similarity.smallest_partner(sets.sizes) + 1
    unique_counts = row_sums(levels == 0, sets.offsets)
    is_singleton = (unique_counts >= prefix_lengths) | (sets.sizes == 0)
    digests = [None] * len(is_singleton)
    prefix_shingles = [None] * len(is_singleton)
    for doc_idx in np.flatnonzero(~is_singleton):
        shingles = sets.keys[sets.part(doc_idx)]
        frequency_order = np.argsort(levels[sets.part(doc_idx)], kind="stable")
        digests[doc_idx] = xxhash.xxh3_128_digest(shingles)
        prefix_shingles[doc_idx] = shingles[
            frequency_order[unique_counts[doc_idx] : prefix_lengths[doc_idx]]
        ].view(np.int64)
    texts = sets.docs["text"].take(
        pa.array(np.arange(len(is_singleton)), mask=is_singleton)
    )
    return pa.table(
        [
            sets.docs["doc_id"],
            sets.sizes,
            unique_counts,
            digests,
            prefix_shingles,
            texts,
        ],
        _SET_SCHEMA,
    )


def _find_component_edges(tile: Tile, rows: pa.Table) -> pa.Table:
    labels = rows["label"].to_numpy()
    components = tile.groups(labels)
    return pa.table(
        {"src": labels[components != labels], "dst": components[components != labels]}
    )


def _links(tile: Tile, rows: pa.Table) -> pa.Table:
    pairs = np.fromiter(
        tile.links(), [("text", np.int64), ("other", np.int64), ("jaccard", np.float64)]
    )
    doc_ids = rows["doc_id"].to_numpy()[[pairs["text"], pairs["other"]]]
    return pa.table(
        {
            "doc_id": doc_ids.max(axis=0),
            "other_id": doc_ids.min(axis=0),
            "jaccard": pairs["jaccard"],
        }
    )
