"""Exact counts of shared members between items, without enumerating every item pair of a heavy member.

Members with at most ``HEAVY_MEMBER_THRESHOLD`` items are counted directly, at a bounded cost per row.
Heavy members are encoded in a bitmap per item, so one popcount adds all of them to a pair's count.
That misses only pairs whose shared members are all heavy, which are found by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006): two items that share n members still share one after each drops
its n - 1 heaviest. Each such pair is scored once, under its lightest shared member.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from studymart.operators.graph import connected_components
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.keys import add_surrogate_keys
from studymart.operators.olap import top_per_group
from studymart.operators.skew import HotKeys, choose_partition_count
from studymart.sources.scratch import observe_metrics, stage

HEAVY_MEMBER_THRESHOLD = 512
# Maximum bitmap width. Any further members above the threshold are counted directly with a salted join.
MAX_HEAVY_MEMBERS = 1024
PAIR_COLUMNS = ["item_1", "size_1", "item_2", "size_2"]


class Overlaps:
    """Computes item overlaps from the distinct memberships in ``rows``. An item's size is its member count.

    Itemsets are always ordered by ascending item size, so each itemset is processed under its rarest
    item, which avoids skew from very popular items.
    """

    def __init__(
        self,
        rows: DataFrame,
        member: str,
        item: str,
        heavy_threshold: int = HEAVY_MEMBER_THRESHOLD,
        max_heavy: int = MAX_HEAVY_MEMBERS,
    ):
        non_null_df = rows.select(
            col(member).alias("member"), col(item).alias("item")
        ).dropna()
        distinct_df = non_null_df.distinct()
        item_sizes = distinct_df.groupBy("item").agg(F.count("*").alias("size"))
        self.memberships = stage(
            lookup_join(
                distinct_df, item_sizes, ["item"], hot=HotKeys(non_null_df, ["item"])
            )
        )

        member_loads = self.memberships.groupBy("member").agg(
            F.count("*").alias("load")
        )
        is_large = col("load") > heavy_threshold
        self.member_count, self._large_count = member_loads.agg(
            F.count("*"), count_if(is_large)
        ).first()
        self._busy_above, self._busy_count = heavy_threshold, min(
            self._large_count, max_heavy
        )
        self._words = range(-(-self._busy_count // 64))
        if self._large_count:
            self._large = stage(
                add_surrogate_keys(
                    member_loads.filter(is_large),
                    "bit",
                    [desc("load"), "member"],
                    start=0,
                )
            )

    def pairs(self, min_shared: int = 1, min_jaccard_pct: int = 0) -> DataFrame:
        """Return the pairs (``PAIR_COLUMNS``) that meet both thresholds, with their ``shared`` member count."""
        return self._pairs(self._direct_hits(), min_shared, min_jaccard_pct)

    def best_partners(self, top_k: int, min_shared: int = 1) -> DataFrame:
        """Return the ``top_k`` partners of each ``item``, ranked by ``shared`` descending, then ``other`` ascending."""
        direct_pairs = self._met(
            self._direct_hits(), _build_threshold_predicate(min_shared)
        )
        if not self._busy_count:
            return _get_top_partners(_symmetrize_pairs(direct_pairs), top_k)
        neighbours = self._neighbours(
            f"sequence(position - {top_k}, position - 1)"
        ).filter(f"shared >= {min_shared}")
        initial_top = stage(
            _get_top_partners(
                _symmetrize_pairs(
                    _keep_max_counts([direct_pairs, neighbours], PAIR_COLUMNS)
                ),
                top_k,
            )
        )
        candidates = _get_top_partners(
            _symmetrize_pairs(self.contenders(initial_top, top_k, min_shared)), top_k
        )
        return _get_top_partners(
            _keep_max_counts(
                [initial_top, candidates], ["item", "size", "other", "other_size"]
            ),
            top_k,
        )

    def contenders(
        self, current_top: DataFrame, top_k: int, min_shared: int
    ) -> DataFrame:
        """Return the distinct pairs whose heavy members alone could displace a partner in ``current_top``.

        An item's k-th partner sets the minimum overlap, which limits how many of its members must be probed.
        Items with identical bitmaps tie on heavy members, so only the lowest ``top_k + 1`` can be partners.
        """
        min_overlaps = current_top.filter(col("place") == top_k).selectExpr(
            "item", "shared AS needed"
        )
        representatives = top_per_group(
            self._bitmaps, ["bits"], ["item"], top_k + 1
        ).selectExpr("item", "true AS stands_in")
        items = self._bitmaps.join(min_overlaps, "item", "left").join(
            representatives, "item", "left"
        )
        entries = self._entries(
            items.fillna({"needed": min_shared, "stands_in": False}), str(min_shared)
        )
        dedup_condition = "NOT a.stands_in OR a.needed < b.needed OR (a.needed = b.needed AND a.item < b.item)"
        join_condition = (
            f"abs(a.position - b.position) > {top_k} AND ({dedup_condition})"
        )
        candidates = self._owned(
            entries.filter("place >= entry.needed"),
            entries.filter("entry.stands_in"),
            join_condition,
        )
        return (
            self._scored(candidates, "a.needed")
            .filter("shared >= needed")
            .drop("needed")
        )

    def spanning_links(
        self, min_shared: int = 1, min_jaccard_pct: int = 0
    ) -> DataFrame:
        """Return edges (``src``, ``dst``) that yield the same connected components as ``pairs``.

        Items with similar bitmaps are compared first. Heavy members then pair only items in different
        components, and the largest component among a member's items is excluded from the probe side.
        """
        threshold_predicate = _build_threshold_predicate(min_shared, min_jaccard_pct)

        def to_edges(pairs: DataFrame) -> DataFrame:
            return pairs.filter(threshold_predicate("shared")).selectExpr(
                "item_1 AS src", "item_2 AS dst"
            )

        direct_edges = to_edges(self._met(self._direct_hits(), threshold_predicate))
        if not self._busy_count:
            return direct_edges
        # The second neighbour links a run of identical items into a shallow tree instead of a long chain.
        neighbours = self._neighbours(
            "array_distinct(array(position - 1, position & (position - 1)))"
        )
        components = connected_components(direct_edges.union(to_edges(neighbours)))
        items = self._bitmaps.join(components.toDF("item", "label"), "item", "left")
        items = items.withColumn("label", coalesce("label", "item"))
        entries = self._entries(items, _min_overlap_sql(min_shared, min_jaccard_pct))
        component_sizes = entries.groupBy("member", "entry.label").count()
        largest_components = stage(
            component_sizes.groupBy("member").agg(
                max_by("label", "count").alias("largest")
            )
        )
        entry = col("entry").withField("in_largest", F.expr("entry.label = largest"))
        entries = lookup_join(entries, largest_components, ["member"]).withColumn(
            "entry", entry
        )
        crosses_components = "a.label != b.label AND (b.in_largest OR a.item < b.item)"
        return to_edges(
            self._scored(
                self._owned(
                    entries.filter("NOT entry.in_largest"), entries, crosses_components
                )
            )
        ).union(components)

    def frequent_sets(self, min_shared: int, max_items: int) -> DataFrame:
        """Return frequent itemsets of two or more ``items``, with their support (``shared``) and ``largest_size``.

        Uses Apriori (Agrawal and Srikant, 1994): only a member's frequent itemsets are extended, one item at a time.
        """
        occurrences = stage(self._direct_hits().filter(f"size_1 >= {min_shared}"))
        frequent_itemsets = stage(self._pairs(occurrences, min_shared, 0))
        occurrences = lookup_join(
            occurrences, frequent_itemsets, ["item_1", "item_2"], "left_semi"
        )
        if self._busy_count:
            occurrences = occurrences.unionByName(self._busy_hits(frequent_itemsets))
        results = [
            frequent_itemsets.selectExpr(
                "array(item_1, item_2) AS items", "shared", "size_2 AS largest_size"
            )
        ]
        for length in range(3, max_items + 1):
            item_cols = [f"item_{n}" for n in range(1, length + 1)]
            size_col = f"size_{length}"
            occurrences = _extend_itemsets(stage(occurrences), length - 1)
            counts = (
                occurrences.groupBy(*item_cols, size_col)
                .agg(F.count("*").alias("shared"))
                .filter(col("shared") >= min_shared)
            )
            counts, observation = observe_metrics(counts, sets=F.count("*"))
            frequent_itemsets = stage(counts)
            if not observation.get["sets"]:
                break
            results.append(
                frequent_itemsets.select(
                    array(*item_cols).alias("items"),
                    "shared",
                    col(size_col).alias("largest_size"),
                )
            )
            occurrences = lookup_join(
                occurrences, frequent_itemsets, item_cols, "left_semi"
            )
        return union_all(results)

    def _pairs(
        self, direct_occurrences: DataFrame, min_shared: int, min_jaccard_pct: int
    ) -> DataFrame:
        threshold_predicate = _build_threshold_predicate(min_shared, min_jaccard_pct)
        direct_pairs = self._met(direct_occurrences, threshold_predicate)
        if not self._busy_count:
            return direct_pairs
        entries = self._entries(
            self._bitmaps, _min_overlap_sql(min_shared, min_jaccard_pct)
        )
        heavy_pairs = self._scored(
            self._owned(entries, entries, "a.item < b.item")
        ).filter(threshold_predicate("shared"))
        return _keep_max_counts([direct_pairs, heavy_pairs], PAIR_COLUMNS)

    def _direct_hits(self) -> DataFrame:
        """Return one row per pair and shared member, for members not encoded in the bitmaps."""
        light_memberships = (
            lookup_join(self.memberships, self._large, ["member"], "left_anti")
            if self._large_count
            else self.memberships
        )
        occurrences = _extend_itemsets(
            light_memberships.selectExpr("member", "item AS item_1", "size AS size_1"),
            1,
        )
        if self._large_count == self._busy_count:
            return occurrences
        entries = lookup_join(
            self.memberships,
            self._large.filter(col("bit") >= self._busy_count),
            ["member"],
        )
        entries = stage(entries.withColumn("entry", struct("size", "item")))
        overflow_occurrences = self._meetings(entries, entries, "a < b").select(
            "member", "a.item", "a.size", "b.item", "b.size"
        )
        return occurrences.unionByName(
            overflow_occurrences.toDF("member", *PAIR_COLUMNS)
        )

    def _met(
        self, direct_occurrences: DataFrame, threshold_predicate: Callable[[str], str]
    ) -> DataFrame:
        """Return the pairs that share a directly counted member and whose total overlap meets the threshold."""
        counts = (
            direct_occurrences.filter(threshold_predicate("size_1"))
            .groupBy(*PAIR_COLUMNS)
            .agg(F.count("*").alias("shared"))
        )
        if self._busy_count:
            hot_keys = HotKeys(self.memberships, ["item"])
            for n in (1, 2):
                bitmaps = self._bitmaps.selectExpr(
                    f"item AS item_{n}", f"bits AS bits_{n}"
                )
                counts = lookup_join(
                    counts, bitmaps, [f"item_{n}"], "left", hot=hot_keys
                )
            counts = counts.selectExpr(
                *PAIR_COLUMNS,
                f"shared + coalesce({self._common('bits_1', 'bits_2')}, 0) AS shared",
            )
        return counts.filter(threshold_predicate("shared"))

    @cached_property
    def _busy(self) -> DataFrame:
        return stage(
            lookup_join(
                self.memberships,
                self._large.filter(col("bit") < self._busy_count),
                ["member"],
            )
        )

    @cached_property
    def _bitmaps(self) -> DataFrame:
        """The bitmap (``bits``) of each item with heavy members, and its ``position`` when sorted by bitmap."""
        word_exprs = (
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, int(bit % 64)), 0L))"
            for word in self._words
        )
        bitmaps = self._busy.groupBy("item", "size").agg(
            F.expr(f"array({', '.join(word_exprs)}) AS bits")
        )
        return stage(add_surrogate_keys(bitmaps, "position", ["bits", "size", "item"]))

    def _common(self, *bitmaps: str) -> str:
        """Build SQL that counts the bits set in the intersection of the bitmaps."""
        return " + ".join(
            f"bit_count({' & '.join(f'{bits}[{word}]' for bits in bitmaps)})"
            for word in self._words
        )

    def _entries(self, items: DataFrame, min_rank_sql: str) -> DataFrame:
        """Build the prefix index, with one ``entry`` per item and heavy member.

        ``place`` ranks an item's members, heaviest first. Only rows with ``place >= min_rank_sql`` are kept.
        """
        lighter_member_masks = (
            f"CASE WHEN bit div 64 < {word} THEN -1L WHEN bit div 64 > {word} THEN 0L"
            " ELSE shiftleft(-2L, int(bit % 64)) END"
            for word in self._words
        )
        entries = (
            self._busy.drop("size")
            .join(items.withColumn("entry", struct(*items.columns)), "item")
            .withColumn("less_busy", array(*map(F.expr, lighter_member_masks)))
            .withColumn(
                "place",
                F.expr(
                    f"{self._common('bits')} - ({self._common('bits', 'less_busy')})"
                ),
            )
        )
        return stage(
            entries.filter(f"place >= {min_rank_sql}").select(
                "member", "load", "less_busy", "place", "entry"
            )
        )

    def _neighbours(self, positions_sql: str) -> DataFrame:
        """Pair each item with the items at the given positions and count their shared heavy members."""
        item = struct("item", "size", "bits")
        probes = self._bitmaps.select(
            item.alias("a"), explode(F.expr(positions_sql)).alias("position")
        )
        return self._scored(
            probes.join(self._bitmaps.select(item.alias("b"), "position"), "position")
        )

    def _meetings(
        self, probes: DataFrame, partners: DataFrame, condition: str
    ) -> DataFrame:
        """Pair each member's entries as ``a`` and ``b``, salting the join to spread each member across tasks."""
        num_buckets = ceil(col("load") / self._busy_above)
        left = probes.withColumn(
            "block", pmod(xxhash64("entry.item"), num_buckets)
        ).withColumnRenamed("entry", "a")
        all_buckets = explode(sequence(lit(0), num_buckets - 1)).alias("block")
        right = partners.select("member", all_buckets, col("entry").alias("b"))
        repartitioned_df = left.repartition(
            choose_partition_count(left), "member", "block"
        )
        return repartitioned_df.join(right, ["member", "block"]).filter(condition)

    def _owned(
        self, probes: DataFrame, partners: DataFrame, condition: str
    ) -> DataFrame:
        """Return candidate pairs, deduplicated by keeping each only under its lightest shared member."""
        lighter_overlap_sql = self._common("a.bits", "b.bits", "less_busy")
        return self._meetings(
            probes, partners, f"({condition}) AND {lighter_overlap_sql} = 0"
        )

    def _scored(self, candidates: DataFrame, *carried: str) -> DataFrame:
        item_structs = "struct(a.size, a.item), struct(b.size, b.item)"
        pair_exprs = [
            f"{func}({item_structs}).{field}"
            for func in ("least", "greatest")
            for field in ("item", "size")
        ]
        shared_expr = f"bigint({self._common('a.bits', 'b.bits')}) AS shared"
        return candidates.selectExpr(
            *(f"{expr} AS {name}" for expr, name in zip(pair_exprs, PAIR_COLUMNS)),
            shared_expr,
            *carried,
        )

    def _busy_hits(self, pairs: DataFrame) -> DataFrame:
        """Return one row per input pair and shared heavy member."""
        first_item_members = lookup_join(
            pairs.select(PAIR_COLUMNS),
            self._busy.selectExpr("item AS item_1", "member"),
            ["item_1"],
        )
        return lookup_join(
            first_item_members,
            self._busy.selectExpr("item AS item_2", "member"),
            ["item_2", "member"],
            "left_semi",
        )


def _build_threshold_predicate(
    min_shared: int, min_jaccard_pct: int = 0
) -> Callable[[str], str]:
    """Return a function that builds the SQL predicate checking an overlap count against both thresholds."""
    return (
        lambda count: f"{count} >= {min_shared} AND 100 * {count} >= {min_jaccard_pct} * (size_1 + size_2 - {count})"
    )


def _min_overlap_sql(min_shared: int, min_jaccard_pct: int) -> str:
    """Build SQL for the minimum number of members an item must share with any partner."""
    return f"greatest({min_shared}, ({min_jaccard_pct} * size + 99) div 100)"


def _extend_itemsets(occurrences: DataFrame, length: int) -> DataFrame:
    """Extend each member's itemsets of ``length`` items by one, self-joining on all but the last item."""
    join_keys = ["member", *(f"item_{n}" for n in range(1, length))]
    next_length = length + 1
    extensions = occurrences.selectExpr(
        *join_keys,
        f"item_{length} AS item_{next_length}",
        f"size_{length} AS size_{next_length}",
    )
    is_ordered = f"size_{length} < size_{next_length} OR (size_{length} = size_{next_length} AND item_{length} < item_{next_length})"
    return (
        occurrences.repartition(choose_partition_count(occurrences), *join_keys)
        .join(extensions, join_keys)
        .filter(is_ordered)
    )


def _keep_max_counts(count_dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Keep the maximum count per pair, so a full count supersedes a count of heavy members only."""
    return union_all(count_dfs).groupBy(*keys).agg(F.max("shared").alias("shared"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(2, item_1, size_1, item_2, size_2, item_2, size_2, item_1, size_1) AS (item, size, other, other_size)"
    return pairs.selectExpr(stack_expr, "shared")


def _get_top_partners(partners: DataFrame, top_k: int) -> DataFrame:
    return top_per_group(partners, ["item"], [desc("shared"), "other"], top_k)
