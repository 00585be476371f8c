"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
Jaccard similarity of their shingle sets meets the threshold. Shingles are compared by a 64-bit hash.

Candidates come from adaptive prefix filtering (Wang, Li and Feng, 2012). With shingles in a global order,
similar sets share one shingle within their shortest prefixes, and m shingles within prefixes that are
m - 1 longer. Each set uses the m with the lowest estimated cost, and candidates are then verified.

Pairs just below the threshold also pass the prefix filter. A bitmap filter (Sandes, Teodoro and
Melo, 2020) prunes most of them inside the join, before they are emitted as rows. Skewed shingles
that occur in very many prefixes use a tiled join to spread the comparisons across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    transform,
    when,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.llm.documents import (
    nest_extra_columns,
    row_key,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.shingles import BITMAP_WORDS, CHUNK_BYTES, build_ordered_shingle_sets
from orderloom.llm.tiles import TILE_ROWS, tiled_join
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import lookup_join

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

MAX_MATCHES = 8

# Sets are bucketed by size using this ratio. Each shingle has one representative set per bucket.
_SIZE_CLASS_RATIO = 1.25


@dataclass(frozen=True)
class JaccardJoin:
    """Document shingle sets prepared for a similarity self-join.

    `members` maps each row to its set. `sets` holds the distinct sets that could match, so exact duplicates
    add no join cost. Null, empty or blank texts have no shingles and never match.
    Rows that share an id are compared on their own text, and null ids sort last.
    """

    docs: DataFrame
    percent: int
    members: DataFrame
    sets: DataFrame
    tile_rows: int = TILE_ROWS

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = THRESHOLD_PERCENT,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> "JaccardJoin":
        if shingle_words < 1 or not 1 <= percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )
        shingle_sets = materialise(
            build_ordered_shingle_sets(docs, shingle_words, percent, chunk_bytes)
        )
        members = shingle_sets.withColumn("row_key", struct("doc_id", "text_hash"))
        first_row = F.min(struct(isnull("doc_id").alias("lacks_id"), "row_key")).alias(
            "first"
        )
        set_columns = [
            any_value(name).alias(name) for name in ("shared", "frequencies", "bitmap")
        ]
        distinct_sets = (
            members.where(size("shared") > 0)
            .groupBy("set_key", "size")
            .agg(first_row, *set_columns)
        )
        sets = materialise(
            _with_prefixes(distinct_sets, percent).withColumn(
                "node", monotonically_increasing_id()
            )
        )
        return cls(docs, percent, members.select("row_key", "size", "set_key"), sets)

    def components(self) -> DataFrame:
        """Add `n_shingles` and `component_id`, the smallest id in the row's connected component."""
        df = self._with_first_of(self._linked_groups())
        return unnest_extra_columns(
            df, self.docs, n_shingles="size", component_id="first.doc_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each component, unchanged.

        Rows with the same id and text are also deduplicated, unless the text has no words.
        """
        canonical = self._with_first_of(self._linked_groups()).where(
            col("first") == col("row_key")
        )
        row_number = F.row_number().over(
            Window.partitionBy("row_key").orderBy(col("others").cast("string"))
        )
        return unnest_extra_columns(
            canonical.withColumn("copy", row_number).where("copy = 1 OR size = 0"),
            self.docs,
        )

    def classes(self) -> DataFrame:
        """Add `class_id`, the smallest id with an identical shingle set, which represents the row in `pairs`."""
        df = self._with_first_of(self.sets.withColumn("group", col("node")))
        return unnest_extra_columns(df, self.docs, class_id="first.doc_id")

    def pairs(self) -> DataFrame:
        """Return each similar pair of classes as `left_id`, `right_id` (the greater id) and `similarity`.

        Unlike `components`, this is quadratic in the number of distinct near-duplicates of a text.
        """
        ids = [col(f"{side}_first.row_key.doc_id") for side in "ab"]
        sorted_ids = when(col("a_first") < col("b_first"), array(ids)).otherwise(
            array(ids[::-1])
        )
        return self._links().select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "similarity",
        )

    def link_counts(self) -> DataFrame:
        """Add `n_links`, the number of other documents similar to each row. Duplicate rows count as one document.

        Exact duplicates are counted per class without generating pairs. Otherwise the cost is the same as `pairs`.
        """
        class_sizes = materialise(
            self.sets.select("set_key", "node").join(
                self.members.groupBy("set_key").count(), "set_key"
            )
        )
        symmetric_edges = self._links().select(
            stack(lit(2), "node", "parent", "parent", "node").alias("node", "parent")
        )
        edges = symmetric_edges.union(class_sizes.select("node", "node"))
        weighted_edges = lookup_join(
            edges, class_sizes.select(col("node").alias("parent"), "count"), ["parent"]
        )
        by_set = (
            weighted_edges.groupBy("node")
            .agg((F.sum("count") - 1).alias("n_links"))
            .join(class_sizes, "node")
        )
        by_row = lookup_join(self.members, by_set, ["set_key"], "left").select(
            "row_key", "n_links"
        )
        return unnest_extra_columns(
            self._rows_with(by_row), self.docs, n_links=coalesce_zero("n_links")
        )

    def _links(self) -> DataFrame:
        postings = _build_postings(self.sets, "sketch")
        return self._verified(self._prefix_matches(postings, postings))

    def _linked_groups(self) -> DataFrame:
        """Label each set with its connected component as `group`, without comparing all near-duplicate pairs.

        Each set is first compared with the most typical similarly sized sets for each prefix shingle, which
        clusters most near-duplicates in linear time. A second pass finds the edges between those groups.
        """
        postings = _build_postings(self.sets)
        size_class = floor(log(_SIZE_CLASS_RATIO, "set.size"))
        representatives = (
            postings.groupBy("shingle", size_class)
            .agg(F.max("set").alias("b"))
            .select("shingle", "b")
        )
        matches = (
            postings.withColumnRenamed("set", "a")
            .join(representatives, "shingle")
            .where("a.node != b.node")
        )
        roots = connected_components(self._verified(matches).select("node", "parent"))
        cross_edges = materialise(
            self._verified(self._matches_between(self._grouped(roots))).select(
                "node", "parent"
            )
        )
        return self._grouped(
            roots
            if cross_edges.isEmpty()
            else connected_components(cross_edges.union(roots))
        )

    def _grouped(self, roots: DataFrame) -> DataFrame:
        return self.sets.join(roots, "node", "left").withColumn(
            "group", coalesce("root", "node")
        )

    def _matches_between(self, grouped_sets: DataFrame) -> DataFrame:
        """Find prefix matches across groups, avoiding a self-join of each shingle's largest group."""
        postings = _build_postings(grouped_sets, "group", "sketch")
        group_stats = postings.groupBy("shingle", "group").agg(
            count("*").alias("sets"), F.min("set.size").alias("size")
        )
        shingle_stats = group_stats.groupBy("shingle").agg(
            max_by("group", "sets").alias("largest"),
            F.min("size").alias("least_size"),
            count("*").alias("groups"),
        )
        multi_group = lookup_join(
            postings, materialise(shingle_stats.where(col("groups") > 1)), ["shingle"]
        )
        candidates = multi_group.where(
            self._can_reach("set", col("set.matches"), col("least_size"))
        )
        postings = materialise(
            candidates.select(
                *postings.columns, (col("group") != col("largest")).alias("outside")
            )
        )
        # Every posting probes those outside the largest group. Only outside postings also probe the largest group.
        probe_key = explode(
            when(col("outside"), lit([True, False])).otherwise(lit([True]))
        )
        matches = self._prefix_matches(
            postings, postings.withColumn("outside", probe_key), "outside"
        )
        return matches.where("a_group != b_group")

    def _prefix_matches(
        self, index_postings: DataFrame, probe_postings: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Join the postings of each set `a` with those of larger sets `b`, so `a` can use a shorter prefix."""

        def alias_side(postings: DataFrame, side: str) -> DataFrame:
            return postings.withColumnsRenamed(
                {"set": side, "group": f"{side}_group", "sketch": f"{side}_sketch"}
            )

        short_prefixes = index_postings.where(
            self._can_reach("set", col("set.matches"), col("set.size"))
        )
        join_keys = ["shingle", *extra_keys]
        matches = tiled_join(
            alias_side(short_prefixes, "a"),
            alias_side(probe_postings, "b"),
            join_keys,
            ("a.node", "b.node"),
            self.tile_rows,
        )
        bit_diffs = [
            expr(f"bit_count(a_sketch.bitmap[{word}] ^ b_sketch.bitmap[{word}])")
            for word in range(BITMAP_WORDS)
        ]
        min_difference = sum(bit_diffs, col("a_sketch.n_own") + col("b_sketch.n_own"))
        return matches.where(
            (struct("a.size", "a.node") < struct("b.size", "b.node"))
            & (
                (100 + self.percent) * min_difference
                <= (100 - self.percent) * (col("a.size") + col("b.size"))
            )
        )

    def _can_reach(self, side: str, n_matches: Column, other_size: Column) -> Column:
        """Check whether enough shingles remain to meet the threshold (positional filter).

        Assumes the current shingle is among the first `n_matches` shared ones.
        """
        max_overlap = col(f"{side}.rest") + n_matches - 1
        return (100 + self.percent) * max_overlap >= self.percent * (
            col(f"{side}.size") + other_size
        )

    def _verified(self, matches: DataFrame) -> DataFrame:
        """Verify candidate pairs and return those that meet the threshold as (`node`, `parent`) edges.

        `matches` has one row per prefix shingle shared by sets `a` and `b`.
        """
        min_matches = least("a.matches", "b.matches")
        sizes = [col("a.size"), col("b.size")]
        candidates = matches.where(
            (100 * least(*sizes) >= self.percent * greatest(*sizes))
            & self._can_reach("a", min_matches, sizes[1])
            & self._can_reach("b", min_matches, sizes[0])
        )
        by_pair = candidates.groupBy(
            col("a.node").alias("node"),
            col("b.node").alias("parent"),
            min_matches.alias("needed"),
        )
        pairs = by_pair.count().where(col("count") >= col("needed"))
        for side, key in (("a", "node"), ("b", "parent")):
            set_columns = [
                col(name).alias(f"{side}_{name}")
                for name in ("size", "shared", "first")
            ]
            pairs = lookup_join(
                pairs, self.sets.select(col("node").alias(key), *set_columns), [key]
            )
        overlap = size(array_intersect("a_shared", "b_shared")).cast("long")
        total_size = col("a_size") + col("b_size")
        edges = pairs.where((100 + self.percent) * overlap >= self.percent * total_size)
        return edges.withColumn("similarity", overlap / (total_size - overlap))

    def _with_first_of(self, grouped_sets: DataFrame) -> DataFrame:
        """Return the nested document rows with their set `size` and their group's canonical row key, `first`."""
        canonical_keys = grouped_sets.groupBy("group").agg(
            F.min("first")["row_key"].alias("first")
        )
        by_set = lookup_join(
            grouped_sets.select("set_key", "group"), canonical_keys, ["group"]
        )
        by_row = lookup_join(self.members, by_set, ["set_key"], "left")
        return self._rows_with(
            by_row.select(
                "row_key", "size", coalesce("first", "row_key").alias("first")
            )
        )

    def _rows_with(self, results: DataFrame) -> DataFrame:
        return (
            nest_extra_columns(self.docs)
            .select("*", row_key())
            .join(materialise(results), "row_key")
        )


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Choose the cheapest number of required `matches` per set and slice its `prefix` of shared shingles.

    A prefix gets one hit per occurrence of its shingles in another set. Counting a hit costs one step, and at
    most one in `matches` hits yields a candidate, whose verification costs one step per shingle in the set.
    Near-duplicates have similar lengths, so hits are estimated from the prefix needed against an equal-sized set.
    """
    min_overlap = expr(f"int((size * {percent} + 99) div 100)")
    equal_size_overlap = expr(
        f"int((size * {2 * percent} + {99 + percent}) div {100 + percent})"
    )

    def slice_prefix(column: str, overlap: Column, n_matches: Column) -> Column:
        return F.slice(column, 1, greatest(size(column) - overlap + n_matches, lit(0)))

    def estimate_cost(n_matches: Column) -> Column:
        frequencies = slice_prefix("frequencies", equal_size_overlap, n_matches)
        hits = aggregate(
            frequencies, lit(0.0), lambda acc, frequency: acc + frequency - 1
        )
        return struct(hits * (1 + col("size") / n_matches), n_matches.alias("matches"))

    costs = transform(
        sequence(lit(1), least(min_overlap, lit(MAX_MATCHES))), estimate_cost
    )
    # The source text of a near-duplicate cluster has no unique shingles, and even its rarest shingle is frequent.
    typicality = when(size("shared") < col("size"), size("shared") / col("size"))
    return sets.withColumn("matches", array_min(costs)["matches"]).select(
        "set_key",
        "size",
        "first",
        "shared",
        "matches",
        slice_prefix("shared", min_overlap, col("matches")).alias("prefix"),
        size("shared").cast("long").alias("n_shared"),
        coalesce(typicality, col("frequencies")[0]).alias("typicality"),
        struct((col("size") - size("shared")).alias("n_own"), "bitmap").alias("sketch"),
    )


def _build_postings(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one posting per prefix `shingle` of each `set`. `rest` counts the remaining shingles, including this one."""
    n_remaining = (col("n_shared") - col("place")).alias("rest")
    exploded = sets.select("*", posexplode("prefix").alias("place", "shingle"))
    return exploded.select(
        "shingle",
        struct("typicality", "node", "size", "matches", n_remaining).alias("set"),
        *extra_columns,
    )
