"""An exact Jaccard self-join on word shingles using vertical partitioning (based on FS-Join; Rong et al., 2017).

Shingles are globally ordered by hash and range-partitioned into fragments (see ``fragments``). Documents are never
compared in full:

1. Each fragment computes the document frequency of its shingles and drops those that occur in only one document,
   which is most of a corpus. Documents with too few remaining shingles to reach the threshold are pruned.
2. Documents with identical shingle sets are deduplicated to one representative.
3. Prefix filtering: two documents can match only if their *prefixes* (the rarest few shingles of each) overlap.
   Documents with a given shingle in their prefix form a *bucket*, and candidate pairs are generated per bucket.
4. Each candidate pair's overlap is counted per fragment, and the partial overlaps are summed.

Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle;
a null text or one without words yields none and matches nothing. Shingles are compared by their 56-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrange.llm.fragments import HASH_BITS, PARITY_WORDS, find_shared_shingles
from refrange.llm.frames import column, text_column, unwrap_rows, wrap_rows
from refrange.operators.components import with_component
from refrange.operators.joins import join_salted
from refrange.sources.workspace import materialize

# After unique shingles are dropped, adjacent fragments are merged down to this many to avoid short segments.
OVERLAP_FRAGMENTS = 4
# Two components that each have at least this many members in a bucket are compared using pivot-based pruning.
LARGE_GROUP = 16

# Columns used to compute an upper bound on the overlap of two bucket members.
_SUMMARY_COLUMNS = ("doc", "size", "reach", "n_shared", "parity")


class JaccardJoin:
    """Link ``documents`` whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``key`` must hold integers. Rows with the same key are treated as one document with the union of their shingles;
    rows with a null key match nothing. ``hot_documents`` only affects load balancing, never the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        width: int = 5,
        key: str = "doc_id",
        text: str = "text",
        hot_documents: int = 100_000,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._documents = documents
        self._doc = column(key).cast("long")
        self._text = text_column(text)
        self._width = width
        self._hot_documents = hot_documents
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )

    def with_components(self) -> DataFrame:
        """Add ``n_shingles`` and ``component_id`` (the connected component's minimum key), both null for null keys."""
        joined = wrap_rows(self._documents, doc=self._doc).join(
            self._components, "doc", "left"
        )
        n_shingles = F.when(F.col("doc").isNotNull(), F.coalesce("size", F.lit(0)))
        return unwrap_rows(
            joined,
            n_shingles=n_shingles,
            component_id=F.coalesce("component_id", "doc"),
        )

    def without_duplicates(self) -> DataFrame:
        """Return the input rows whose key is null or the minimum of its connected component."""
        duplicates = materialize(
            self._components.filter("component_id < doc").select("doc")
        )
        return unwrap_rows(
            wrap_rows(self._documents, doc=self._doc).join(
                duplicates, "doc", "left_anti"
            )
        )

    def memberships(self) -> DataFrame:
        """Map each ``doc`` with shingles to its set ``size`` and ``representative`` (minimum key with the same set)."""
        representatives = self._distinct_sets.select(
            "fingerprint", F.col("doc").alias("representative")
        )
        linkable = self._sets.filter("shared IS NOT NULL").select(
            "doc", "size", "fingerprint"
        )
        singletons = self._sets.filter("shared IS NULL").select(
            "doc", "size", F.col("doc").alias("representative")
        )
        return (
            join_salted(linkable, representatives, ["fingerprint"], spread_by="doc")
            .drop("fingerprint")
            .unionByName(singletons)
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives (``first`` < ``second``) with ``overlap`` and ``union``."""
        return self._all_links

    def link_counts(self) -> DataFrame:
        """Count the other documents, including exact duplicates, matching each ``doc`` with shingles (``n_links``)."""
        members = materialize(self.memberships())
        group_sizes = materialize(
            members.groupBy("representative").agg(F.count("*").alias("documents"))
        )
        symmetric_edges = F.inline(
            F.array(
                F.struct("first", "second"),
                F.expr("struct(second AS first, first AS second)"),
            )
        )
        neighbours = self.links().select(symmetric_edges).toDF("own", "representative")
        neighbour_sizes = join_salted(
            neighbours, group_sizes, ["representative"], spread_by="own"
        ).select("own", "documents")
        counts = (
            group_sizes.union(neighbour_sizes)
            .groupBy("representative")
            .agg((F.sum("documents") - 1).alias("n_links"))
        )
        return join_salted(members, counts, ["representative"], spread_by="doc").select(
            "doc", "n_links"
        )

    @cached_property
    def _components(self) -> DataFrame:
        """Compute ``doc``, ``size`` and ``component_id``, skipping pairs already known to be connected.

        Bucket members are first compared only with two leaders, the most typical member and the easiest to match, so
        the cost is linear in the size of a near-duplicate cluster. A second pass verifies cross-component candidates.
        """
        links = self._verified(self._with_leaders(self._buckets))
        members = join_salted(
            self._buckets, self._labelled(links), ["doc"], spread_by="bucket"
        )
        labels = self._labelled(
            links.union(self._verified(self._across_components(materialize(members))))
        )
        min_keys = materialize(
            labels.groupBy("component").agg(F.min("doc").alias("least"))
        )
        component_ids = join_salted(labels, min_keys, ["component"], spread_by="doc")
        component_ids = materialize(
            component_ids.selectExpr("doc AS representative", "least")
        )
        joined = join_salted(
            materialize(self.memberships()),
            component_ids,
            ["representative"],
            "left",
            spread_by="doc",
        )
        return joined.select(
            "doc", "size", F.coalesce("least", "doc").alias("component_id")
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        return self._verified(
            self._across_components(self._buckets.withColumn("component", F.col("doc")))
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Build shingle sets with one fingerprint per distinct set. ``shared`` is null if it is too small to match."""
        texts = self._documents.select(
            self._doc.alias("doc"), self._text.alias("text")
        ).filter("doc IS NOT NULL")
        is_linkable = (
            F.size("shared").cast("long") * self._whole >= F.col("size") * self._part
        )
        hash_inputs = ("shared", F.when(F.size("shared") < F.col("size"), F.col("doc")))
        fingerprint = F.struct(
            F.xxhash64(*hash_inputs).alias("high"),
            F.xxhash64("size", *hash_inputs).alias("low"),
        )
        sets = find_shared_shingles(texts, self._width, self._hot_documents)
        set_columns = {
            "shared": F.col("shared"),
            "parity": F.col("parity"),
            "fingerprint": fingerprint,
        }
        return materialize(
            sets.withColumns(
                {
                    name: F.when(is_linkable, value)
                    for name, value in set_columns.items()
                }
            )
        )

    @cached_property
    def _distinct_sets(self) -> DataFrame:
        by_fingerprint = self._sets.filter("shared IS NOT NULL").groupBy("fingerprint")
        first_values = (
            F.first(name).alias(name) for name in ("size", "shared", "parity")
        )
        return materialize(by_fingerprint.agg(F.min("doc").alias("doc"), *first_values))

    @cached_property
    def _buckets(self) -> DataFrame:
        """Return members of non-singleton buckets. ``reach`` counts a member's shingles from the bucket's onwards."""
        min_overlap = F.expr(
            f"(size * {self._part} + {self._whole - 1}) DIV {self._whole}"
        )
        prefix = F.slice(
            "shared", F.lit(1), (F.size("shared") - min_overlap + 1).cast("int")
        )
        frequency_sum = F.aggregate(
            "shared",
            F.lit(0.0),
            lambda acc, shingle: acc + F.shiftright(shingle, HASH_BITS),
        )
        members = (
            self._distinct_sets.withColumns(
                {
                    "typicality": frequency_sum / F.col("size"),
                    "n_shared": F.size("shared"),
                }
            )
            .select(
                "doc",
                "size",
                "n_shared",
                "parity",
                "typicality",
                F.posexplode(prefix).alias("place", "bucket"),
            )
            .withColumn("reach", F.col("n_shared") - F.col("place"))
            .drop("place")
        )
        # Near duplicates yield many buckets with the same members. Keep the rarest: its candidates cover the others'.
        signature = F.struct(
            F.count("*").alias("members"),
            F.min("doc"),
            F.max("doc"),
            F.bit_xor(F.xxhash64("doc")),
        )
        signatures = (
            members.groupBy("bucket")
            .agg(signature.alias("roll"))
            .filter("roll.members > 1")
        )
        distinct_buckets = materialize(
            signatures.groupBy("roll")
            .agg(F.min("bucket").alias("bucket"))
            .select("bucket")
        )
        return materialize(
            join_salted(members, distinct_buckets, ["bucket"], spread_by="doc")
        )

    def _with_leaders(self, members: DataFrame) -> DataFrame:
        margin = F.col("reach") - F.col("size") * self._part / (
            self._part + self._whole
        )
        summary = F.struct(*_SUMMARY_COLUMNS)
        leader_pair = F.array(
            _leader_value(summary),
            F.max_by(summary, F.struct(margin, "typicality", "doc")),
        )
        leaders = members.groupBy("bucket").agg(
            F.explode(F.array_distinct(leader_pair)).alias("other")
        )
        return self._candidates(
            join_salted(members, materialize(leaders), ["bucket"], spread_by="doc")
        )

    def _across_components(self, members: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs. One side must be outside the bucket's largest component."""
        groups = members.groupBy("bucket", "component").count()
        is_large = F.col("count") >= LARGE_GROUP
        buckets = groups.groupBy("bucket").agg(
            F.max_by("component", F.struct("count", "component")).alias("leading"),
            F.count("*").alias("groups"),
            F.count_if(is_large).alias("large_groups"),
        )
        buckets = materialize(buckets.filter("groups > 1").drop("groups"))
        mixed_members = materialize(
            join_salted(members, buckets, ["bucket"], spread_by="doc")
        )
        pivot_buckets = buckets.filter("large_groups > 1")
        if pivot_buckets.isEmpty():
            return self._paired(mixed_members, mixed_members)
        large_groups = materialize(
            groups.filter(is_large)
            .join(pivot_buckets, "bucket", "left_semi")
            .drop("count")
        )
        large_group_members, other_members = (
            join_salted(mixed_members, large_groups, large_groups.columns, how, "doc")
            for how in ("left_semi", "left_anti")
        )
        direct_pairs = self._paired(mixed_members, other_members).union(
            self._paired(other_members, large_group_members)
        )
        return direct_pairs.union(
            self._between_large_groups(large_group_members, large_groups)
        ).distinct()

    def _between_large_groups(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Candidates among ``members``, of which the triangle inequality rules most out without their being paired.

        Jaccard distance is a metric. Two documents can link only if their distances from the pivots of their
        components make up for what those two lack, the *shortfall*. One of them must make up half of it.
        """
        pivots = materialize(
            members.groupBy("component").agg(
                _leader_value(F.struct("doc", "size")).alias("pivot")
            )
        )
        group_pairs = groups.join(groups.toDF("bucket", "rival"), "bucket").filter(
            "component != rival"
        )
        other_pivots = (
            group_pairs.drop("bucket")
            .distinct()
            .join(pivots.selectExpr("component AS rival", "pivot.*"), "rival")
        )
        member_docs = members.select("component", "doc", "size").distinct()
        distances = self._from_pivots(
            member_docs.unionByName(other_pivots, allowMissingColumns=True), pivots
        )
        # The floating-point tolerance keeps borderline pairs for exact verification.
        shortfall = F.col("distance") - (1 - self._part / self._whole) - 1e-9
        shortfalls = distances.filter("rival IS NOT NULL").select(
            "component", "rival", shortfall.alias("shortfall")
        )
        member_distances = members.join(
            distances.filter("rival IS NULL").select("doc", "distance"), "doc"
        )
        outliers = join_salted(
            member_distances,
            group_pairs.join(shortfalls, ["component", "rival"]),
            groups.columns,
            spread_by="doc",
        )
        outliers = outliers.filter("2 * distance >= shortfall").withColumn(
            "other", F.struct(*_SUMMARY_COLUMNS, "distance")
        )
        outliers = materialize(
            outliers.selectExpr("bucket", "rival AS component", "shortfall", "other")
        )
        pairs = join_salted(member_distances, outliers, groups.columns, spread_by="doc")
        return self._candidates(pairs.filter("distance + other.distance >= shortfall"))

    def _from_pivots(self, df: DataFrame, pivots: DataFrame) -> DataFrame:
        """Add the Jaccard ``distance`` between each row's ``doc`` and the pivot of its ``component``."""
        pair_exprs = (
            "least(doc, pivot.doc) AS first",
            "greatest(doc, pivot.doc) AS second",
            "size + pivot.size AS sizes",
        )
        pairs = materialize(
            join_salted(df, pivots, ["component"], spread_by="doc").selectExpr(
                "*", *pair_exprs
            )
        )
        overlaps = self._overlaps(pairs.select("first", "second", "sizes").distinct())
        distance = F.expr("1 - overlap / (sizes - overlap) AS distance")
        return materialize(
            pairs.join(overlaps, ["first", "second", "sizes"]).select(
                *df.columns, distance
            )
        )

    def _paired(self, members: DataFrame, other_members: DataFrame) -> DataFrame:
        """Return candidate pairs of ``members`` and those ``other_members`` outside their bucket's largest group."""
        # The smaller document of a matching pair is always a core member: one that could match a document of its own
        # size. Joining non-core members only to core members prunes the many pairs that share just one long passage.
        is_core = self._suffices(F.col("reach"), 2 * F.col("size"))
        left = members.withColumn(
            "core", F.explode(F.array_distinct(F.array(F.lit(False), is_core)))
        )
        right = other_members.filter("component != leading").select(
            "bucket",
            (~is_core).alias("core"),
            F.struct(*_SUMMARY_COLUMNS, "component").alias("other"),
        )
        pairs = join_salted(left, right, ["bucket", "core"], spread_by="doc")
        return self._candidates(pairs.filter("component != other.component"))

    def _candidates(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that could reach the threshold, assuming the bucket's shingle is the rarest they share."""
        hamming_distance = sum(
            F.expr(f"bit_count(parity[{word}] ^ other.parity[{word}])")
            for word in range(PARITY_WORDS)
        )
        parity_bound = F.floor(
            (F.col("n_shared") + F.col("other.n_shared") - hamming_distance) / 2
        )
        can_match = self._suffices(
            F.least("reach", "other.reach", parity_bound),
            F.col("size") + F.col("other.size"),
        )
        pair_exprs = (
            "least(doc, other.doc) AS first",
            "greatest(doc, other.doc) AS second",
            "size + other.size AS sizes",
        )
        return (
            pairs.filter("doc != other.doc")
            .filter(can_match)
            .selectExpr(*pair_exprs)
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        matches = self._overlaps(candidates).filter(
            self._suffices(F.col("overlap"), F.col("sizes"))
        )
        return materialize(
            matches.selectExpr("first", "second", "overlap", "sizes - overlap AS union")
        )

    def _overlaps(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's overlap by summing its per-fragment intersection sizes."""
        fragment_width = (1 << HASH_BITS) // OVERLAP_FRAGMENTS
        fragment_ids = F.sequence(F.lit(0), F.lit(OVERLAP_FRAGMENTS - 1))

        def extract_segment(fragment: Column) -> Column:
            start = fragment * fragment_width
            return F.filter(
                "shared",
                lambda shingle: (shingle % (1 << HASH_BITS)).between(
                    start, start + fragment_width - 1
                ),
            )

        candidates = materialize(candidates)
        pairs = candidates.withColumn("fragment", F.explode(fragment_ids))
        for side, other_side in (("second", "first"), ("first", "second")):
            sets = self._distinct_sets.join(
                candidates.select(F.col(side).alias("doc")).distinct(),
                "doc",
                "left_semi",
            )
            segments = sets.select(
                "doc", F.posexplode(F.transform(fragment_ids, extract_segment))
            )
            segments = segments.toDF(side, "fragment", f"of_{side}")
            pairs = join_salted(
                pairs, segments, [side, "fragment"], spread_by=other_side
            )
        partial_overlaps = pairs.select(
            *candidates.columns,
            F.size(F.array_intersect("of_first", "of_second")).alias("overlap"),
        )
        return partial_overlaps.groupBy(*candidates.columns).agg(
            F.sum("overlap").alias("overlap")
        )

    def _labelled(self, links: DataFrame) -> DataFrame:
        return materialize(
            with_component(
                self._distinct_sets.select("doc"),
                "doc",
                links.select("first", "second"),
            )
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap.cast("long") * (self._part + self._whole) >= size_sum * self._part
        )


def _leader_value(value: Column) -> Column:
    return F.max_by(value, F.struct("typicality", "doc"))
