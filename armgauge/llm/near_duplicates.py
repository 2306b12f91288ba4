"""Near-duplicate detection using an inverted-index self-join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. Each representative is indexed by every (coordinate, value) pair of its signature. A matching
   pair collides in at least `t` of `k` posting lists, and therefore in one of each document's
   `k - t + 1` shortest lists (its prefix). Most documents share none of these and are pruned.
3. Only prefix lists are joined. Collisions in the longer lists are counted by comparing the two
   signatures directly. Candidate pairs with `t` collisions are verified on their full shingle sets.
4. Lists are joined in bounded-size tiles, each emitting a spanning forest instead of all pairs.
   A long list is first split into chunks that all include its most central document, which resolves
   a large near-duplicate cluster in linear time. Documents still outside the list's largest
   component are then compared with the whole list, so no edge is missed.
5. Pages generated from one template share long lists without being near-duplicates. When many
   remain, the shingles unique to each component are counted. Components with too many to match each
   other get a common label and are not compared, which also resolves this case in linear time.

One shingle set, list or component may cover much of the corpus, so all joins on them handle skew.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.llm.components import find_connected_components
from armgauge.llm.corpus import (
    DOC_TYPE,
    doc_key,
    semi_join_keys,
    anti_join_keys,
    get_unique_column_name,
)
from armgauge.llm.minhash import (
    SimilaritySettings,
    PostingTiles,
    compute_shingle_sets,
    compute_sketches,
)
from armgauge.llm.tasks import per_sorted_groups, apply_text_udf
from armgauge.llm.texts import to_binary_array, to_list_array
from armgauge.operators.joins import lookup_join, top_n_per_group
from armgauge.sources.scratch import materialize, release

# Target documents per chunk; fewer if they have more than `_TYPICAL_SHINGLE_COUNT` shingles.
CHUNK_DOCS = 512
_TYPICAL_SHINGLE_COUNT = 1024

# Shared label for components that are known not to match each other.
_DISTANT = 0


def find_duplicate_groups(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    chunk_docs: int = CHUNK_DOCS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle counts
    as a single shingle; a null or wordless text has none and matches nothing. `component_id` is the
    smallest id in the connected component, with nulls first, and `kept` marks its representative.
    Duplicate rows get the same result. `chunk_docs` bounds the work per task and does not affect
    the result.
    """
    return _assign_component_roots(docs, similarity, chunk_docs).select(
        "doc.doc_id",
        "n_shingles",
        F.col("root.doc_id").alias("component_id"),
        (F.col("doc") == F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one full row per `find_duplicate_groups` group, even if that row is itself duplicated."""
    doc_counts = (
        _assign_component_roots(docs, similarity, CHUNK_DOCS)
        .groupBy("doc", "root")
        .count()
    )
    duplicates = materialize(
        doc_counts.filter((F.col("doc") != F.col("root")) | (F.col("count") > 1))
    )
    duplicated_roots = duplicates.filter(F.col("doc") == F.col("root"))
    unique_docs = anti_join_keys(docs, duplicates)
    if duplicated_roots.isEmpty():
        return unique_docs
    key = get_unique_column_name(docs, "doc")
    deduplicated = (
        semi_join_keys(docs, duplicated_roots)
        .withColumn(key, doc_key())
        .dropDuplicates([key])
        .drop(key)
    )
    return unique_docs.union(deduplicated)


def _assign_component_roots(
    docs: DataFrame, similarity: SimilaritySettings, chunk_docs: int
) -> DataFrame:
    """Return each row's `doc`, `n_shingles` and `root`, the first document in its component."""
    sketch = apply_text_udf(
        docs.sparkSession,
        lambda texts: compute_sketches(texts, similarity.shingle_words),
        "struct<n_shingles: bigint, set_hash: binary, signature: array<bigint>>",
    )
    sketches = materialize(
        docs.select(doc_key(), sketch.alias("sketch")).select("doc", "sketch.*")
    )
    distinct_sets = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash", "n_shingles")
        .agg(F.min("doc").alias("doc"), F.first("signature").alias("signature"))
    )
    roots = _MinHashSelfJoin(docs, distinct_sets, similarity, chunk_docs).components()
    root = F.coalesce("root", "doc").alias("root")
    set_roots = distinct_sets.join(roots, "doc", "left").select("set_hash", root)
    docs_with_roots = lookup_join(
        sketches.drop("signature"), set_roots, "set_hash", "left"
    )
    return docs_with_roots.select("doc", "n_shingles", root)


class _MinHashSelfJoin:
    """Similarity self-join over distinct shingle sets.

    Posting list entries are shuffled without signatures, which are joined back only for the tiles.
    """

    def __init__(
        self,
        docs: DataFrame,
        distinct_sets: DataFrame,
        similarity: SimilaritySettings,
        chunk_docs: int,
    ):
        self._docs = docs
        self._similarity = similarity
        self._chunk_docs = chunk_docs
        self._chunk_share = (
            F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1))
            / chunk_docs
        )
        self._prefixed = self._with_prefixes(distinct_sets)

    def components(self) -> DataFrame:
        """Map each non-root `doc` to `root`, the smallest document in its connected component."""
        postings = self._prefixed.select(
            "*", F.posexplode("signature").alias("coordinate", "list")
        )
        entries = postings.filter(F.bit_get("prefix", "coordinate") == 1).drop(
            "signature"
        )
        lists = materialize(self._lists(entries))
        roots = find_connected_components(
            self._links(self._chunks(lookup_join(entries, lists, "list")))
        )
        long_lists = lists.filter(F.col("chunks") > 1)
        if not long_lists.isEmpty():
            long_list_entries = lookup_join(
                entries, long_lists.select("list"), "list", "left_semi"
            )
            roots = self._across_chunks(long_list_entries, roots)
        release(self._prefixed, lists)
        return roots

    def _across_chunks(self, entries: DataFrame, roots: DataFrame) -> DataFrame:
        """Update `roots` with the edges between different chunks of the long posting lists."""
        labelled = materialize(
            entries.join(roots, "doc", "left")
            .withColumn("component", F.xxhash64(F.coalesce("root", "doc")))
            .select("doc", "n_shingles", "coordinate", "list", "component")
        )
        unresolved_lists = self._unsettled(labelled)
        hot_lists = unresolved_lists.filter(F.col("outer") > 1)
        if not hot_lists.isEmpty():
            hot_entries = lookup_join(labelled, hot_lists, "list", "left_semi")
            hot_entries = hot_entries.join(
                self._distant_components(hot_entries), "doc", "left"
            )
            relabelled = hot_entries.withColumn(
                "component", F.coalesce("label", "component")
            ).drop("label")
            labelled = lookup_join(
                labelled, hot_lists, "list", "left_anti"
            ).unionByName(relabelled)
            unresolved_lists = self._unsettled(labelled)
        if unresolved_lists.isEmpty():
            return roots
        return find_connected_components(
            roots.union(self._links(self._chunk_pairs(labelled, unresolved_lists)))
        )

    def _lists(self, entries: DataFrame) -> DataFrame:
        """Return the posting lists to join, deduplicated by members, with `chunks` and `centre`."""
        is_long = (F.bit_get("short", "coordinate") == 0).alias("long")
        lists = entries.groupBy("list", is_long, "coordinate").agg(
            F.count("*").alias("length"),
            F.bit_xor(F.xxhash64("doc")).alias("members"),
            F.ceil(F.sum(self._chunk_share)).alias("chunks"),
            F.max(F.struct("centrality", "doc"))["doc"].alias("centre"),
        )
        shared_lists = lists.filter(F.col("length") > 1)
        distinct_lists = top_n_per_group(
            shared_lists, ["length", "members"], ["long", "coordinate"], 1
        )
        return distinct_lists.select("list", "chunks", "centre")

    def _with_prefixes(self, distinct_sets: DataFrame) -> DataFrame:
        """Return documents with a shared list in their prefix, and a `prefix` bitmask of those lists.

        `short` is the bitmask of the lists that are no longer than a chunk.
        """
        postings = distinct_sets.select(
            "doc", F.posexplode("signature").alias("coordinate", "list")
        )
        shared_lists = materialize(
            postings.groupBy("list").count().filter(F.col("count") > 1)
        )
        shortest_first = F.sort_array(F.collect_list(F.struct("count", "coordinate")))
        extra_lists = F.size("lists") - self._similarity.min_matches
        short_lists = F.filter(
            "lists", lambda entry: entry["count"] <= self._chunk_docs
        )
        masks = (
            F.expr(
                f"aggregate({name}, 0L, (mask, bit) -> mask | shiftleft(1L, bit)) AS {name}"
            )
            for name in ("prefix", "short")
        )
        prefixed = materialize(
            lookup_join(postings, shared_lists, "list")
            .groupBy("doc")
            .agg(shortest_first.alias("lists"), F.sum("count").alias("centrality"))
            .filter(extra_lists >= 0)
            .withColumn("prefix", F.slice("lists.coordinate", 1, extra_lists + 1))
            .withColumn("short", short_lists["coordinate"])
            .select("doc", "centrality", *masks)
            .join(distinct_sets.drop("set_hash"), "doc")
        )
        release(shared_lists)
        return prefixed

    def _chunks(self, entries: DataFrame) -> DataFrame:
        """Build one tile per chunk of a list, replicating the list's centre document to each."""
        assigned_chunk = F.array(F.pmod(F.xxhash64("doc", "list"), F.col("chunks")))
        all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
        chunk = F.explode(
            F.when(F.col("doc") == F.col("centre"), all_chunks).otherwise(
                assigned_chunk
            )
        )
        return entries.withColumn("chunk", chunk).select(
            "doc",
            "coordinate",
            F.xxhash64("list", "chunk").alias("tile"),
            F.xxhash64("doc").alias("component"),
            F.xxhash64("doc").alias("side"),
        )

    def _unsettled(self, labelled: DataFrame) -> DataFrame:
        """Return multi-component lists with chunk counts inside and outside the `largest` one."""
        return materialize(
            labelled.groupBy("list", "component")
            .agg(F.sum(self._chunk_share).alias("share"))
            .groupBy("list")
            .agg(
                F.max_by("component", "share").alias("largest"),
                F.ceil(F.max("share")).alias("inner"),
                F.ceil(F.sum("share") - F.max("share")).alias("outer"),
            )
            .filter(F.col("outer") > 0)
        )

    def _distant_components(self, labelled: DataFrame) -> DataFrame:
        """Assign a shared `label` to each `doc` in the components that cannot match each other.

        Let `own` be the number of shingles found in all of a component's documents in `labelled`
        and in no other component. For two documents in different components, take the one with the
        smaller `own` and let `n` be its shingle count: their intersection has at most `n - own`
        shingles, and their union at least `n + own`.
        """
        shingle_words = self._similarity.shingle_words
        min_percent = self._similarity.min_percent

        def compute_shingle_lists(texts: pa.Array) -> pa.Array:
            shingles, offsets = compute_shingle_sets(texts, shingle_words)
            return to_list_array(shingles.view("int64"), offsets)

        members = materialize(
            labelled.select("doc", "n_shingles", "component").distinct()
        )
        texts = (
            semi_join_keys(self._docs, members)
            .select(doc_key(), "text")
            .dropDuplicates(["doc"])
        )
        shingles = apply_text_udf(
            labelled.sparkSession, compute_shingle_lists, "array<bigint>"
        )
        exclusive_counts = (
            texts.join(members, "doc")
            .select("component", shingles.alias("shingles"))
            .select("component", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(
                F.min("component").alias("component"),
                F.max("component").alias("last"),
                F.count("*").alias("documents"),
            )
            .filter(F.col("component") == F.col("last"))
            .groupBy("component", "documents")
            .agg(F.count("*").alias("own"))
        )
        n_shingles, n_exclusive = F.col("n"), F.col("own")
        dissimilar_components = materialize(
            members.groupBy("component")
            .agg(F.count("*").alias("documents"), F.max("n_shingles").alias("n"))
            .join(exclusive_counts, ["component", "documents"])
            .filter(
                100 * (n_shingles - n_exclusive)
                < min_percent * (n_shingles + n_exclusive)
            )
            .select("component")
        )
        dissimilar_docs = lookup_join(
            members, dissimilar_components, "component", "left_semi"
        )
        return materialize(
            dissimilar_docs.select("doc", F.lit(_DISTANT).cast("bigint").alias("label"))
        )

    def _chunk_pairs(
        self, labelled: DataFrame, unresolved_lists: DataFrame
    ) -> DataFrame:
        """Build tiles that compare entries outside a list's largest component with the whole list."""
        is_outside = F.col("component") != F.col("largest")
        n_outer = F.col("outer")
        n_inner = F.col("inner")
        entry_hash = F.xxhash64("doc", "list")
        chunk = F.when(is_outside, F.pmod(entry_hash, n_outer)).otherwise(
            n_outer + F.pmod(entry_hash, n_inner)
        )
        partner_chunks = F.sequence(
            F.lit(0), F.when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
        )
        side = F.when(chunk == F.col("partner"), F.xxhash64("doc")).otherwise(chunk)
        tile = F.xxhash64(
            "list", F.least(chunk, "partner"), F.greatest(chunk, "partner")
        )
        return (
            lookup_join(labelled, unresolved_lists, "list")
            .withColumn("partner", F.explode(partner_chunks))
            .select(
                "doc", "coordinate", tile.alias("tile"), "component", side.alias("side")
            )
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        """Return verified edges, re-reading only the texts with enough signature collisions."""
        similarity = self._similarity
        tiles = tiles.join(self._prefixed.drop("centrality"), "doc")
        candidates = materialize(
            per_sorted_groups(
                tiles,
                "tile",
                "doc",
                lambda batch: PostingTiles(batch, similarity).with_partners(),
                tiles.schema,
            )
        )
        shingles = apply_text_udf(
            tiles.sparkSession,
            lambda texts: to_binary_array(
                *compute_shingle_sets(texts, similarity.shingle_words)
            ),
            "binary",
        )
        texts = semi_join_keys(self._docs, candidates.select("doc").distinct())
        shingle_sets = texts.select(
            doc_key(), shingles.alias("shingles")
        ).dropDuplicates(["doc"])
        return per_sorted_groups(
            candidates.join(shingle_sets, "doc"),
            "tile",
            "doc",
            lambda batch: PostingTiles(batch, similarity).confirmed_links(),
            f"doc {DOC_TYPE}, root {DOC_TYPE}",
        )
