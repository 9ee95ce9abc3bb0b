"""Near-duplicate document detection with b-bit MinHash, verifying every match on the full shingle sets.

Candidate pairs are never materialized as rows. Documents with identical sets collapse into one node, and
nodes that share an LSH bucket are grouped into cells of bounded size and compared there, in two passes:

1. Each node is assigned to a block of its anchor, the minimum node id across its buckets. This resolves
   all typical groups, and connects even a very large group of near-duplicates in linear time.
2. If a bucket still has multiple groups across multiple blocks, the nodes outside its largest group
   probe every block of the bucket, so no candidate pair is missed regardless of bucket size.
   Pairing is per block rather than per node, so a node probes each block once however many bands match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.hashing import uniform_draw
from reelrank.llm.corpus import document_key, to_keyed_rows
from reelrank.llm.minhash import SKETCH_SCHEMA, MinHashSketcher
from reelrank.llm.words import apply_text_udf
from reelrank.operators.graph import connected_components
from reelrank.operators.joins import join_lookup
from reelrank.operators.ranking import first_per_group
from reelrank.sources.scratch import new_scratch_folder, materialize, scratch_scope

# Approximate shingles per block. Each node adds a fixed overhead, which also bounds the nodes per block.
BLOCK_SHINGLES = 1 << 20
NODE_SHINGLES = 512


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bits: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words after ASCII lowercasing;
    a shorter text is one shingle. Documents are linked when the Jaccard similarity of their sets is at
    least ``threshold``; the false negative rate exactly at the threshold is about two in a million.
    ``component_id`` is the lowest id in the connected component, and that document is flagged ``kept``.
    Each MinHash value is stored in ``bits`` bits.

    Texts are never truncated. Those that are null or have no words match nothing. Each row is matched on
    its own text, so duplicate rows get identical results. ``component_id`` is null only if all ids in the
    group are null. Other columns are ignored, and empty input gives an empty result.
    """
    groups = _find_keyed_groups(
        docs, MinHashSketcher(shingle_words, threshold, bits, seed)
    )
    is_canonical = F.col("key.doc_id").eqNullSafe(F.col("component_id"))
    return groups.select(
        "key.doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bits: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Deduplicate to exactly one row per group of :func:`near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept, and exact duplicate rows are reduced to one.
    """
    canonical = _find_keyed_groups(
        docs, MinHashSketcher(shingle_words, threshold, bits, seed)
    ).filter("survives")
    rows = to_keyed_rows(docs).join(canonical.select("key"), "key", "left_semi")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.withColumn("copy", row_number).filter("copy = 1").select("row.*")


def _find_keyed_groups(docs: DataFrame, sketcher: MinHashSketcher) -> DataFrame:
    """Return ``(key, n_shingles, component_id, survives)`` for every row."""
    result_folder = new_scratch_folder(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        texts = docs.select(document_key(), "text")
        sketched = texts.select(
            "key", apply_text_udf(sketcher.sketch, SKETCH_SCHEMA).alias("sketch")
        )
        sketches = materialize(sketched.select("key", "sketch.*"))
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
        unique_sketches = first_per_group(
            sketches.filter("n_shingles > 0"), ["fingerprint"], [sort_key]
        )
        nodes = materialize(
            unique_sketches.withColumn("node", F.monotonically_increasing_id())
        )

        labels = _label_nodes(nodes, texts, sketcher)
        canonical = labels.groupBy("label").agg(F.min(sort_key)["key"].alias("head"))
        linked = nodes.join(
            join_lookup(labels, canonical, "label").select("fingerprint", "head"),
            "fingerprint",
            "left",
        )
        canonical_key = F.coalesce("head", "key")
        by_fingerprint = linked.select("fingerprint", canonical_key.alias("head"))
        rows = join_lookup(
            sketches.select("key", "n_shingles", "fingerprint"),
            by_fingerprint,
            "fingerprint",
            "left",
        )
        result_cols = canonical_key["doc_id"].alias("component_id"), (
            canonical_key == F.col("key")
        ).alias("survives")
        return materialize(
            rows.select("key", "n_shingles", *result_cols), result_folder
        )


def _label_nodes(
    nodes: DataFrame, texts: DataFrame, sketcher: MinHashSketcher
) -> DataFrame:
    """Return the nodes that share an LSH bucket, each with its connected component ``label``."""
    members = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("size")
    )
    members = materialize(
        join_lookup(members, buckets.filter("size > 1").drop("size"), "bucket")
    )
    anchors = _with_block_count(
        members.groupBy("node", "n_shingles").agg(F.min("anchor").alias("anchor"))
    )
    candidates = nodes.drop("n_shingles").join(anchors, "node").join(texts, "key")
    candidates = materialize(first_per_group(candidates, ["key"], ["node"]))

    # Partition multi-block groups twice with different salts, so the second assignment connects the first's blocks.
    cells = candidates.withColumn(
        "cell", F.explode(F.array_distinct(F.array(_assign_block(0), _assign_block(1))))
    )
    edges = _link_within_cells(
        cells.withColumns({"label": F.col("node"), "guest": F.lit(True)}), sketcher
    )
    roots = edges.groupBy(F.col("label").alias("node")).agg(
        F.min("root").alias("label"), F.max("root").alias("other")
    )
    primary_blocks = candidates.select(
        "node", "key", "fingerprint", "anchor", _assign_block(0).alias("home")
    )
    labels = materialize(primary_blocks.join(roots, "node"))
    labels = _merge_labels(labels, labels.select("label", "other"))

    labelled = members.drop("anchor").join(
        labels.select("node", "anchor", "home", "label"), "node"
    )
    unresolved = materialize(
        join_lookup(
            labelled, _find_unresolved_buckets(labelled), "bucket", skewed_like=members
        )
    )
    if unresolved.isEmpty():
        return labels
    return _merge_labels(
        labels,
        _link_within_cells(
            _assign_comparison_cells(unresolved).join(candidates, "node"), sketcher
        ),
    )


def _with_block_count(nodes: DataFrame) -> DataFrame:
    """Add ``n_blocks``, the number of blocks needed to hold all nodes with the same anchor."""
    n_blocks = F.ceil(F.sum(F.col("n_shingles") + NODE_SHINGLES) / BLOCK_SHINGLES)
    multi_block_anchors = materialize(
        nodes.groupBy("anchor").agg(n_blocks.alias("n_blocks")).filter("n_blocks > 1")
    )
    return join_lookup(nodes, multi_block_anchors, "anchor", "left").fillna(
        1, "n_blocks"
    )


def _assign_block(salt: int) -> Column:
    """Return a node's block id for the given salt. Single-block anchors get the same id for every salt."""
    block_index = F.pmod(F.xxhash64(F.lit(salt), "node"), "n_blocks")
    return F.xxhash64("anchor", block_index, F.when(F.col("n_blocks") > 1, salt))


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that may contain missed matches, with their ``lowest_anchor`` and ``largest`` group's label."""
    groups = members.groupBy("bucket", "label").agg(
        F.count("*").alias("size"),
        F.min("home").alias("low"),
        F.max("home").alias("high"),
        F.min("anchor").alias("anchor"),
    )
    buckets = groups.groupBy("bucket").agg(
        F.min("anchor").alias("lowest_anchor"),
        F.max_by("label", F.col("size") + uniform_draw(0, "label")).alias("largest"),
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("unsettled"),
    )
    return buckets.filter("unsettled").drop("unsettled")


def _assign_comparison_cells(members: DataFrame) -> DataFrame:
    """Return ``(cell, node, label, guest)``, with one cell per pair of probe and target blocks sharing a bucket.

    ``guest`` marks the probe nodes. Nodes are first reassigned to the lowest anchor of their buckets, which
    compacts scattered nodes into a few full blocks.
    """
    nodes = materialize(
        members.groupBy("node", "label", "n_shingles").agg(
            F.min("lowest_anchor").alias("anchor"),
            F.collect_list("bucket").alias("buckets"),
            F.collect_list(
                F.when(F.col("label") != F.col("largest"), F.col("bucket"))
            ).alias("guest_in"),
        )
    )
    probe_nodes = nodes.withColumn("buckets", F.col("guest_in")).filter(
        F.size("buckets") > 0
    )
    probes = _with_block_count(probe_nodes).withColumns(
        {"party": _assign_block(0), "guest": F.lit(True)}
    )
    targets = _with_block_count(nodes).withColumns(
        {"home": _assign_block(0), "guest": F.lit(False)}
    )
    bucket = F.explode("buckets").alias("bucket")
    paired = (
        probes.select("party", bucket)
        .distinct()
        .join(targets.select("home", bucket).distinct(), "bucket")
    )
    block_pairs = materialize(
        paired.groupBy("party", "home").agg(F.collect_list("bucket").alias("shared"))
    )
    pair_members = probes.join(block_pairs, "party").unionByName(
        targets.join(block_pairs, "home")
    )
    candidates = pair_members.filter(F.arrays_overlap("buckets", "shared"))
    cells = candidates.groupBy(
        F.xxhash64("party", "home").alias("cell"), "node", "label"
    )
    return cells.agg(F.max("guest").alias("guest"))


def _link_within_cells(cells: DataFrame, sketcher: MinHashSketcher) -> DataFrame:
    """Compare the nodes within each cell and return one ``(label, root)`` row per label in that cell."""
    n_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = cells.select(
        "cell", "label", "guest", "signature", "bands", "text"
    ).repartition(n_partitions, "cell")
    return partitioned.groupBy("cell").applyInArrow(
        lambda cell: sketcher.link(cell), "label bigint, root bigint"
    )


def _merge_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge labels connected by the two-column ``edges``. The graph is small, as edges only run between cells."""
    cross_cell_edges = materialize(
        edges.toDF("left", "right").filter("left != right").distinct()
    )
    if cross_cell_edges.isEmpty():
        return nodes
    with_roots = join_lookup(
        nodes,
        connected_components(cross_cell_edges).toDF("label", "root"),
        "label",
        "left",
    )
    return with_roots.withColumn("label", F.coalesce("root", "label")).drop("root")
