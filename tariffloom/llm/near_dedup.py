"""Near-duplicate detection with circulant MinHash, LSH banding and exact Jaccard verification.

1. Exact duplicates collapse into one node, which is assigned to one bucket per band.
2. Each bucket member is verified only against the pivot, the bucket's most central member. This
   connects a group of any size with a few comparisons per document.
3. Buckets that still span multiple groups are resolved exactly by ``mixed_buckets``.
4. The connected components of all verified edges are the duplicate groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffloom.llm.arrays import to_list_array
from tariffloom.llm.components import connected_components, with_component_root
from tariffloom.llm.frames import digest, temp_column_name, make_text_udf
from tariffloom.llm.minhash import MinHash
from tariffloom.llm.mixed_buckets import SHINGLES_PER_BLOCK, find_cross_component_edges
from tariffloom.operators.joins import prefilter_by_keys
from tariffloom.session import materialize

DEFAULT_MINHASH = MinHash()


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate group.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in
    the connected component), ``kept`` (whether the row has that id), the text's ``digest``, and
    ``group``, an id that is only meaningful within this result. Words are split on ASCII
    whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.

    Null and blank texts have no shingles and never match. Duplicate rows, and different texts with
    the same ``doc_id``, are each grouped by their own text. A row with a null ``doc_id`` is matched
    normally, but is ``kept`` only if every id in its group is null. Texts are never truncated,
    empty input gives empty output, and extra columns are ignored.
    """
    band_keys_udf = make_text_udf(minhash.band_keys, "size long, buckets array<long>")
    signatures = docs.select(
        "doc_id", digest("text").alias("digest"), band_keys_udf("text").alias("signed")
    )
    signatures = materialize(signatures.select("doc_id", "digest", "signed.*"))
    nodes = signatures.groupBy("digest", "size").agg(
        F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    members = _find_bucket_collisions(nodes)
    shingle_sets = _build_candidate_shingle_sets(docs, nodes, members, minhash)
    components = connected_components(_find_pivot_edges(members, shingle_sets, minhash))
    cross_edges = find_cross_component_edges(
        members, shingle_sets, components, minhash, shingles_per_block
    )
    grouped = with_component_root(
        nodes.drop("buckets"),
        connected_components(components.union(cross_edges)),
        "group",
    )

    grouped = materialize(grouped.select("digest", "group", "first_id"))
    min_ids = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("smallest"))
    )
    component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
        F.col("doc_id")
    )
    return signatures.join(grouped.join(min_ids, "group"), "digest").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
        "group",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``.

    Ties are broken by text digest, then by the other columns, in ascending order. Documents with no
    words are all kept, apart from duplicate rows. All input columns are preserved.
    """
    representatives = (
        find_near_duplicate_groups(docs, minhash)
        .filter("kept")
        .groupBy("group", "doc_id")
        .agg(F.min("digest").alias("digest"))
    )
    key_col = temp_column_name()
    rank_col = temp_column_name()
    dedup_key = F.struct("doc_id", digest("text").alias("digest"))
    tiebreaker = F.to_json(F.struct(docs["*"]).dropFields("text"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy(key_col).orderBy(tiebreaker)
    )
    return (
        docs.withColumn(key_col, dedup_key)
        .withColumn(rank_col, duplicate_rank)
        .filter(F.col(rank_col) == 1)
        .join(
            representatives.select(F.struct("doc_id", "digest").alias(key_col)),
            key_col,
            "left_semi",
        )
        .drop(key_col, rank_col)
    )


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain at least two nodes.

    A node's ``centrality`` is the total size of its shared buckets. It is highest for the text
    that the others were derived from.
    """
    entries = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = entries.join(shared_buckets, "bucket").withColumn(
        "centrality", centrality
    )
    return materialize(members.withColumnRenamed("count", "bucket_size"))


def _build_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build the full shingle set of each node in a shared bucket. Other texts are not shuffled."""
    candidate_keys = nodes.select("node", "digest").join(
        members.select("node").distinct(), "node"
    )
    candidate_keys = materialize(candidate_keys)
    texts = prefilter_by_keys(
        docs.select(digest("text").alias("digest"), "text"), candidate_keys, ["digest"]
    )
    shingle_udf = make_text_udf(
        lambda chunk: to_list_array(*minhash.shingle_sets(chunk)), "array<long>"
    )
    candidates = texts.dropDuplicates(["digest"]).join(candidate_keys, "digest")
    return materialize(candidates.select("node", shingle_udf("text").alias("shingles")))


def _find_pivot_edges(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between each bucket's members and its pivot (most central member)."""
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "size")).alias("p")
    )
    pivots = pivots.select(
        "bucket", F.col("p.node").alias("pivot"), F.col("p.size").alias("other")
    )
    size, pivot_size = F.col("size"), F.col("other")
    pairs = (
        members.join(materialize(pivots), "bucket")
        .filter(F.col("node") != F.col("pivot"))
        .filter(minhash.is_near(F.least(size, pivot_size), size, pivot_size))
        .select("node", "pivot", "size", "other")
        .distinct()
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("long")
    return (
        pairs.join(shingle_sets, "node")
        .join(shingle_sets.toDF("pivot", "pivot_shingles"), "pivot")
        .filter(minhash.is_near(overlap, size, pivot_size))
        .select("node", "pivot")
    )
