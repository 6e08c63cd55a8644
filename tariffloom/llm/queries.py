"""Queries that run each operator on a full table of a data folder with production parameters.

Constants ending in ``_SQL`` are reference implementations in DuckDB SQL over the same tables. They
are not meant to scale; the tests compare their results with Spark's.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.llm.approximate_search import build_index, search_index
from tariffloom.llm.arrays import flatten_binary_column
from tariffloom.llm.exact_search import exact_top_k
from tariffloom.llm.language import fit_language_model, identify_language
from tariffloom.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tariffloom.llm.licenses import scan_licenses
from tariffloom.llm.mixing import explode_copies, plan_mix
from tariffloom.llm.near_dedup import find_near_duplicate_groups
from tariffloom.llm.packing import pack_sequences
from tariffloom.llm.quality import QualityModel, fit_quality_model, score_quality
from tariffloom.llm.substring_dedup import remove_repeated_passages
from tariffloom.llm.token_files import read_token_files, write_token_files
from tariffloom.llm.tokenizing import Encoder, load_encoder
from tariffloom.session import materialize, new_run_folder

# Source weights cycle through 3, 1, 2. The budget is 150% of the total word count, and no source
# is upsampled more than 2x.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2.0}

# Use every 20th vector as a query and retrieve its top 20 neighbours.
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def quality_model(spark: SparkSession, sf_dir: str) -> QualityModel:
    """Fit the quality classifier on the folder's labels, excluding the held-out fold."""
    labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(5, 0))
    return fit_quality_model(read_table(spark, sf_dir, "documents"), labels)


def load_packing_encoder(spark: SparkSession) -> Encoder:
    """Load the byte-level tokenizer for training sequences, with end-of-document id 0."""
    return load_encoder(spark, "byte_bpe_50k.json", end_id=0)


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license family mention positions and all detected license labels."""
    family_indices = [TEMPLATES.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_indices)
    )
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


LICENSE_FAMILY_MENTIONS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT row, place, string_agg(word || ' ', '') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS passage
    FROM words),
phrases(phrase, label) AS (VALUES
    ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
    ('mit license ', 'mit')),
places AS (SELECT row, place, label FROM ahead JOIN phrases ON starts_with(passage, phrase)),
sizes AS (SELECT row, doc_id, len(words) AS n_words FROM split)
SELECT doc_id, n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM sizes LEFT JOIN places USING (row)
GROUP BY row, doc_id, n_words
"""


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's word counts and a digest of the words kept."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    )
    # Skipping single spaces is several times faster than replacing every run of whitespace.
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    kept_text = F.coalesce(F.trim(normalized_text), F.lit(""))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_text, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT row, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        len(words) AS n_words
    FROM split),
windows AS (
    SELECT *, CASE WHEN place + 50 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS passage
    FROM words),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
covered AS (
    SELECT row, word, place, coalesce(bool_or(repeats) OVER (
        PARTITION BY row ORDER BY place ROWS 49 PRECEDING), false) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row)
GROUP BY row, doc_id
"""


def exact_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query's top k by the integer inner product of vectors quantised to 1/64."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return exact_top_k(
        _select_query_vectors(vectors), vectors, k=NUM_NEIGHBOURS, scale=64
    )


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN min(embedding)] AS whole
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    GROUP BY vec_id),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count, with its source's size and target."""
    plan = plan_mix(read_table(spark, sf_dir, "documents"), **MIX_CONFIG)
    output_cols = ["doc_id", "size", "source_size", "target"]
    row_id = F.monotonically_increasing_id().alias("row")
    plan = materialize(plan.select(*output_cols, "copies", row_id))
    sampled_sizes = (
        explode_copies(plan).groupBy("row").agg(F.sum("size").alias("taken"))
    )
    return (
        plan.join(sampled_sizes, "row", "left")
        .select(*output_cols, "taken")
        .fillna({"taken": 0})
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(docs, quality_model(spark, sf_dir), threshold=0.3)
    return scored.select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read back their offsets, lengths and checksums."""
    folder = new_run_folder(spark, "token-files")
    encoder = load_encoder(spark, "word_bpe_49k.json", end_id=1)
    write_token_files(read_table(spark, sf_dir, "documents"), encoder, folder)
    tokenized = read_token_files(spark, folder)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(3, 1)
    predictions = identify_language(docs, fit_language_model(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all vectors and return each query's approximate top k by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_index(
        _select_query_vectors(vectors),
        build_index(vectors, k=NUM_NEIGHBOURS),
        k=NUM_NEIGHBOURS,
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece with its checksum."""
    encoder = load_packing_encoder(spark)
    sequences = pack_sequences(
        read_table(spark, sf_dir, "documents"), encoder, length=1024
    )
    output_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    dtype = encoder.dtype

    def checksum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_checksum_pieces(batch, dtype).select(output_cols) for batch in batches)

    return sequences.mapInArrow(
        checksum_batches, ", ".join(f"{name} long" for name in output_cols)
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT row, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR count(*) OVER five = 5),
sizes AS (SELECT row, count(*) AS size FROM shingles GROUP BY row),
common AS (
    SELECT a.row, b.row AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT common.row, other
    FROM common JOIN sizes a ON a.row = common.row JOIN sizes b ON b.row = other
    WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
reach(row, reached) AS (
    SELECT row, doc_id FROM split
    UNION SELECT other, reached FROM reach JOIN links USING (row))
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
    doc_id IS NOT DISTINCT FROM min(reached) AS kept
FROM split JOIN reach USING (row) LEFT JOIN sizes USING (row)
GROUP BY row, doc_id, size
"""


def _checksum_pieces(sequences: pa.RecordBatch, dtype: np.dtype) -> pa.RecordBatch:
    """Return one row per piece, with the CRC-32 of its token ids in the packed sequence."""
    data, byte_offsets = flatten_binary_column(sequences["ids"])
    token_ids = data.view(dtype)
    pieces = pa.RecordBatch.from_struct_array(sequences["pieces"].flatten())
    parent_indices = sequences["pieces"].value_parent_indices().to_numpy()
    starts = (
        byte_offsets[parent_indices] // dtype.itemsize + pieces["offset"].to_numpy()
    )
    spans = zip(starts, starts + pieces["length"].to_numpy(), strict=True)
    checksums = [zlib.crc32(token_ids[start:end].astype("<u4")) for start, end in spans]
    with_checksums = pieces.append_column("ids_crc32", pa.array(checksums, pa.int64()))
    return with_checksums.append_column(
        "sequence_id", sequences["sequence_id"].take(parent_indices)
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds == fold``; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
