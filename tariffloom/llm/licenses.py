"""Detection of license names and notices by diagonal voting.

1. Join the rolling hashes of all word k-grams to the template k-grams.
2. Count each hit as a vote for a diagonal: its text position minus its template position. All
   votes from an exact match fall on one diagonal.
3. Merge neighbouring diagonals, since insertions and deletions shift subsequent votes.
4. Verify candidate spans that have enough votes using word-level edit distance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tariffloom.llm.arrays import to_list_array
from tariffloom.llm.frames import (
    Batches,
    attach,
    digest,
    map_texts,
    make_text_udf,
    word_count,
)
from tariffloom.llm.license_templates import TEMPLATES, Template
from tariffloom.llm.words import LETTERS_AND_DIGITS, split_words, window_hashes
from tariffloom.operators.joins import prefilter_by_keys
from tariffloom.session import materialize

# Caps the size of the broadcast template k-gram table, which has one small row per word.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCHES_SCHEMA = (
    "array<struct<start:long,end:long,template:int,label:string,similarity:double>>"
)
_MATCH_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "similarity": pa.float64(),
    }
)


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized template with its k-gram size and maximum edit distance."""

    label: str
    words: list[bytes]
    gram: int
    edits: int

    def least_votes(self) -> int:
        """Return the minimum k-gram hits in any match, as one edit changes at most k k-grams."""
        return len(self.words) - self.gram + 1 - self.gram * self.edits


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram: int = 3
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their sorted ``labels`` and the highest ``score``.

    Each match has ``start`` and ``end`` (zero-based word offsets, end exclusive), a ``template``
    index, a ``label`` and a ``similarity`` of ``1 - edits / template words``. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so punctuation and line
    breaks are ignored. Templates may overlap and are matched independently.

    Results depend only on the text, so IDs may be null or duplicated. Texts without a match,
    including null and empty ones, get empty arrays and a score of 0. Texts are never truncated.
    Empty input returns no rows, and existing columns with the output names are replaced.
    """
    patterns = [_compile_template(template, gram) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"Templates must hold between 1 and {MAX_TEMPLATE_WORDS} words in all."
        )
    texts = docs.select(digest("text").alias("digest"), "text")
    spans = materialize(_find_candidate_spans(texts, patterns))

    candidates = prefilter_by_keys(texts, spans, ["digest"]).dropDuplicates(["digest"])
    candidates = candidates.join(spans, "digest")
    verify = make_text_udf(partial(_verify_matches, patterns=patterns), _MATCHES_SCHEMA)
    verified = materialize(
        candidates.select("digest", verify("text", "spans").alias("matches"))
    )

    docs_with_counts = docs.withColumn(
        "n_words", word_count("text", LETTERS_AND_DIGITS)
    )
    matches = F.coalesce("matches", F.array())
    return attach(docs_with_counts, digest("text"), verified).withColumns(
        {
            "matches": matches,
            "labels": F.array_sort(F.array_distinct(matches["label"])),
            "score": F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)),
        }
    )


def _compile_template(template: Template, gram: int) -> _CompiledTemplate:
    words = _tokenize(template.text.encode())
    if not words or gram < 1 or not 0 <= template.tolerance < 1:
        raise ValueError(
            f"{template.label!r} needs words, k-grams and a tolerance below 1."
        )
    max_edits = int(template.tolerance * len(words))
    # Reduce k if needed so that at least one k-gram is unchanged after the maximum number of edits.
    return _CompiledTemplate(
        template.label, words, min(gram, len(words) // (max_edits + 1)), max_edits
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def _build_template_ngrams(
    spark: SparkSession, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    rows = []
    for index, pattern in enumerate(patterns):
        words = split_words(pa.array([b" ".join(pattern.words)]), LETTERS_AND_DIGITS)
        hashes, _ = window_hashes(words.hashes(), words.offsets, pattern.gram)
        metadata = {
            "template": index,
            "edits": pattern.edits,
            "least_votes": pattern.least_votes(),
        }
        rows += [
            {"gram": gram, "place": pos, **metadata} for pos, gram in enumerate(hashes)
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _find_candidate_spans(
    texts: DataFrame, patterns: Sequence[_CompiledTemplate]
) -> DataFrame:
    """Find diagonal ranges (``low`` to ``high``) with enough votes for each distinct text."""
    ngram_sizes = sorted({pattern.gram for pattern in patterns})

    def hash_ngrams(chunks: Batches) -> Batches:
        for chunk in chunks:
            words = split_words(chunk["text"], LETTERS_AND_DIGITS)
            hashes = words.hashes()
            for size in ngram_sizes:
                ngrams = to_list_array(*window_hashes(hashes, words.offsets, size))
                yield pa.record_batch({"digest": chunk["digest"], "grams": ngrams})

    hits = (
        map_texts(texts, hash_ngrams, "digest binary, grams array<long>")
        .select("digest", F.posexplode("grams").alias("position", "gram"))
        .join(F.broadcast(_build_template_ngrams(texts.sparkSession, patterns)), "gram")
    )
    group_cols = ["digest", "template", "edits", "least_votes"]
    diagonal = (F.col("position") - F.col("place")).alias("diagonal")
    votes = hits.groupBy(*group_cols, diagonal).agg(
        F.size(F.collect_set("place")).alias("votes")
    )

    diagonal_window = Window.partitionBy("digest", "template").orderBy("diagonal")
    is_new_run = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "edits"
    )
    span = F.struct(
        "template", F.min("diagonal").alias("low"), F.max("diagonal").alias("high")
    )
    return (
        votes.repartition("digest")
        .withColumn("run", F.count_if(is_new_run).over(diagonal_window))
        .groupBy(*group_cols, "run")
        .agg(span.alias("span"), F.sum("votes").alias("votes"))
        .filter(F.col("votes") >= F.col("least_votes"))
        .groupBy("digest")
        .agg(F.collect_list("span").alias("spans"))
    )


def _verify_matches(
    texts: pa.Array, spans: pa.Array, patterns: Sequence[_CompiledTemplate]
) -> pa.Array:
    """Verify each text's candidate spans and return its matches, sorted by position."""
    results = []
    for text, candidate_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        words, matches = _tokenize(text), set()
        for span in candidate_spans:
            pattern = patterns[span["template"]]
            offset = max(span["low"] - pattern.edits, 0)
            end = min(span["high"] + len(pattern.words) + pattern.edits, len(words))
            for start, stop, edits in _find_alignments(pattern, words[offset:end]):
                score = 1 - edits / len(pattern.words)
                matches.add(
                    (
                        offset + start,
                        offset + stop,
                        span["template"],
                        pattern.label,
                        score,
                    )
                )
        results.append(sorted(matches))
    return pa.array(results, pa.list_(_MATCH_ARROW_TYPE))


def _find_alignments(
    pattern: _CompiledTemplate, words: list[bytes]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, edits)`` for the best non-overlapping alignments in ``words``."""
    if not pattern.edits:
        yield from [(0, len(words), 0)] if words == pattern.words else []
        return
    # Semi-global edit distance: a match may start at any word. Each DP cell encodes
    # ``edits * edit_cost + start``, so taking the minimum also tracks the alignment's start.
    edit_cost = len(words) + 1
    tokens = np.array(words, object)
    dp_row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in pattern.words:
        next_row = dp_row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], dp_row[:-1] + (tokens != word) * edit_cost
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    edits, starts = np.divmod(dp_row, edit_cost)
    is_matched = np.zeros(len(words), bool)
    for end in sorted(
        np.flatnonzero(edits <= pattern.edits), key=lambda end: (edits[end], -end)
    ):
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield int(starts[end]), int(end), int(edits[end])
