"""Queries that run each operator with its production settings on a corpus directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text) and
``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.llm.contamination import flag_contamination
from hfc_analytics.llm.cross_entropy import MatchedModels
from hfc_analytics.llm.frames import text_bytes
from hfc_analytics.llm.gram_filter import MatchConfig
from hfc_analytics.llm.hard_negatives import mine_hard_negatives
from hfc_analytics.llm.lexical_search import LexicalIndex
from hfc_analytics.llm.licenses import scan_licenses
from hfc_analytics.llm.line_windows import remove_repeated_lines
from hfc_analytics.llm.near_duplicates import group_near_duplicates
from hfc_analytics.llm.packing import pack_pieces
from hfc_analytics.llm.quality_classifier import QualityClassifier
from hfc_analytics.llm.quality_rules import run_cascade
from hfc_analytics.llm.repeated_spans import remove_repeated_spans
from hfc_analytics.llm.token_matrices import write_token_matrices
from hfc_analytics.llm.tokens import Encoder, read_encoder, tokenize, tokenizer_path
from hfc_analytics.llm.toxicity import ToxicityClassifier
from hfc_analytics.operators.joins import prefilter
from hfc_analytics.session import materialize, resolve_output_folder

SEQUENCE_TOKENS = 4096
PASSAGE_WORDS = 50
MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
RESULTS_PER_ITEM = 50
ROWS_PER_ANCHOR = 100

# Matching on short passages detects every verbatim excerpt of at least 55 normalised characters.
BENCHMARK_MATCHING = MatchConfig(excerpts=((56, 10),))

# (tokenizer file, end-of-document token id)
WORD_TOKENIZER = ("word_bpe_49k.json", 1)
BYTE_TOKENIZER = ("byte_bpe_50k.json", 50256)


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout split used for evaluation. False if ``doc_id`` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a quality classifier on ``docs`` and the non-holdout labels, and return each row's key and ``score``."""
    return QualityClassifier.fit(docs, labels.filter(~is_holdout())).scores(docs)


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and position in a training sequence."""
    encoder = _load_encoder(docs.sparkSession, *WORD_TOKENIZER, tokenizer_folder)
    return pack_pieces(tokenize(docs, encoder, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine positives and hard negatives from all rows. Anchors are rows with an id divisible by ``ROWS_PER_ANCHOR``."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ROWS_PER_ANCHOR == 0)


def sequence_packing(
    spark: SparkSession, source: str, *, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack all document pieces into training sequences, replacing each piece's token ids with a checksum."""
    pieces = tokenize(
        _read_texts(spark, source),
        _load_encoder(spark, *WORD_TOKENIZER, tokenizer_folder),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def cross_entropy_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score documents by cross-entropy under a high-quality model relative to a full-corpus model; lower is better."""
    docs = _read_texts(spark, source)
    target_ids = (
        read_corpus_table(spark, source, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    target_docs = materialize(
        prefilter(docs, target_ids)
        .join(target_ids, "doc_id", "left_semi")
        .select("text")
    )
    return MatchedModels.fit(target_docs, docs).score(docs)


def repeated_span_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report byte counts, removed spans and remaining text.

    Also reports repeated passages of at least ``PASSAGE_WORDS`` words, even those below the byte threshold for removal.
    """
    n_bytes = F.length(text_bytes()).cast("long")
    n_passage_bytes = F.aggregate(
        "repeated_passages", F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )
    return remove_repeated_spans(
        _read_texts(spark, source), passage_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.array_size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        (F.array_size("removed_spans") > 0).alias("has_repeats"),
        "removed_spans",
        "kept_text",
        n_passage_bytes.alias("n_passage_bytes"),
        (F.array_size("repeated_passages") > 0).alias("has_repeated_passage"),
        "repeated_passages",
    )


def repeated_line_removal(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate three-line windows, keeping first occurrences, and return the cleaned text with removal counts."""
    return remove_repeated_lines(_read_texts(spark, source))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark text, and report the matched passages, their count and their positions."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    flagged = flag_contamination(
        _read_texts(spark, source), benchmark, BENCHMARK_MATCHING
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.array_size("benchmark_matches").alias("n_passages"),
        "benchmark_matches",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's quality and predict its label, training only on non-holdout labels."""
    scored = classify_quality(
        _read_texts(spark, source), read_corpus_table(spark, source, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_matrices(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Tokenize the corpus losslessly and write it to ``output/token_matrices``, overwriting any existing output."""
    encoder = _load_encoder(spark, *BYTE_TOKENIZER, tokenizer_folder)
    docs = _read_texts(spark, source)
    path = f"{resolve_output_folder(spark, output)}/token_matrices"
    return write_token_matrices(
        docs, encoder, SEQUENCE_TOKENS, path, pad_id=encoder.end_id, mode="overwrite"
    )


def quality_rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    evaluated = run_cascade(_read_texts(spark, source), report=metric_names)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Label each near-duplicate group with its smallest document id, and mark that document as the one to keep."""
    return group_near_duplicates(_read_texts(spark, source)).drop("text_hash")


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the licences detected in each document, with match positions and similarity scores."""
    return scan_licenses(_read_texts(spark, source)).select(
        "doc_id", "licenses", "license_matches"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity and predict its label, training only on non-holdout labels."""
    docs = _read_texts(spark, source)
    labels = read_corpus_table(spark, source, "labels")
    scored = ToxicityClassifier.fit(docs, labels.filter(~is_holdout())).score(docs)
    predicted = (F.col("score") >= MIN_TOXIC_SCORE).cast("int")
    return scored.select(
        "doc_id", is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def ranked_search(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 over all of the item's terms."""
    items = read_corpus_table(spark, source, "benchmark")
    return (
        LexicalIndex.build(_read_texts(spark, source))
        .with_pairs(items)
        .search(items, RESULTS_PER_ITEM)
    )


def hard_negative_triplets(spark: SparkSession, source: str) -> DataFrame:
    """Mine the nearest positives (same label) and hard negatives (other labels) for every hundredth embedding."""
    return mine_triplets(read_corpus_table(spark, source, "embeddings"))


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_corpus_table(spark, source, "documents").select("doc_id", "text")


def _load_encoder(
    spark: SparkSession, name: str, end_id: int, folder: str | None
) -> Encoder:
    return read_encoder(spark, tokenizer_path(name, folder), end_id)
