"""Pipeline stages that turn a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the other corpus tables.
All but the last preserve the input columns, regardless of their names. Empty input produces empty output, and long
texts are never truncated.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hfc_analytics.filesystem import VersionedJsonStore
from hfc_analytics.llm.contamination import flag_contamination
from hfc_analytics.llm.frames import exclude_by_row_key
from hfc_analytics.llm.line_windows import remove_repeated_lines, get_original_texts
from hfc_analytics.llm.near_duplicates import drop_near_duplicates
from hfc_analytics.llm.queries import (
    BENCHMARK_MATCHING,
    MIN_QUALITY_SCORE,
    classify_quality,
    pack_documents,
    read_corpus_table,
)
from hfc_analytics.session import materialize, resolve_output_folder, scratch_scope
from hfc_analytics.sources.listings import listing_digest

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no usable labels, keep all documents.

    Null and empty texts get the same score, so they are kept or dropped together. The same holds for duplicate rows.
    """
    scores = classify_quality(docs, read_corpus_table(spark, source, "labels"))
    return exclude_by_row_key(
        docs, materialize(scores.filter(F.col("score") < MIN_QUALITY_SCORE))
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and update ``n_chars`` where the text changed.

    Documents that lose every line are dropped. Those that had no lines, such as null or empty texts, are kept. Rows
    with the same id and text do not count as repeats of each other, so they lose the same lines.
    """
    n_removed = F.col("n_removed_lines")
    document = F.col("document")
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars",
            F.when(n_removed > 0, length).otherwise(F.col("document.n_chars")),
        )
    deduplicated = remove_repeated_lines(_wrap_in_struct(docs)).withColumn(
        "document", document
    )
    return _filter_and_unwrap(
        deduplicated, (n_removed == 0) | (n_removed < F.col("n_lines"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Line deduplication reduces a near-duplicate to just the lines that differ, so documents that lost lines are also
    compared by their original corpus text. Texts without words are not clustered.
    """
    original_texts = materialize(
        get_original_texts(docs, read_corpus_table(spark, source, "documents"))
    )
    return drop_near_duplicates(docs, earlier=original_texts)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that overlap the benchmark. Null and empty texts are kept; duplicate rows are treated alike."""
    flagged = flag_contamination(
        _wrap_in_struct(docs),
        read_corpus_table(spark, source, "benchmark"),
        BENCHMARK_MATCHING,
    )
    return _filter_and_unwrap(flagged, ~F.col("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids``, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text yields one chunk containing only the EOS token. Long texts are split without losing tokens,
    and duplicate rows are each packed. Input columns other than ``doc_id`` are dropped.
    """
    return pack_documents(docs)


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    output: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table. Each stage writes to ``output/<name>``, which the next one reads.

    A rerun with the same ``output`` resumes after the completed stages and overwrites any partial output. If a corpus
    file has changed, the pipeline restarts from the first stage. Scratch tables are cleaned up after each stage.
    """
    docs = read_corpus_table(spark, source, "documents")
    output_dir = resolve_output_folder(spark, output)
    checkpoint_store = VersionedJsonStore(spark, f"{output_dir}/finished_stages")
    checkpoint = checkpoint_store.last([])
    progress = [
        listing_digest(spark, f"{source}/{{documents,labels,benchmark}}.parquet")
    ]
    for name, stage in stages:
        if checkpoint[: len(progress) + 1] != [*progress, name]:
            if len(checkpoint) > len(progress):
                checkpoint_store.add(progress)
            with scratch_scope(spark):
                stage(spark, docs, source).write.parquet(
                    f"{output_dir}/{name}", mode="overwrite"
                )
            checkpoint_store.add(checkpoint := [*progress, name])
        progress.append(name)
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _filter_and_unwrap(wrapped: DataFrame, condition: Column) -> DataFrame:
    document = F.col("document").withField("text", F.col("text"))
    return (
        wrapped.filter(condition)
        .select(document.alias("document"))
        .select("document.*")
    )
