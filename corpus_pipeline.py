"""Turn a raw corpus into packed training sequences: filter, deduplicate, decontaminate and pack."""

from pyspark.sql import DataFrame, SparkSession

from hfc_analytics.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("line_dedup", stages.cut_repeated_lines),
    ("minhash_near_dedup", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, saving each stage's result under ``output``."""
    return stages.run_stages(spark, sf_dir, STAGES, output)
