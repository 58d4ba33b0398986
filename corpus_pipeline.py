"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns. See each operator's documentation for how it handles nulls, empty tables and duplicate rows.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER NEW_RESULT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.llm import packing, quality, recipe, simhash
from weekglass.llm.pii.model import default_model
from weekglass.llm.pii.redaction import redact
from weekglass.session import build_session
from weekglass.sources.scratch import materialise_as_parquet


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and are not outliers for their language and source."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id per SimHash connected component (3-word shingles, Hamming distance at most 3)."""
    return simhash.keep_one_per_group(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute n_chars from the redacted text. No documents are dropped."""
    return redact(docs, default_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights. A document appears each time it is sampled, at most twice."""
    return recipe.build_standard_mix(docs).mixed_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows in mix order. Return each piece's token ids and position in a 2048-token sequence."""
    return packing.pieces(
        recipe.build_standard_sequences(docs, in_order=True)
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result as Parquet in the shared directory."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="the data folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the packed pieces as Parquet")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.out)


if __name__ == "__main__":
    main()
