"""Settings and input tables for the standard corpus recipe."""

import os

from pyspark.sql import DataFrame, SparkSession

from weekglass.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from weekglass.llm.packing import pack
from weekglass.sources.inputs import input_path

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`: documents, embeddings, pages or conversations."""
    return spark.read.parquet(input_path(data_dir, name))


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with cyclic source weights 3, 1, 2 and at most two epochs per document."""
    return plan_mix(
        documents,
        assign_cyclic_weights(documents, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def build_standard_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None, in_order: bool = False
) -> DataFrame:
    """Pack documents into sequences of 2048 token ids. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack(
        documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS, in_order=in_order
    )
