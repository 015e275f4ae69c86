"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; it is
written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.byte_bpe import encode_corpus
from tessera.llm.common import materialise, read_corpus
from tessera.llm.decontamination import without_benchmark
from tessera.llm.line_runs import without_shared_lines
from tessera.llm.near_duplicates import one_of_each_class
from tessera.llm.quality_kernel import keep_good_documents

STAGES = [
    ("quality", keep_good_documents),          # low-quality documents go
    ("lines", without_shared_lines),           # lines of many documents stay once
    ("near_duplicates", one_of_each_class),    # one document of each class stays
    ("benchmark", without_benchmark),          # documents with benchmark items go
    ("encode", encode_corpus),                 # texts gain their token ids
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
