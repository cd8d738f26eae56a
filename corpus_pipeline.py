"""From raw documents to token ids: filter, deduplicate, decontaminate, mask and encode a corpus.

Each stage is written to Parquet in the shared folder before the next one reads it, so a lost executor or a restart of
a later stage costs no earlier one. ``python corpus_pipeline.py FOLDER`` runs them over the tables in a folder.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.batches import read_documents
from sensorium.llm.decontaminate import drop_leaked
from sensorium.llm.models import tokenizer_file
from sensorium.llm.personal_data import mask_personal_data
from sensorium.llm.pieces import with_pieces
from sensorium.llm.simhash import drop_near_duplicates
from sensorium.llm.token_counts import with_token_counts
from sensorium.llm.toxicity import drop_toxic, fit_on
from sensorium.session import build_session, configure, scratch_path, shared_root
from sensorium.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, fitted on the labelled ones among them, finds toxic."""
    return drop_toxic(docs, fit_on(docs, read_table(spark, folder, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of four-word shingles lie within four bits of each other."""
    shared_root(spark)
    return drop_near_duplicates(docs, shingle_words=4, distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaked(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers."""
    return mask_personal_data(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts into piece ids, with the text that they decode to."""
    return with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("pieces", encoded),
]


def stages_of(spark: SparkSession, folder: str) -> Iterator[tuple[str, DataFrame]]:
    """The table ``documents`` of ``folder``, and then what each stage keeps of it, by name."""
    configure(spark)
    docs = read_documents(spark, folder)
    yield "documents", docs
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        yield name, docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    for _, docs in stages_of(spark, folder):
        pass
    return docs


def stage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents, bytes and tokens each stage keeps, per source and language, with the number of the stage.

    Encoded documents have neither column, so they get both from the stage before, by ``doc_id``.
    """
    model, parts, origin = tokenizer_file("piece_bpe_32k.model"), [], None
    for number, (name, docs) in enumerate(stages_of(spark, folder)):
        if "source" in docs.columns:
            origin = docs.select("doc_id", "source", "lang").dropDuplicates(["doc_id"])
        else:
            docs = docs.select("doc_id", "text").join(origin, "doc_id", "left")
        counted = with_token_counts(docs, model, also=("source", "lang")).groupBy("source", "lang")
        parts.append(counted.agg(F.count("*").alias("documents"), F.sum("n_bytes").alias("bytes"), F.sum("n_tokens").alias("tokens"))
                     .select(F.lit(number).alias("stage_number"), F.lit(name).alias("stage"), "source", "lang", "documents",
                             "bytes", "tokens"))
    return reduce(DataFrame.unionByName, parts)


if __name__ == "__main__":
    result = run(build_session(app_name="corpus"), sys.argv[1])
    print(f"{result.count()} documents encoded to {result.inputFiles()[0].rpartition('/')[0]}")
