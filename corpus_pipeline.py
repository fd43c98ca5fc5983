"""Prepares a text corpus for training: each stage works on what the one before it kept.

``run`` takes the folder of the stored tables, writes every stage's result to the
shared folder and returns the last one, an index of the written token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quillcast.llm.common import read, stored
from quillcast.llm.decontamination import without_contaminated
from quillcast.llm.mixing import mix_sources
from quillcast.llm.near_duplicates import without_near_duplicates
from quillcast.llm.quality import labelled_texts
from quillcast.llm.token_files import token_file_index
from quillcast.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those whose text, with disguised words restored, scores as toxic; rows without a text stay."""
    return without_toxic(docs, labelled_texts(docs, read(spark, data_dir, "labels"), "toxic"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one row of every group of near duplicates; rows without words stay."""
    return without_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item, changed words included."""
    return without_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs``, each repeated or left out so that the sources reach their target shares, in a random order."""
    return mix_sources(docs, number=None)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """An index of the token files written for ``docs``: one row per document with its place among all token ids."""
    return token_file_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", remove_toxic), ("near duplicates", keep_one_of_near_duplicates),
          ("benchmark decontamination", remove_benchmark_passages), ("source mix", mix), ("token files", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
