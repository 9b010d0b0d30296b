"""Build a cleaned, mixed and encoded training corpus from raw documents.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage reads the full output of the previous one and is written to Parquet before the next runs.
Every stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tableprep.llm import pieces
from tableprep.llm.language import filter_by_language
from tableprep.llm.minhash import drop_near_duplicates
from tableprep.llm.mixing import mix_documents
from tableprep.llm.queries import PIECE_MODEL, fit_language_model, fit_lexicon
from tableprep.llm.text import tokenizer_file
from tableprep.llm.toxicity import drop_toxic
from tableprep.session import build_session
from tableprep.sources.tables import read_table
from tableprep.sources.workspace import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labels. Empty documents are kept."""
    return drop_toxic(docs, fit_lexicon(spark, docs, sf_dir))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match a trained language."""
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their 5-word shingles, keeping one row (lowest id)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its n-best SentencePiece segmentations; a null text yields none."""
    input_df = docs.select("doc_id", "lang", "source", "text")
    return pieces.encode(input_df, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Reuse ``out_dir`` to resume a stopped run."""
    workspace = Workspace(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = workspace.table(name)
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and encode a corpus.")
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="folder for the stages; give the same one again to resume"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.out_dir)
