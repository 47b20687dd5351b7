"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of tables, and returns a DataFrame.  All but the last keep the columns
of the documents.  Between stages the documents are written and read again, so
a stage never computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import fertility, jaccard_join, packing, pii, toxicity
from tarmac.llm.chunks import tokenizer_file
from tarmac.llm.queries import PIECE_MODEL, WORD_VOCABULARY, held_out
from tarmac.llm.tables import written
from tarmac.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents with numbered columns, and the number of each: so a stage's own columns never replace the user's."""
    numbers = {c: f"c{i}__" for i, c in enumerate(docs.columns)}
    return docs.toDF(*numbers.values()), numbers


def _named(docs: DataFrame, numbers: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(n).alias(c) for c, n in numbers.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon scores under one half."""
    lexicon = toxicity.learn(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    rows, numbers = _numbered(docs)
    return _named(toxicity.score(rows, lexicon, numbers["text"]).where("predicted = 0"), numbers)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on repetition and tokenizer fit."""
    rows, numbers = _numbered(docs)
    return _named(fertility.apply_rules(rows, tokenizer_file(PIECE_MODEL), numbers["lang"], numbers["text"]).where("kept"), numbers)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, four fifths of them shared."""
    return jaccard_join.one_of_each(docs, percent=80, size=5)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    rows, numbers = _numbered(docs)
    return _named(pii.find(rows, numbers["text"], redact=True), numbers)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(WORD_VOCABULARY), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
