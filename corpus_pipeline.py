"""From raw documents to training tokens.

Five stages, each a function of (spark, docs, base) that returns a DataFrame:
toxic documents go, boilerplate lines shared by many sites are cut out, one
document of each group of near copies stays, sources are put in an order that
follows target weights, and the texts are encoded.  ``docs`` has the columns
doc_id, text, lang, source and n_chars, which all stages but the last return.
Stored tables have no order of their own, so from the mixing on, the columns
``slot`` and ``place`` hold each document's place in the sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, line_dedup, mixing, similarity_join, toxicity
from farebox.llm.storage import stored, table

#: The columns by which the mixed sequence is ordered.
ORDER = ("slot", "place")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the table of labels, doesn't find toxic."""
    model = toxicity.fit(docs, table(spark, base, "labels"))
    return toxicity.score(docs, model).where(~toxicity.is_toxic(model)).select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut lines out of texts that many sources share; all documents stay."""
    return line_dedup.remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: five-word runs, similarity 0.8."""
    kept = similarity_join.near_documents(docs).where("doc_id <=> component_id").select("doc_id")
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Put all documents in an order, that of ``slot`` and ``place``, in which every stretch follows the sources' target weights."""
    return mixing.mix(docs).orderBy("slot", "place").select(*[c for c in docs.columns if c not in ORDER], *ORDER)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document, and the text that they stand for; the order of the sequence stays."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text", *[c for c in ORDER if c in docs.columns]), decoded="decoded").drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_boilerplate),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table of documents, writing each result to the shared folder."""
    docs = table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
