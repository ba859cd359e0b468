"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept. Its result is stored as Parquet
and read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm import language
from tunestar.llm.bpe import Tokenizer
from tunestar.llm.columns import col, saved, small
from tunestar.llm.line_dedup import drop_repeated_lines
from tunestar.llm.mixing import mix_sources, plain_text_quality
from tunestar.llm.near_documents import near_duplicates
from tunestar.llm.queries import documents, repeating_weight
from tunestar.session import new_run_dir

# Dropped rows, or files, up to which they are broadcast; more are joined by shuffling.
BROADCAST_ROWS = 500_000


def packed(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``text``, ``more``, and all columns but the text in a struct ``others``.

    So columns that a stage adds never meet those that the documents came with.
    """
    return docs.select("text", *more, F.struct(*[col(c) for c in docs.columns if c != "text"]).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Packed rows with the columns of ``docs`` again."""
    return rows.select(*["text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are in; fill in missing labels."""
    identifier = language.fit(docs)
    found = packed(docs, language.identify(identifier, F.col("text")).alias("found")).where("not found.rejected")
    lang = F.coalesce("others.lang", "found.language")
    return unpacked(found.withColumn("others", F.col("others").withField("lang", lang)), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that an earlier document also has."""
    left = drop_repeated_lines(packed(docs, "doc_id"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return unpacked(left.withColumn("others", F.col("others").withField("n_chars", n_chars)), docs)


def numbered(docs: DataFrame) -> DataFrame:
    """Stored documents, packed, with ``row``, a number of their own made of their file's and their place in it."""
    placed = packed(docs, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = saved(placed.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file"))))
    return (placed.join(small(files, BROADCAST_ROWS), "file")
            .select("text", "others", (F.col("number") * F.lit(1 << 36) + F.col("place")).alias("row")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows of ``docs``, read from Parquet files, count one by one, whatever their ids.
    """
    rows = numbered(docs)
    dropped = saved(near_duplicates(rows, "row").where("not kept").select(F.col("id").alias("row")))
    return unpacked(rows.join(small(dropped, BROADCAST_ROWS), "row", "left_anti"), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    mixed = mix_sources(packed(docs, "doc_id", "source"), repeating_weight(), quality=plain_text_quality(F.col("text")))
    return unpacked(mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = Tokenizer(spark).tokenize(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
