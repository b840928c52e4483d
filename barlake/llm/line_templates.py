"""Removal of lines whose template recurs across documents.

A line is parsed to a fixed depth, as log templates are: by its number of
tokens and its leading tokens. Tokens with digits are variable fields. Of what
follows the leading tokens, any one third may vary too, so a line has three
templates, each open in another third. Where a template recurs in several
documents, only the first of them keeps its lines. Short lines recur by chance,
so they go where they recur beside the same neighbour, or very often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import texts
from barlake.session import new_workspace

LEADING = 3
#: Lines of fewer tokens recur by chance, the more so the more documents there are. Alone they
#: must recur SHORT_REPEATS times, and once in SHORT_EVERY documents.
LONG_LINE, SHORT_REPEATS, SHORT_EVERY = 8, 10, 1000
FIELD = r"[^ ]*[0-9][^ ]*"


def _beside_neighbours(docs: DataFrame) -> DataFrame:
    """Every line as ``content``, and each neighbour of a short line as ``content`` ``beside`` that line.

    Blank lines are skipped. The only line of a document has an empty neighbour.
    """
    numbered = F.transform(F.split("text", "\n"), lambda x, k: F.struct(k.alias("line"), F.trim(x).alias("content")))
    filled = docs.select("doc_id", F.filter(numbered, lambda x: x.content != "").alias("filled"))
    own = F.col("filled.content")
    before, after = F.concat(F.array(F.lit(None).cast("string")), own), F.slice(own, F.lit(2), F.size(own))
    lines = filled.select(
        "doc_id", F.inline(F.arrays_zip("filled.line", own, before, after)).alias("line", "content", "before", "after")
    ).where("content is not null")

    def row(beside: Column, content: Column) -> Column:
        return F.struct(beside.alias("beside"), content.alias("content"))

    content, alone = F.col("content"), F.when(F.col("before").isNull(), "")
    whole = row(F.lit(None).cast("string"), content)
    above = row(F.concat(F.lit("<"), content), F.col("before"))
    below = row(F.concat(F.lit(">"), content), F.coalesce("after", alone))
    short = F.size(F.split(content, " ")) < LONG_LINE
    rows = F.when(short, F.array(whole, above, below)).otherwise(F.array(whole))
    return lines.select("doc_id", "line", F.inline(rows)).where("content is not null")


def _templates(tokens: str) -> Column:
    """Hashes of a line's templates: all but one third of what follows the leading tokens.

    A short neighbour has itself as its only template.
    """
    n, words = F.size(tokens), F.col(tokens)
    tail = n - LEADING

    def but(third: int) -> Column:
        start = (tail * third / 3).cast("int") + LEADING
        end = (tail * (third + 1) / 3).cast("int") + LEADING
        return F.xxhash64(F.lit(third), n, F.slice(words, F.lit(1), start), F.slice(words, end + 1, n), "beside")

    open_third = (tail > 2) & (F.col("beside").isNull() | (n >= LONG_LINE))
    return F.when(open_third, F.array(but(0), but(1), but(2))).otherwise(F.array(F.xxhash64(F.lit(3), words, "beside")))


def line_templates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``telling`` and ``template``, one row per template of a line.

    A short line also has templates together with each neighbour. Those, and
    the ones of long lines, are telling: they hardly recur by chance.
    """
    lines = _beside_neighbours(docs.where("doc_id is not null"))
    n = F.size(F.split("content", " "))
    variable = F.col("content").rlike("[0-9]") & (F.col("beside").isNull() | (n >= LONG_LINE))
    masked = F.when(variable, F.regexp_replace("content", FIELD, "<*>")).otherwise(F.col("content"))
    tokens = lines.select("doc_id", "line", "beside", F.split(masked, " ").alias("words"))
    telling = F.col("beside").isNotNull() | (F.size("words") >= LONG_LINE)
    return tokens.select("doc_id", "line", telling.alias("telling"), F.explode(_templates("words")).alias("template"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shorter ``text``, and ``n_lines`` and ``n_dropped`` added.

    Needs ``doc_id`` and ``text``; the other columns are kept as they are,
    except for earlier ones named ``n_lines`` or ``n_dropped``. The document
    with the smallest ``doc_id`` keeps a recurring line. Blank lines are never
    dropped, nor are lines repeated within a single document only. A null text
    stays null, with 0 lines; rows without ``doc_id`` stay unchanged. Rows that
    repeat a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "line-templates")  # used twice, and far smaller than the texts
    line_templates(docs.select("doc_id", "text")).write.parquet(folder)
    templates = spark.read.parquet(folder)
    often = F.greatest(F.lit(SHORT_REPEATS), F.lit(templates.agg(F.approx_count_distinct("doc_id")).first()[0] / SHORT_EVERY))
    recurring = (
        templates.groupBy("template")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"), F.max("telling").alias("telling"))
        .where((F.col("last") > F.col("first")) & (F.col("telling") | (F.col("n") >= often)))
        .select("template", "first")
    )
    later = templates.join(recurring, "template").where("doc_id > first")
    dropped = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lines"))
    found = docs.drop("n_lines", "n_dropped").join(dropped.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, k: ~F.array_contains("_lines", k)), "\n")
    return found.select(
        *(F.when(F.col("_lines").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c not in ("n_lines", "n_dropped")),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("n_dropped"),
    )


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have too."""
    docs = texts.documents(spark, source_dir).select("doc_id", "text")
    return drop_recurring_lines(docs)
