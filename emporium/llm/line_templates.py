"""Recurring lines by a log-template tree: boilerplate is dropped even where fields in it vary.

Every line falls to a leaf of a fixed-depth tree, chosen by its number of tokens and its first three; tokens
with digits count as one variable field. A template shows in a leaf that holds many different lines from
different documents: a later token is fixed if a good share of these lines have it at its position, and a line
whose later tokens are mostly fixed follows the template and is dropped. The leading tokens say nothing
about that, as all lines of a leaf have them. Lines of up to three tokens are all path: they follow a
template if the leaf holds enough lines that differ in their fields.

Lines that recur word for word are dropped too, from a few documents on, but the document with the smallest id
keeps them, so that no text is lost from the corpus. The numbers of documents that these rules ask for don't
depend on the size of the corpus, so unrelated documents never change what is dropped.

Everything is built from Spark's own functions. The texts themselves travel once, to meet their dropped lines.

Defined cases: a null text stays null; blank lines stay, and so do repeated or short lines without letters; white
space around and between tokens makes no difference, so LF and CR LF give the same result; a line repeated within
one document counts once, and documents with equal texts count as one; rows that share the smallest id all keep
their lines, and a null id comes last; an empty table gives an empty result; the result has fixed columns, so
other input columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import WHITE_SPACE
from emporium.session import checkpoint_dir

DEPTH = 3
VARIABLE = "<*>"
# So many leaves are sent to every executor (8 bytes each); more are joined by a shuffle of the lines.
FEW_LEAVES = 1_000_000
# What identifies a line: hashes of all its tokens and of its path.
LINE = ["whole", "leaf"]


def _without_fields(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(token)


def _lines(texts: DataFrame, *columns: str) -> DataFrame:
    """Each line of more than ``DEPTH`` tokens or with a letter: ``line`` (its place), ``tokens``, ``whole`` and ``leaf``."""
    # Splitting inside the generator keeps later filters from splitting every line again.
    words = F.transform(F.split("text", "\n"), lambda line: F.filter(F.split(line, WHITE_SPACE), lambda token: token != ""))
    leaf = F.xxhash64(F.size("tokens"), F.transform(F.slice("tokens", 1, DEPTH), _without_fields))
    lettered = F.exists("tokens", lambda token: token.rlike(r"\p{L}"))
    return (texts.select(*columns, F.posexplode(words).alias("line", "tokens"))
            .withColumn("lettered", lettered).filter((F.size("tokens") > DEPTH) | F.col("lettered"))
            .withColumns({"whole": F.xxhash64("tokens"), "leaf": leaf}))


def drop_template_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_docs: int = 10,
                        min_fixed: float = 0.6, min_share: float = 0.3, min_repeats: int = 3) -> DataFrame:
    """One row per text: id, ``n_lines``, ``n_dropped`` and ``kept_text``.

    ``min_docs``: documents with different lines that a leaf must have to hold a template.
    ``min_fixed``: share of a line's tokens after the leading ones that must be fixed.
    ``min_share``: share of a leaf's lines that must have a token at its position to fix it.
    ``min_repeats``: documents that must have exactly the same line for it to recur.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("doc"),
                        F.xxhash64(id_column, text_column).alias("row"))
    # A few bytes a line, kept so that the texts are split once for all counts.
    checkpoint_dir(docs.sparkSession)
    named = F.size(F.filter("tokens", lambda token: ~token.rlike("[0-9]"))) * 2 >= F.size("tokens")
    places = (_lines(texts, "row", "doc", "id").select("row", "doc", "id", "line", *LINE, "lettered",
              (F.size("tokens") <= DEPTH).alias("short"), named.alias("named")).checkpoint())

    # Each different line once. Counting per document first spreads a line that very many documents have.
    owner = F.struct(F.col("id").isNull().alias("no_id"), "id")
    lines = (places.groupBy(*LINE, "doc").agg(F.min(owner).alias("owner"), *[F.first(c).alias(c) for c in ("lettered", "short", "named")])
             .groupBy(*LINE).agg(F.count("*").alias("docs"), F.min("doc").alias("first"), F.min("owner").alias("owner"),
                                 *[F.first(c).alias(c) for c in ("lettered", "short", "named")]))
    lines = lines.checkpoint()
    repeated = lines.filter(F.col("lettered") & (F.col("docs") >= min_repeats)).select(*LINE, F.col("owner.id").alias("keeper"),
                                                                                        F.lit(True).alias("is_kept"))
    shared = (lines.filter(~F.col("short") | F.col("named")).groupBy("leaf", "first").agg(F.count("*").alias("n"))
              .groupBy("leaf").agg(F.count("*").alias("docs"), F.sum("n").alias("lines")).filter(F.col("docs") >= min_docs).checkpoint())
    short = lines.filter(F.col("short") & F.col("named")).join(shared, "leaf", "left_semi").select(*LINE)

    # Only the few leaves with many lines need the tokens themselves, in a second scan.
    leaves = shared.select("leaf")
    leaves = F.broadcast(leaves) if shared.count() <= FEW_LEAVES else leaves
    tokens = (_lines(texts).filter(F.size("tokens") > DEPTH).join(leaves, "leaf", "left_semi")
              .select(*LINE, (F.size("tokens") - DEPTH).alias("n"), F.explode(F.transform(
                  F.slice("tokens", DEPTH + 1, F.size("tokens")),
                  lambda token, place: F.when(~token.rlike("[0-9]"), F.xxhash64(place, token)))).alias("field"))
              .filter(F.col("field").isNotNull()).distinct().checkpoint())
    fixed = (tokens.groupBy("leaf", "field").count().join(shared, "leaf")
             .filter(F.col("count") >= min_share * F.col("lines")).select("leaf", "field"))
    templates = (tokens.join(fixed, ["leaf", "field"]).groupBy(*LINE, "n").agg(F.count("*").alias("fixed"))
                 .filter(F.col("fixed") >= min_fixed * F.col("n")).select(*LINE))

    recurring = templates.unionByName(short).join(repeated, LINE, "full")
    is_keeper = F.coalesce("is_kept", F.lit(False)) & F.col("id").eqNullSafe(F.col("keeper"))
    dropped = (places.select("row", "id", "line", *LINE).join(recurring, LINE).filter(~is_keeper)
               .groupBy("row").agg(F.collect_set("line").alias("dropped")))
    found = texts.select("row", "id", "text").join(dropped, "row", "left").withColumn("lines", F.split("text", "\n"))
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter("lines", lambda _, place: ~F.array_contains(gone, place)), "\n"))
    return found.select(F.col("id").alias(id_column), F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
                        F.size(gone).alias("n_dropped"), kept.alias("kept_text"))
