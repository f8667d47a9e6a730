"""What customers complain about, from the words of their reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.plans.schema import shape

REVIEW_COMPLAINT_TERMS = "word string, reviews_count bigint, low_reviews bigint, lift decimal(20,4)"
LOW_SCORE = 2


@F.pandas_udf(T.StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Lower case, with every accent as a character of its own; Spark has no function for that."""
    return texts.map(lambda text: unicodedata.normalize("NFD", text.lower()), na_action="ignore")


def text_words(text: str) -> Column:
    """The runs of letters in a text column, in lower case and without accents; none for NULL."""
    plain = F.regexp_replace(_decomposed(F.col(text)), r"\p{M}+", "")
    return F.coalesce(F.regexp_extract_all(plain, F.lit(r"(\p{L}+)"), F.lit(1)), F.array().cast("array<string>"))


def review_complaint_terms(stg_reviews: DataFrame) -> DataFrame:
    """Per word: the reviews that contain it, those of them with a low score, and the lift over the usual share.

    Equal reviews count once, and so does a word within a review. A lift of 2 means that reviews with the word
    have low scores twice as often as reviews do on the whole.
    """
    reviews = stg_reviews.where(F.col("review_score").between(1, 5)).distinct()
    words = reviews.select((F.col("review_score") <= LOW_SCORE).alias("is_low"),
                           F.array_union(text_words("review_comment_title"), text_words("review_comment_message")).alias("words"))
    # NULL stands for "any word", so the totals come from the same count.
    marked = words.where(F.size("words") > 0).select("is_low", F.explode(F.array_append("words", F.lit(None))).alias("word"))
    counted = marked.groupBy("word").agg(F.count(F.lit(1)).alias("reviews_count"), F.count_if("is_low").alias("low_reviews"))
    usual = counted.where(F.col("word").isNull()).select(F.struct("reviews_count", "low_reviews")).scalar()
    # Whole numbers, so that the quotient is rounded once: floor((2 * 10000 * a + b) / (2 * b)).
    whole = "decimal(38,0)"
    a = F.col("low_reviews").cast(whole) * usual["reviews_count"].cast(whole)
    b = F.col("reviews_count").cast(whole) * usual["low_reviews"].cast(whole)
    out = (counted.where(F.col("word").isNotNull()).withColumns({"_a": a, "_b": b})
           .withColumn("lift", F.expr("CASE WHEN _b > 0 THEN CAST((20000 * _a + _b) DIV (2 * _b) AS DECIMAL(24,0)) / 10000 END")))
    return shape(out, REVIEW_COMPLAINT_TERMS)
