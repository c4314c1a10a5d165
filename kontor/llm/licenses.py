"""Find documents that are the text of a known licence.

Copies of a licence differ in case, punctuation, line breaks, spelling and the copyright holder.
Those are normalised away and the whole remaining text is reduced to a digest, so the search is a
hash join with the digests of the known texts in ``license_texts``.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load

# Spellings that licence texts use for the same word.
SPELLINGS = {"licence": "license", "licences": "licenses", "licenced": "licensed",
             "sublicence": "sublicense", "organisation": "organization", "merchantibility": "merchantability",
             "favour": "favor", "noninfringment": "noninfringement", "non infringement": "noninfringement",
             "copyright owner": "copyright holder", "copyright owners": "copyright holders"}
# Lines that name the licence or its holder, not its terms.
_OWN_LINES = (r"(?im)^[^\p{L}\p{N}\n]*(copyright\s*(\(c\)|©|\d|<|\[)|\(c\)\s|©|all rights reserved|"
              r"(the )?(mit|isc|zlib|bsd)( \d-clause)? licen[sc]e\s*(\(\w+\))?\s*$)[^\n]*$")


def canonical(text: Column) -> Column:
    """The words of a licence's terms, lower case, one space apart, in one spelling."""
    plain = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), _OWN_LINES, " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(plain, " +", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """license, text: the licence texts kept beside this module."""
    texts = (files("kontor.llm") / "license_texts").iterdir()
    rows = sorted((p.name.removesuffix(".txt"), p.read_text("utf-8")) for p in texts)
    return spark.createDataFrame(rows, "license string, text string")


def license_scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """documents: doc_id, text; known: license, text.

    Returns doc_id, digest, license (null if the text is no known licence) per input row. Null
    texts and texts without words have no digest. Known texts that agree after normalisation
    are reported under the first name.
    """
    digest = lambda: F.when(canonical(F.col("text")) != "", F.sha2(canonical(F.col("text")), 256))
    names = (known.select("license", digest().alias("digest")).where("digest is not null")
             .groupBy("digest").agg(F.min("license").alias("license")))
    return (documents.select("doc_id", digest().alias("digest")).join(names, "digest", "left")
            .select("doc_id", "digest", "license"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licences among the texts of the documents table."""
    return license_scan(load(spark, folder, "documents"), known_licenses(spark))
