"""Licence scans: recognise whole licence texts whatever their layout.

A text is brought to a canonical form: copyright lines go, as they name the
holder and not the terms; case, punctuation and white space do not count; and
spellings that mean the same are made one. Equal digests of that form are the
same licence, so the scan is one hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that count as one, each with the one that stands for both.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "acknowledgements": "acknowledgments",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "artefacts": "artifacts",
    "authorisation": "authorization",
    "authorisations": "authorizations",
    "authorise": "authorize",
    "authorised": "authorized",
    "authorises": "authorizes",
    "authorising": "authorizing",
    "behaviour": "behavior",
    "calibre": "caliber",
    "cancelled": "canceled",
    "capitalisations": "capitalizations",
    "catalogue": "catalog",
    "categorise": "categorize",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "defence": "defense",
    "emphasised": "emphasized",
    "favour": "favor",
    "favourite": "favorite",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "honour": "honor",
    "initialise": "initialize",
    "judgement": "judgment",
    "judgements": "judgments",
    "labelled": "labeled",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "maximise": "maximize",
    "modelled": "modeled",
    "modelling": "modeling",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "offence": "offense",
    "offences": "offenses",
    "optimise": "optimize",
    "organisation": "organization",
    "organisations": "organizations",
    "organise": "organize",
    "per cent": "percent",
    "practise": "practice",
    "programme": "program",
    "programmes": "programs",
    "realise": "realize",
    "recognise": "recognize",
    "recognised": "recognized",
    "signalling": "signaling",
    "sub license": "sublicense",
    "sub licensed": "sublicensed",
    "sub licenses": "sublicenses",
    "sub licensing": "sublicensing",
    "sublicence": "sublicense",
    "sublicenced": "sublicensed",
    "sublicences": "sublicenses",
    "sublicencing": "sublicensing",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "wilfull": "willful",
    "wilfully": "willfully",
}
# What comes before the first letter or digit must be on the same line, so a match never runs over several lines.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\r\n]*(?:copyright\b(?=.*(?:\d{4}|\(c\)|©))|\(c\)|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """The canonical form of a licence text: lower-case words, one space apart."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    # With two spaces between them, neighbouring words each have their own on both sides.
    plain = F.concat(F.lit(" "), F.replace(plain, F.lit(" "), F.lit("  ")), F.lit(" "))
    for other, usual in SPELLINGS.items():
        plain = F.replace(plain, *(F.lit(f" {words.replace(' ', '  ')} ") for words in (other, usual)))
    return F.trim(F.replace(plain, F.lit("  "), F.lit(" ")))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for a null text or one without words."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def recognise_licences(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, ``text_digest`` and ``licence`` of every text; ``licence`` is null unless the whole text is a known one.

    ``known`` has a ``licence`` (name) and its ``text``. If several names have the same
    text, the first in the alphabet counts. Null and empty texts match nothing.
    Repeated rows stay repeated; other columns are ignored.
    """
    names = known.select(digest(F.col("text")).alias("known_digest"), "licence").where("known_digest is not null").groupBy("known_digest").agg(F.min("licence").alias("licence"))
    scanned = texts.select("doc_id", digest(F.col("text")).alias("text_digest"))
    return scanned.join(names, F.col("text_digest") == F.col("known_digest"), "left").select("doc_id", "text_digest", "licence")
