"""Licences of pages: notices compared with templates, and inheritance along paths.

Notices are the pieces of a page's text that speak of a licence, copyright or the public domain. Each
distinct notice is compared with licence templates by the cosine of their TF-IDF vectors, where
rarity is counted over all notices; the most similar template names the licence if the cosine is
0.5 or more. Whole pages and their long pieces are also compared with the full texts of licences, and
such a text outweighs the notices beside it. A page that holds a full text, or whose title is a notice, is
the licence file of its directory. Pages without a licence of their own inherit from the nearest
directory above them that has a licence file.

A directory with several licence files has the licence most of them name, the first by name in a
tie. Null or empty pages have no notice and inherit; a page with a null address has no directory
and inherits nothing. Repeated pages get the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislelens.llm.corpus import read_table, settle
from aislelens.llm.license_files import SUBJECT, full_license

# How notices of common licences are worded, in short and at length.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL", "This work is licensed under the GNU General Public License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("Proprietary", "Copyright. All rights reserved."),
)
NOTICE = rf"(?i)>([^<>]*(?:{SUBJECT})[^<>]*)"
TITLE = r"(?is)<title[^>]*>([^<]*)"
SIMILARITY = 0.5


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}0-9]+"), lambda t: t != "")


def matched_notices(notices: DataFrame) -> DataFrame:
    """``notice, license, similarity`` for each notice that resembles a template."""
    notices = settle(notices.where("notice is not null").groupBy("notice").agg(F.count(F.lit(1)).alias("times")))
    total = notices.agg(F.sum("times")).first()[0] or 0
    counted = settle(notices.select("notice", "times", F.explode(terms(F.col("notice"))).alias("term"))
                     .groupBy("notice", "times", "term").agg(F.count(F.lit(1)).alias("n")))
    templates = notices.sparkSession.createDataFrame(
        [(i, *t) for i, t in enumerate(TEMPLATES)], "template int, license string, body string")
    wording = templates.select("template", "license", F.explode(terms(F.col("body"))).alias("term")).distinct()
    holders = counted.groupBy("term").agg(F.sum("times").alias("holders"))
    rarity = F.log((F.lit(total) + 1) / (F.coalesce("holders", F.lit(0)) + 1)) + 1
    # A word counts once however often a notice repeats it.
    vector = counted.join(holders, "term").select("notice", "term", rarity.alias("weight"))
    model = wording.join(holders, "term", "left").select(
        "template", "license", "term", rarity.alias("model_weight"))
    length = vector.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    model_length = model.groupBy("template").agg(F.sqrt(F.sum(F.col("model_weight") ** 2)).alias("model_length"))
    return (vector.join(F.broadcast(model), "term").groupBy("notice", "template", "license")
            .agg(F.sum(F.col("weight") * F.col("model_weight")).alias("product"))
            .join(length, "notice").join(F.broadcast(model_length), "template")
            .select("notice", "license", (F.col("product") / F.col("length") / F.col("model_length")).alias("similarity"))
            .groupBy("notice").agg(F.max(F.struct("similarity", "license")).alias("best"))
            .select("notice", "best.*").where(F.col("similarity") >= SIMILARITY))


def directories(url: Column) -> Column:
    """The directories above an address, nearest first; the host is the last."""
    path = F.regexp_replace(F.regexp_replace(url, r"^[a-zA-Z]+://", ""), r"[?#].*$|/+$", "")
    parts = F.split(path, "/+")
    return F.when(F.size(parts) > 1, F.transform(F.sequence(F.size(parts) - 1, F.lit(1), F.lit(-1)),
                                                 lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))


def licensed_pages(pages: DataFrame) -> DataFrame:
    """``page_id, license, similarity, source`` for every page; ``source`` is notice, directory or none."""
    own = pages.select("page_id", "url", F.regexp_extract("html", TITLE, 1).alias("title"),
                       F.regexp_extract_all("html", F.lit(NOTICE), F.lit(1)).alias("notices"),
                       full_license("html").alias("full"))
    own = settle(own.withColumn("node", F.xxhash64("page_id", "url", "title", "notices", "full")))
    said = own.select("node", "title", F.explode("notices").alias("notice"))
    known = settle(matched_notices(said))
    complete = own.where("full is not null")
    found = said.join(known, "notice").select("node", F.lit(False).alias("is_full"), "similarity", "license").union(
        complete.select("node", F.lit(True), "full.similarity", "full.license"))
    best = found.groupBy("node").agg(F.max(F.struct("is_full", "similarity", "license")).alias("best"))
    titled = own.where("full is null").join(known.select(F.col("notice").alias("title")), "title", "left_semi")
    files = (titled.join(best, "node").select("url", "best.license")
             .union(complete.select("url", "full.license")))
    votes = (files.select(F.get(directories(F.col("url")), F.lit(0)).alias("directory"), "license")
             .where("directory is not null").groupBy("directory", "license").agg(F.count(F.lit(1)).alias("n")))
    declared = votes.groupBy("directory").agg(F.min_by("license", F.struct(-F.col("n"), "license")).alias("license"))
    above = own.join(best, "node", "left_anti").select("node", F.posexplode(directories(F.col("url"))).alias(
        "steps", "directory")).distinct()
    inherited = above.join(declared, "directory").groupBy("node").agg(
        F.min(F.struct("steps", "license", "directory")).alias("near"))
    return own.join(best, "node", "left").join(inherited, "node", "left").select(
        "page_id", F.coalesce("best.license", "near.license").alias("license"), F.col("best.similarity"),
        F.when(F.col("best").isNotNull(), "notice").when(F.col("near").isNotNull(), "directory").otherwise("none")
        .alias("source"), F.col("near.directory").alias("directory"))


def page_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licence of every page."""
    return licensed_pages(read_table(spark, base, "pages"))
