"""Licences of files, by similarity to notice templates and by directory.

All of it is DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard notices by SPDX identifier: how files name a licence, and the first words of its text.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
# Every template has one of these, so a line without any is like none of them.
MARKS = r"(?i)licen[cs]e|permission|permitted|free software|public domain|CC0"
# A notice may be wrapped over so many lines.
WRAPPED = 6
# A tag that names the licence, or several joined by these words.
TAG = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates ``(license, text)``."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _terms(text: Column) -> Column:
    """Words in lower case; numbers keep their dots."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+|\p{N}+(?:\.\p{N}+)*"), F.lit(0))


def license_scan(files: DataFrame, templates: DataFrame, path_column: str = "path", text_column: str = "text",
                 similarity: float = 0.7) -> DataFrame:
    """``(path, license, similarity, licensed_by)`` for every distinct path of ``files``.

    Each line that can hold a notice, alone and with the lines around it, and the whole text of files named like a licence
    file, is compared with all templates by the cosine of TF-IDF weights; the best match of
    at least ``similarity`` that has every number of its template, such as a version, is the licence of the file,
    ``licensed_by`` its own path.  An SPDX tag counts as an exact match of what it names.  Other files
    take the licence of the nearest directory above them that has a licence file, which
    ``licensed_by`` then names.  Files with neither, and null paths, have nulls.  Ties go to
    the first licence by name.  ``templates`` must be a short list; it is broadcast, each
    with one of the usual licence words.
    """
    files = files.select(F.col(path_column).alias("path"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))

    template_terms = (templates.select("license", "text", F.explode(_terms(F.col("text"))).alias("term"))
                      .groupBy("license", "text", "term").agg(F.count("*").alias("n")))
    texts = templates.select("text").distinct().count()
    rarity = template_terms.groupBy("term").agg(F.log((1.0 + texts) / F.count_distinct("text")).alias("idf"))
    weighted = template_terms.join(rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    is_number = F.col("term").rlike(r"^\p{N}").cast("int")
    norms = weighted.groupBy("license", "text").agg(F.sqrt(F.sum(F.pow("weight", 2))).alias("norm"), F.sum(is_number).alias("numbers"))
    vectors = weighted.join(norms, ["license", "text"]).groupBy("term", "idf").agg(
        F.collect_list(F.struct("license", "text", "numbers", is_number.alias("number"), (F.col("weight") / F.col("norm")).alias("share"))).alias("templates"))

    # In a block of twice the longest template, other words outweigh the notice.
    longest = 2 * templates.agg(F.coalesce(F.max(F.length("text")), F.lit(0))).first()[0]
    split = files.withColumn("lines", F.split("text", r"\r?\n"))
    lines = F.filter("lines", lambda line: line.rlike(MARKS))
    marked = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.get("lines", i - 1).rlike(MARKS))
    around = split.select("path", "lines", F.explode(marked).alias("i")).select(
        "path", F.greatest(F.lit(1), F.col("i") - WRAPPED + 1).alias("first"), "i", "lines").select(
        "path", (F.col("i") - F.col("first") + 1).alias("i"),
        F.transform(F.slice("lines", F.col("first"), F.col("i") - F.col("first") + WRAPPED),
                    lambda line: F.regexp_replace(line, r"^[^\p{L}\p{N}]+|\s+$", "")).alias("near"))
    wrapped = F.flatten(F.transform(F.sequence(F.lit(1), F.col("i")), lambda a: F.transform(
        F.sequence(F.col("i"), F.least(F.size("near"), a + WRAPPED - 1)),
        lambda b: F.array_join(F.slice("near", a, b - a + 1), " "))))
    blocks = (split.select("path", F.explode(F.when(is_license, F.array_append(lines, F.col("text"))).otherwise(lines)).alias("block"))
              .unionByName(around.select("path", F.explode(wrapped).alias("block")).where(F.length("block") <= longest))
              .distinct())
    terms = (blocks.select("path", F.xxhash64("block").alias("block"), F.explode(_terms(F.col("block"))).alias("term"))
             .groupBy("path", "block", "term").agg(F.count("*").alias("n"))
             .join(F.broadcast(vectors), "term", "left")
             .withColumn("weight", F.col("n") * F.coalesce("idf", F.log(F.lit(1.0 + texts)))))
    lengths = terms.groupBy("path", "block").agg(F.sqrt(F.sum(F.pow("weight", 2))).alias("norm"))
    products = (terms.where("templates is not null").select("path", "block", "weight", F.explode("templates").alias("t"))
                .groupBy("path", "block", "t.license", "t.text", "t.numbers")
                .agg(F.sum(F.col("weight") * F.col("t.share")).alias("product"), F.sum("t.number").alias("found"))
                .where("found = numbers"))
    tagged = (files.select("path", F.regexp_extract("text", TAG, 1).alias("license"), F.lit(1.0).alias("similarity"))
              .where("license <> ''"))
    own = (products.join(lengths, ["path", "block"])
           .withColumn("similarity", F.round(F.col("product") / F.col("norm"), 6)).where(F.col("similarity") >= similarity)
           .select("path", "license", "similarity").unionByName(tagged)
           .groupBy("path").agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license")).alias("best"))
           .select("path", "best.license", (-F.col("best.order")).alias("similarity")))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (own.where(is_license).withColumn("folder", folder).groupBy("folder")
               .agg(F.min(F.struct((-F.col("similarity")).alias("order"), "license", "path")).alias("grant")))
    # Each distinct directory looks at itself and all above it.
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))).alias("depth", "above"))
    nearest = (above.join(granted.withColumnRenamed("folder", "above"), "above")
               .groupBy("folder").agg(F.max_by("grant", "depth").alias("grant")))
    return (files.select("path").distinct().join(own, "path", "left").withColumn("folder", folder)
            .join(nearest, "folder", "left")
            .select(F.col("path").alias(path_column), F.coalesce("license", "grant.license").alias("license"),
                    F.coalesce("similarity", -F.col("grant.order")).alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("licensed_by")))
