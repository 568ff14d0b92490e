"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over the templates' words and word pairs names a
paragraph's licence family, or "unknown", a class learned from all paragraphs
of the corpus. How sure it must be is set on all of them, too. A comparison
with the family's template then confirms the prediction. Everything runs in
Spark's own functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.session import scratch_path

UNKNOWN = "unknown"
UNKNOWN_WEIGHT = 6_000  # of all unknown paragraphs together, at most; a template's part weighs 1
FALSE_ALARMS = 0.001  # share of unknown paragraphs that may exceed the threshold
SHARED_WITH_TEMPLATE = 0.5

# Usual wordings of licence notices, by family.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
    ("all-rights-reserved", "Copyright (c) by the author. All rights reserved."),
    ("all-rights-reserved", "No part of this publication may be reproduced, stored or transmitted in any form or by any means without the prior written permission of the publisher."),
    ("all-rights-reserved", "Unauthorized copying of this file, via any medium, is strictly prohibited."),
    ("all-rights-reserved", "Alle Rechte vorbehalten."),
    ("all-rights-reserved", "Tous droits réservés."),
    ("all-rights-reserved", "Todos los derechos reservados."),
]

# Words and word pairs, as ``grams`` gives them, that mark a likely notice.
NOTICE = [
    "license", "licensed", "licence", "permission", "redistribution", "copyright",
    "rights reserved", "unauthorized copying", "rechte vorbehalten", "droits r", "derechos reservados",
]


def words(text: Column) -> Column:
    """Runs of ASCII letters in lower case; version numbers and marks are left out."""
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+"), F.lit(0))


def grams(tokens: Column) -> Column:
    """The words and every pair of neighbouring words."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    return F.concat(tokens, F.array_compact(pairs))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its number) and words of every line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "[\\r\\n]+")).alias("paragraph", "line"))
    # the last two are the other characters whose lower case has an ASCII letter
    return lines.where(F.col("line").rlike("[A-Za-z\u0130\u212a]")).select("doc_id", "paragraph", words(F.col("line")).alias("words"))


def _templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(TEMPLATES, "family string, text string").select("family", words(F.col("text")).alias("words"))


def _vocabulary(templates: DataFrame) -> list[str]:
    """Every word and word pair of the templates, and those of ``NOTICE``."""
    return sorted({g for row in templates.select(grams(F.col("words")).alias("g")).collect() for g in row.g} | set(NOTICE))


class LicenseModel:
    """The regression, its words and classes, and the probability from which a family is believed."""

    def __init__(self, regression: LogisticRegressionModel | None, vocabulary: list[str], families: list[str], threshold: float):
        self.regression, self.vocabulary, self.families, self.threshold = regression, vocabulary, families, threshold

    def known_grams(self) -> Column:
        """The distinct words and word pairs of the column ``words`` that the model knows, sorted."""
        single = [g for g in self.vocabulary if " " not in g]

        def known(kept: Column) -> Column:
            pairs = F.zip_with(kept, F.slice(kept, 2, F.size(kept)), lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.concat(a, F.lit(" "), b)))
            return F.array_sort(F.array_distinct(F.concat(F.array_compact(kept), F.filter(pairs, lambda g: g.isin(self.vocabulary)))))

        # a pair is only known if both its words are; the array of one makes Spark cut the text into words once
        kept = F.transform("words", lambda w: F.when(w.isin(single), w))
        return F.get(F.transform(F.array(kept), known), F.lit(0))

    def features(self, table: DataFrame) -> DataFrame:
        """``table`` (with known) plus features."""
        return CountVectorizerModel.from_vocabulary(self.vocabulary, "known", "features").setBinary(True).transform(table)

    def predict(self, table: DataFrame) -> DataFrame:
        """``table`` (with known) plus family and probability of the likeliest known family."""
        scored = self.regression.transform(self.features(table)).withColumn("p", F.slice(vector_to_array("probability"), 2, len(self.families) - 1))
        best = F.array_max("p")
        names = F.array(*map(F.lit, self.families[1:]))
        return scored.select(*table.columns, F.get(names, (F.array_position("p", best) - 1).cast("int")).alias("family"), best.alias("probability"))


def fit_licenses(docs: DataFrame) -> LicenseModel:
    """Train on parts of the templates and on all paragraphs of ``docs``.

    Paragraphs with a word or wording that is typical of licence notices are
    left out. Those with the same known words are one row, weighted by their number.
    """
    spark = docs.sparkSession
    templates = _templates(spark)
    families = [UNKNOWN, *sorted({family for family, _ in TEMPLATES})]
    model = LicenseModel(None, _vocabulary(templates), families, 0.5)
    size = F.size("words")
    cut = F.explode(F.sequence(F.lit(0), F.least(F.floor(size / 4), F.lit(6)))).alias("cut")
    starts = templates.select("family", "words", cut)
    parts = starts.select("family", F.slice("words", F.col("cut") + 1, size).alias("words"))
    parts = parts.unionAll(starts.select("family", F.slice("words", 1, size - F.col("cut")).alias("words")))

    path = scratch_path(spark, "license-paragraphs")
    known = paragraphs(docs).select(model.known_grams().alias("known"))
    known.groupBy("known").agg(F.count("*").alias("n")).write.parquet(path)
    groups = spark.read.schema("known array<string>, n long").parquet(path)
    others = groups.where(~F.arrays_overlap("known", F.array(*map(F.lit, NOTICE))))
    total = others.agg(F.sum("n")).first()[0] or 0
    label = (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double")
    training = parts.select(model.known_grams().alias("known"), label.alias("label"), F.lit(1.0).alias("weight"))
    training = training.unionAll(others.select("known", F.lit(0.0), F.col("n") * min(1.0, UNKNOWN_WEIGHT / max(total, 1))))
    regression = LogisticRegression(regParam=1e-4, maxIter=25, family="multinomial", weightCol="weight")
    model.regression = regression.fit(model.features(training))
    # rounded, so that the exact quantile counts few values
    alarm = model.predict(others).agg(F.percentile(F.round("probability", 4), F.lit(1 - FALSE_ALARMS), F.col("n"))).first()[0]
    model.threshold = min(max(0.5, alarm or 0.0), 0.95)
    return model


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """doc_id, paragraph, family, probability and similarity of every licence notice.

    ``similarity`` is the share of a template's words and word pairs that the
    paragraph has, for the closest template of the family. Null and empty
    texts have no paragraph, and repeated rows are each reported. Only doc_id
    and text of ``docs`` are used.
    """
    known = paragraphs(docs).select("doc_id", "paragraph", model.known_grams().alias("known"))
    sure = model.predict(known).where(F.col("probability") >= model.threshold)
    templates = _templates(docs.sparkSession).select("family", F.array_distinct(grams(F.col("words"))).alias("template"))
    by_family = F.broadcast(templates.groupBy("family").agg(F.collect_list("template").alias("templates")))  # the constants above
    shared = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("known"))) / F.size(t)))
    compared = sure.join(by_family, "family").withColumn("similarity", shared)
    return compared.where(F.col("similarity") >= SHARED_WITH_TEMPLATE).select("doc_id", "paragraph", "family", "probability", "similarity")
