"""Detect licence notices with a positional index of rare words, using only built-in Spark functions.

A single pass records the positions of all words in the template vocabulary, which also gives their
corpus-wide IDF. A document's rarest licence words are then looked up in the template postings, and
each hit gives a candidate start position. The template's remaining postings are intersected with
the document's words at the same relative positions, and its key phrases must match in full.
"""

import json
import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armgauge.llm.corpus import doc_key, text_or_empty
from armgauge.sources.scratch import materialize

# Cap the number of postings because they are broadcast.
MAX_TEMPLATE_WORDS = 500_000

# List each character: JVM regexes match these with one table lookup, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_POSTING_SCHEMA = (
    "template: int, label: string, offset: int, word: string, mandatory: boolean"
)


class LicenceTemplate(NamedTuple):
    """The licence text to match. If `key_phrases` is empty, the entire text is mandatory."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


NAMES = (
    LicenceTemplate("gpl", "GNU General Public License"),
    LicenceTemplate("apache", "Apache License"),
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("mit", "MIT License"),
)

# Boilerplate from public licences, and the names of licence variants.
NOTICE_TEMPLATES = (
    LicenceTemplate("agpl", "GNU Affero General Public License"),
    LicenceTemplate("lgpl", "GNU Lesser General Public License"),
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("all-rights-reserved", "All rights reserved"),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "Version 2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
TEMPLATES = NAMES + NOTICE_TEMPLATES


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and sorted `matches` of `(start, template, label, score)`.

    Words are runs of ASCII letters, digits and any non-ASCII characters; only A-Z are lowercased.
    `template` is an index into `templates`, and `start` is the zero-based word position where that
    template begins, negative if the text starts partway through it. `score` is the IDF-weighted
    fraction of template words found at their expected positions, and is at least `min_score`.
    Matches may overlap. Null and empty texts have no words and no matches.
    """
    postings = [
        posting for entry in enumerate(templates) for posting in _iter_postings(*entry)
    ]
    if len(postings) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"the templates may hold {MAX_TEMPLATE_WORDS} words")
    doc_hits = materialize(
        _find_vocabulary_hits(docs, sorted({posting["word"] for posting in postings}))
    )
    index = materialize(_build_weighted_index(postings, doc_hits))
    match = F.struct("start", "template", "label", "score")
    alignments = _alignments(doc_hits, index).filter(F.col("score") >= min_score)
    matches = alignments.groupBy("doc").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return doc_hits.join(matches, "doc", "left").select(
        "doc.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _words(text: str) -> list[str]:
    return re.findall(
        _WORD, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _iter_postings(template_id: int, template: LicenceTemplate) -> Iterator[dict]:
    words = _words(template.text)
    mandatory_offsets = set()
    for phrase in map(_words, template.key_phrases or [template.text]):
        starts = [n for n in range(len(words)) if words[n : n + len(phrase)] == phrase]
        if not (phrase and starts):
            raise ValueError(
                f"template {template.label} lacks its key phrase {' '.join(phrase)!r}"
            )
        mandatory_offsets.update(range(starts[0], starts[0] + len(phrase)))
    for offset, word in enumerate(words):
        word_fields = {
            "offset": offset,
            "word": word,
            "mandatory": offset in mandatory_offsets,
        }
        yield {"template": template_id, "label": template.label, **word_fields}


def _find_vocabulary_hits(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each document's `n_words` and `hits`, the `position` and `word` of each vocabulary match."""
    has_non_ascii = not all(map(str.isascii, vocabulary))

    def match_word(word: Column, position: Column) -> Column:
        # `lower` is fast, but would also lowercase non-ASCII letters, so use it only on ASCII words.
        lowercased = F.when(F.octet_length(word) == F.length(word), F.lower(word))
        if has_non_ascii:
            lowercased = lowercased.otherwise(
                F.translate(word, ascii_uppercase, ascii_lowercase)
            )
        hit = F.struct(position.alias("position"), lowercased.alias("word"))
        return F.when(lowercased.isin(vocabulary), hit)

    words = F.regexp_extract_all(text_or_empty(), F.lit(_WORD), 0)
    return docs.select(doc_key(), words.alias("words")).select(
        "doc",
        F.size("words").cast("bigint").alias("n_words"),
        F.array_compact(F.transform("words", match_word)).alias("hits"),
    )


def _build_weighted_index(postings: list[dict], doc_hits: DataFrame) -> DataFrame:
    """Weight postings by IDF, normalized per template, and flag the rarest mandatory one as `anchor`."""
    postings_array = F.from_json(
        F.lit(json.dumps(postings)), f"array<struct<{_POSTING_SCHEMA}>>"
    )
    index = doc_hits.sparkSession.range(0, 1, 1, 1).select(F.inline(postings_array))
    doc_words = doc_hits.select(F.explode(F.array_distinct("hits.word")).alias("word"))
    idf = F.log((doc_hits.count() + 1) / (F.coalesce("count", F.lit(0)) + 0.5))
    template_window = Window.partitionBy("template")
    anchor_window = template_window.orderBy(
        F.desc("mandatory"), F.desc("idf"), "offset"
    )
    return (
        index.join(F.broadcast(doc_words.groupBy("word").count()), "word", "left")
        .withColumn("idf", idf)
        .withColumns(
            {
                "weight": F.col("idf") / F.sum("idf").over(template_window),
                "needed": F.count_if("mandatory").over(template_window),
                "anchor": F.row_number().over(anchor_window) == 1,
            }
        )
    )


def _alignments(doc_hits: DataFrame, index: DataFrame) -> DataFrame:
    """Compute the `score` of each `template` at each `start` where all its key phrases match."""
    anchors = index.filter("anchor").select("word", "template", "offset")
    anchor_words = F.lit([word for word, _, _ in anchors.collect()]).cast(
        "array<string>"
    )
    candidate_docs = doc_hits.filter(F.arrays_overlap("hits.word", anchor_words))
    hits = candidate_docs.select("doc", F.inline("hits"))
    candidate_starts = hits.join(F.broadcast(anchors), "word").select(
        "doc", "template", (F.col("position") - F.col("offset")).alias("start")
    )
    return (
        candidate_starts.distinct()
        .join(F.broadcast(index), "template")
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(hits, ["doc", "position", "word"], "left_semi")
        .groupBy(
            "doc",
            "template",
            "label",
            "needed",
            F.col("start").cast("bigint").alias("start"),
        )
        .agg(
            F.round(F.sum("weight"), 6).alias("score"),
            F.count_if("mandatory").alias("present"),
        )
        .filter(F.col("present") == F.col("needed"))
    )
