"""License scan: known phrases, and every line that holds most of a license template's words.

Finding lines that contain a template is a set-similarity join: a line matches
when it holds at least ``SHARE`` percent of the template's distinct words. It is
exact, yet few pairs are counted out:

* Words are ordered by how many texts of the whole table hold them, rarest
  first. Only words of some template matter, so that order is a short list.
* Prefix filter: a line that lacks all of a template's rarest words, one more
  than it may lack, can't match. Texts without any such word are passed over.
* Length filter: so can't a line with too few words of any template.
* Positional filter: nor one whose first shared word comes so late, in the line
  or in the template, that too few words follow.

All of it is DataFrame expressions; documents are read twice and never shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 80
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything but words: ASCII characters other than letters and digits.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Statements by which texts are put under a license, and their labels.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted",
    "mit": "Released under the MIT License",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}


def plain(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, each between two spaces; a text without words gives one space."""
    return F.regexp_replace(F.concat(F.lit(" "), F.translate(text, UPPER, LOWER), F.lit(" ")), _GAP, " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> Column:
    """Struct of ``n``, ``first`` and ``last``: places of a phrase in plain text, and the words before its first and last."""
    parts = F.split(words, f" {phrase}(?= )")
    after = _spaces(F.element_at(parts, -1))  # one more than the words after the last place
    return F.when(F.contains(words, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), _spaces(parts[0]).cast("long").alias("first"),
        (_spaces(words) - after - len(phrase.split())).cast("long").alias("last")))


def _array(words: list[str]) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def _rarest_first(documents: DataFrame, words: set[str]) -> list[str]:
    """The given words by how many texts hold them; equally rare ones by themselves."""
    held = F.explode(F.array_intersect(_array(sorted(words)), F.split(plain(F.col("text")), " ")))
    texts = dict(documents.select(held.alias("word")).groupBy("word").count().collect())  # a row for each word at most
    return sorted(words, key=lambda w: (texts.get(w, 0), w))


def matching_blocks(documents: DataFrame, templates: dict[str, str], share: int = SHARE, block: str = r"\n") -> Column:
    """An expression for all blocks of ``text`` that match a template: array of ``block`` (from 0), ``label``, ``share``.

    Word frequencies come from all of ``documents``, for which the expression is meant.
    """
    sets = {label: set(re.findall(_GAP.replace("[", "[^", 1), t.translate(str.maketrans(UPPER, LOWER)))) for label, t in templates.items()}
    order = _rarest_first(documents, set().union(*sets.values()))
    rules, rare = [], set()
    for label, words in sets.items():
        if words:
            need = -(-share * len(words) // 100)
            ranked = [w for w in order if w in words]
            prefix = ranked[: len(ranked) - need + 1]
            rare |= set(prefix)
            rules.append(F.struct(F.lit(label).alias("label"), F.lit(need).alias("need"), _array(ranked).alias("words"),
                                  _array(prefix).alias("prefix")))
    if not rules:
        return F.array().cast("array<struct<block: int, label: string, share: double>>")

    def matches(held: Column, number: Column) -> Column:
        """Templates that a block matches, given its template words, rarest first."""
        def may(rule: Column) -> Column:
            def enough(word: Column) -> Column:
                left = F.least(F.size(rule["words"]) - F.array_position(rule["words"], word),
                               F.size(held) - F.array_position(held, word))
                return left + 1 >= rule["need"]

            first = F.slice(F.array_intersect(rule["prefix"], held), 1, 1)
            return (F.size(held) >= rule["need"]) & F.exists(first, enough)

        shared = F.transform(F.filter(F.array(*rules), may), lambda r: F.struct(
            number.alias("block"), r["label"].alias("label"), r["need"].alias("need"),
            F.size(F.array_intersect(r["words"], held)).alias("shared"), F.size(r["words"]).alias("size")))
        return F.transform(F.filter(shared, lambda m: m["shared"] >= m["need"]), lambda m: F.struct(
            m["block"].alias("block"), m["label"].alias("label"), (m["shared"] / m["size"]).alias("share")))

    blocks = F.transform(F.split("text", block), lambda b, k: F.struct(
        k.alias("number"), F.array_intersect(_array(order), F.split(plain(b), " ")).alias("held")))
    found = F.flatten(F.transform(blocks, lambda b: matches(b["held"], b["number"])))
    worth = F.arrays_overlap(F.split(plain(F.col("text")), " "), _array(sorted(rare)))
    return F.when(worth, found).otherwise(F.array().cast("array<struct<block: int, label: string, share: double>>"))


def scan_licenses(documents: DataFrame, templates: dict[str, str] | None = None, phrases: dict[str, str] | None = None,
                  share: int = SHARE, block: str = r"\n") -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases``, ``blocks``, ``base_labels``, ``labels`` and ``score`` for every document.

    Words are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased. ``phrases`` has ``n``, ``first`` and ``last`` for each phrase
    (null where absent): its places, and the word at which the first and the
    last begin. ``blocks`` has every line that holds at least ``share`` percent of a
    template's distinct words, and how large that share is; ``block`` splits
    texts otherwise, such as at blank lines. ``labels`` are those of phrases and
    blocks, ``base_labels`` those of phrases alone, both distinct and sorted.
    ``score`` is the largest share, 1 where a phrase stands, and 0 without either.
    A null text counts as empty. Repeated rows stay; an empty table gives no rows.
    """
    phrases = PHRASES if phrases is None else phrases
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = matching_blocks(texts, TEMPLATES if templates is None else templates, share, block)
    found = texts.select("doc_id", plain(F.col("text")).alias("words"), blocks.alias("blocks"))
    found = found.select("doc_id", (_spaces(F.col("words")) - 1).cast("long").alias("n_words"), "blocks", F.array(
        *[phrase_places(F.col("words"), p) for p in phrases]).alias("phrases"))
    named = F.array_compact(F.array(*[F.when(F.col("phrases")[k].isNotNull(), F.lit(v)) for k, v in enumerate(phrases.values())]))
    score = F.when(F.size(named) > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0)))
    return found.select("doc_id", "n_words", "phrases", "blocks", F.array_sort(F.array_distinct(named)).alias("base_labels"),
                        F.array_sort(F.array_union(named, F.col("blocks.label"))).alias("labels"), score.alias("score"))
