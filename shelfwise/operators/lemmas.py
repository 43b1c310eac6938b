"""Lemmatization using a dictionary, or English suffix rules validated against the corpus vocabulary.

A suffix is stripped if the result occurs in the corpus; among several candidates, the most frequent is chosen.
For example, "stories" becomes "story" while "series" and "thing" are unchanged. Regular plurals are singularized
even if the singular never occurs. Each distinct word is resolved once, using a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
)

from shelfwise.functions.strings import ascii_lower
from shelfwise.operators.joins import lookup
from shelfwise.operators.merge import upsert
from shelfwise.session import checkpoint

# Common irregular English words: each lemma followed by its inflected forms.
IRREGULAR_WORDS = """
be am is are was were been being; become became; begin began begun; break broke broken; bring brought;
build built; buy bought; catch caught; child children; choose chose chosen; come came; crisis crises;
criterion criteria; die dying; do does did done doing; draw drew drawn; drive drove driven; eat ate eaten;
fall fell fallen; feel felt; fight fought; find found; flee fled; fly flew flown; foot feet;
forget forgot forgotten; get got gotten; give gave given; go goes went gone going; good better best; goose geese;
grow grew grown; have has had; hear heard; hide hid hidden; hold held; keep kept; know knew known; lead led;
lie lying; lose lost; make made; man men; mean meant; meet met; mouse mice; ox oxen; pay paid;
person people; phenomenon phenomena; ride rode ridden; rise risen; run ran; say said; see saw seen; seek sought;
sell sold; send sent; sing sang sung; sit sat; sleep slept; speak spoke spoken; spend spent;
stand stood; steal stole stolen; take took taken; teach taught; tell told; thesis theses; think thought;
throw threw thrown; tooth teeth; understand understood; wear wore worn; win won; woman women; write wrote written
"""

# English words that only look inflected.
UNINFLECTED_WORDS = """
afterwards alas alias always atlas besides bias canvas ceiling chaos christmas cosmos during ethos evening herring
james lens morning mumps news pathos perhaps pudding series sometimes species towards whereas wicked
"""

_SYLLABLE = "([^aeiouy]*+[aeiouy].*)"
_CONSONANT = "[^aeiou]"

# Patterns for regular English inflections and their candidate lemmas, most likely first.
SUFFIX_RULES = (
    (r"(.*[^sui])s", "$1"),
    (rf"(.*{_CONSONANT})(?:ie[sd]|iest|ier)", "$1y"),
    (r"(.*(?:[sxzo]|ch|sh))es", "$1"),
    (r"(.*(?:l|ar|[eo]a|ie|oo))ves", "$1f"),
    (r"(.*(?:[lw]i|kni))ves", "$1fe"),
    (r"(.{3,})men", "$1man"),
    (r"(.{2,}ee|.*[iouy]e)d", "$1"),
    (rf"{_SYLLABLE}(?<![^hr]ing|[^c]ring|e)(?:ed|ing)", "$1e"),
    (rf"{_SYLLABLE}(?<!\A{_CONSONANT}{{1,3}}[aeiou][^aeiouwxy])(?:(?<!e)ed|ing)", "$1"),
    (rf"(.*(?:{_CONSONANT}|qu)[aeiou]([bdglmnprt]))\2(?:ed|ing)", "$1"),
)

# Plurals that are safe to singularize even if the singular is not in the corpus. The first matching rule applies.
REGULAR_PLURAL_RULES = (
    (rf"(.{{2,}}{_CONSONANT})ies", "$1y"),
    (r"(.{2,}(?:ss|x|sh|[cnrt]ch))es", "$1"),
    (r"(.{3,}(?:[^aciousej]|[^aiosxzhv]e|[^i]c))s", "$1"),
)
_MIN_LEMMA_LENGTH = 3


def build_lemma_table(word_counts: DataFrame) -> DataFrame:
    """Return ``word, lemma`` for inflected words, given each distinct ``word`` and its ``count`` in the corpus."""
    word, lemma = col("word"), col("lemma")

    def apply_rules(rules: Sequence[tuple[str, str]]) -> list[Column]:
        return [
            nullif(regexp_replace(word, rf"\A(?:{pattern})\z", replacement), word)
            for pattern, replacement in rules
        ]

    word_families = ";".join([IRREGULAR_WORDS.strip(), *UNINFLECTED_WORDS.split()])
    overrides = word_counts.sparkSession.range(1).select(
        explode(split(lit(word_families), r";\s*")).alias("family")
    )
    overrides = overrides.selectExpr(
        "explode(split(family, ' ')) AS word",
        "substring_index(family, ' ', 1) AS lemma",
    )
    vocabulary = word_counts.select(word.alias("lemma"), "count").union(
        overrides.select("lemma", lit(0)).distinct()
    )
    regular_lemmas = (
        word_counts.select(
            "word",
            posexplode(array(*apply_rules(SUFFIX_RULES))).alias("preference", "lemma"),
        )
        .filter(length(lemma) >= _MIN_LEMMA_LENGTH)
        .join(vocabulary, "lemma")
        .groupBy("word")
        .agg(min_by(lemma, struct(-col("count"), "preference")).alias("lemma"))
    )
    inferred = word_counts.join(regular_lemmas, "word", "left").withColumn(
        "lemma", coalesce(lemma, *apply_rules(REGULAR_PLURAL_RULES))
    )
    return upsert(inferred.select("word", "lemma").dropna(), overrides, ["word"])


def parse_lemma_dictionary(dictionary: DataFrame) -> DataFrame:
    """Return trimmed, lowercased ``word, lemma`` pairs from a dictionary of ``entry_id, word, lemma``.

    For each word, use the first entry whose word and lemma contain only the letters a-z. Lemmas are not
    resolved recursively, so chains and cycles in the dictionary are harmless.
    """
    cleaned = dictionary.select(
        "entry_id", *(ascii_lower(trim(name)).alias(name) for name in ("word", "lemma"))
    )
    valid_df = cleaned.filter(
        col("word").rlike(r"\A[a-z]+\z") & col("lemma").rlike(r"\A[a-z]+\z")
    )
    return valid_df.groupBy("word").agg(min_by("lemma", "entry_id").alias("lemma"))


def lemmatize(tokens: DataFrame, lemmas: DataFrame | None = None) -> DataFrame:
    """Map ``id, tokens`` to ``id, lemmas, n_changed`` with a ``word, lemma`` table, by default built from the corpus."""
    tokens = checkpoint(tokens)
    exploded = tokens.select("id", posexplode("tokens").alias("position", "word"))
    if lemmas is None:
        lemmas = build_lemma_table(checkpoint(exploded.groupBy("word").count()))
    is_changed = col("lemma") != col("word")
    ordered_lemmas = sort_array(
        collect_list(struct("position", coalesce("lemma", "word").alias("lemma")))
    )
    lemmatized = (
        lookup(exploded, lemmas, "word", "left")
        .groupBy("id")
        .agg(
            ordered_lemmas["lemma"].alias("lemmas"),
            count_if(is_changed).alias("n_changed"),
        )
    )
    return lemmatized.unionByName(
        tokens.filter("size(tokens) = 0").selectExpr(
            "id", "tokens AS lemmas", "0L AS n_changed"
        )
    )
