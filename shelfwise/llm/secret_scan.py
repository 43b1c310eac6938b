"""Detect credentials in text: a high-recall regex finds candidates and a random forest filters out false positives.

The forest is trained with Spark ML on labelled findings and then compiled to a single SQL expression, so a
scan uses only built-in DataFrame and SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from shelfwise.functions import evaluate_once
from shelfwise.llm.frames import sample_by_hash
from shelfwise.session import checkpoint_with_count, checkpoint_with_metrics

CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but rare in random strings.
CODE_WORDS = """
    abstract access account action address admin application array async attribute base batch buffer builder button
    cache callback change check class client code column command component config connection constant container content
    context controller count create current custom data default delete description document download dummy element
    enter error event example exception factory field file filter format function generate group handler header
    helper here image index input insert instance interface item length library list listener local login manager
    message method model module name number object option output package page parameter password path placeholder
    private process property provider public query reader redacted replace request resource response result sample
    secret server service session setting source state static stream string system table target template test
    token type update user utility value variable version view window writer your
""".split()

# Context and path keywords that make a candidate more or less likely to be a credential.
SECRET_WORDS = (
    "auth bearer credential key pass passwd password pwd secret token".split()
)
BENIGN_WORDS = "checksum commit digest etag fingerprint hash id integrity md5 revision sha sha1 sha256 uuid".split()
EXAMPLE_WORDS = "demo dummy example fake fixture mock placeholder sample test".split()
CONFIG_PATH_WORDS = (
    "cfg conf config credential env ini properties secret setting toml yaml yml".split()
)

_TOKEN = "[A-Za-z0-9+/_-]"
_ASSIGNMENT = r"""[=:][ \t]{0,8}+["']?+"""
_CANDIDATE = rf"""{_ASSIGNMENT}(?!//)[^\s"'<>,;&]{{8,}}+|{_TOKEN}{{16,}}+(?:\.{_TOKEN}{{16,}}+){{0,4}}+={{0,2}}"""
_FINDING_COLUMNS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretForest:
    """A trained forest: its dictionary and a SQL expression over ``features`` for the fraction of "secret" votes."""

    dictionary: tuple[str, ...]
    vote_sql: str


def find_candidates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path_column: str = "path",
) -> DataFrame:
    """Extract long tokens and assigned values as candidate secrets for labelling.

    Returns the id column and ``path, start, candidate, before, after``. ``start`` is a zero-based character
    offset. The context stops at an adjacent candidate. Texts are scanned in full, and null texts produce no
    candidates. Ids and paths may be null. Rows are deduplicated by id, path and text. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).alias("id"),
        col(path_column).alias("path"),
        col(text_column).alias("text"),
    )
    matched = texts.withColumn(
        "matches", evaluate_once(regexp_extract_all("text", lit(_CANDIDATE), 0))
    )
    explode_matches_sql = f"""posexplode(transform(matches, (found, i) -> named_struct(
        'found', found,
        'advance', length(gaps[i]) + length(found),
        'before', right(gaps[i], {CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {CONTEXT_CHARS})))) AS (place, hit)"""
    doc_keys = ["id", "path", "text_key"]
    return (
        matched.filter("size(matches) > 0")
        .withColumns({"text_key": xxhash64("text"), "gaps": split("text", _CANDIDATE)})
        .selectExpr(*doc_keys, explode_matches_sql)
        .select(*doc_keys, "place", "hit.*")
        .distinct()
        .withColumn(
            "end", F.sum("advance").over(Window.partitionBy(doc_keys).orderBy("place"))
        )
        .withColumn("candidate", regexp_replace("found", f"^{_ASSIGNMENT}", ""))
        .select(
            col("id").alias(id_column),
            "path",
            (col("end") - F.length("candidate")).alias("start"),
            "candidate",
            concat("before", regexp_extract("found", f"^{_ASSIGNMENT}", 0)).alias(
                "before"
            ),
            "after",
        )
    )


def features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build the feature columns for a finding, keyed by feature name."""
    candidate, before, after, path = (
        coalesce(name, lit("")) for name in _FINDING_COLUMNS
    )
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def contains_keyword(
        text: Column, keywords: Sequence[str], suffix_pattern: str = ""
    ) -> Column:
        normalized = lower(regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " "))
        return normalized.rlike(
            f"(?<![a-z])(?:{'|'.join(keywords)})s?(?![a-z]){suffix_pattern}"
        )

    ngrams = regexp_extract_all(lower(candidate), lit("(?=(....))"))
    known_ngrams = sorted(
        {
            ngram
            for word in dictionary
            for ngram in re.findall("(?=([a-z]{4}))", word.lower())
        }
    )
    feature_columns = {
        "length": length,
        "transitions": match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "dictionary_coverage": size(
            F.filter(ngrams, lambda ngram: ngram.isin(known_ngrams))
        )
        / length,
        "example_path": contains_keyword(path, EXAMPLE_WORDS),
        "settings_path": contains_keyword(path, CONFIG_PATH_WORDS),
        "named_secret": contains_keyword(
            before, SECRET_WORDS, suffix_pattern=r"\W*(?:is\W+)?\z"
        ),
        "secret_word": contains_keyword(before, SECRET_WORDS),
        "harmless_word": contains_keyword(before, BENIGN_WORDS),
        "example_word": contains_keyword(concat_ws(" ", before, after), EXAMPLE_WORDS),
        "assigned": before.rlike(rf"{_ASSIGNMENT}\z"),
    }
    return {name: column.cast("double") for name, column in feature_columns.items()}


def train(
    labelled: DataFrame,
    n_trees: int = 31,
    max_depth: int = 8,
    max_findings: int = 20_000,
    max_learned_words: int = 300,
    seed: int = 0,
) -> SecretForest:
    """Fit a random forest on ``find_candidates`` rows labelled with a boolean ``is_secret``.

    Samples at most ``max_findings`` distinct findings by hash. The dictionary is ``CODE_WORDS`` plus the
    ``max_learned_words`` most frequent context words. Rows with a null label are skipped, and other nulls are
    treated as empty. With no negative examples, the model flags every candidate; with only negatives, it flags none.
    """
    deduplicated = (
        labelled.filter("is_secret IS NOT NULL")
        .select(*_FINDING_COLUMNS, col("is_secret").cast("double"))
        .distinct()
    )
    sampled_findings = sample_by_hash(
        *checkpoint_with_count(deduplicated), max_findings, *deduplicated.columns
    )
    sample, metrics = checkpoint_with_metrics(
        sampled_findings, secrets=avg("is_secret")
    )
    if metrics["secrets"] in (None, 0, 1):
        return SecretForest((), "0D" if metrics["secrets"] == 0 else "1D")

    context = lower(concat_ws(" ", "before", "after"))
    words = sample.select(
        explode(regexp_extract_all(context, lit("[a-z]{4,}"), 0)).alias("word")
    )
    top_words = (
        words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .take(max_learned_words)
    )
    dictionary = (*CODE_WORDS, *(row.word for row in top_words))

    feature_columns = features(dictionary)
    train_df = VectorAssembler(
        inputCols=list(feature_columns), outputCol="features"
    ).transform(sample.withColumns(feature_columns))
    forest = RandomForestClassifier(
        labelCol="is_secret",
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        seed=seed,
    )
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), list(feature_columns))
        for tree in forest.fit(train_df).trees
    )
    vote_sum_sql = (
        f"aggregate(array({', '.join(tree_exprs)}), 0D, (total, vote) -> total + vote)"
    )
    return SecretForest(dictionary, f"{vote_sum_sql} / {n_trees}")


def classify(
    findings: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``features``, the forest's ``score`` and ``is_secret`` (``score >= threshold``) to ``findings``.

    Nulls are treated as empty. Existing columns with those three names are overwritten; all others pass through.
    """
    feature_struct = struct(
        *(column.alias(name) for name, column in features(forest.dictionary).items())
    )
    scored = findings.withColumn("features", evaluate_once(feature_struct)).withColumn(
        "score", expr(forest.vote_sql)
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert the next subtree of a tree's debug string, which lists nodes in preorder, to nested SQL ``if`` calls."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return line.removeprefix("Predict: ") + "D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(features.{feature_names[int(feature_index)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
