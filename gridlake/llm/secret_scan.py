"""Detect credentials in text, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long tokens that mix character classes, and any value
assigned to a name like ``password``. Most are checksums, identifiers or placeholders. A random
forest, trained on manually labelled findings, classifies them by length, character transitions,
dictionary coverage, file path and surrounding words. Scanning, feature extraction and scoring all
run as built-in Spark functions.

Null and empty texts have no candidates, and a null path or context is treated as empty. Null ids
are preserved. Rows with the same id, path and text are deduplicated.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    split,
    struct,
    xxhash64,
)

from gridlake.llm.columns import sanitize_text
from gridlake.llm.forests import train_forest
from gridlake.llm.sampling import bounded_sample
from gridlake.runtime import cached

CHARS_BEFORE, CHARS_AFTER = 40, 20

# Keywords that indicate a credential, and keywords that indicate a benign value resembling one.
SECRET_WORDS = "password|passwd|pwd|secret|token|key|auth|bearer|credential"
BENIGN_WORDS = (
    r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|guid|id|integrity"
)
PLACEHOLDER_WORDS = (
    "example|sample|dummy|fake|placeholder|changeme|your|todo|xxxx|redacted"
)
# Path fragments typical of config files, and of files containing dummy or generated values.
CONFIG_PATH_PATTERN = "env|conf|settings|secret|credential|deploy|prod|ya?ml|properties"
BENIGN_PATH_PATTERN = (
    r"test|fixture|mock|example|sample|docs?/|readme|lock|vendor|\.md|\.sum"
)

# Words commonly used in identifiers and placeholders.
DICTIONARY = """
    access account add admin api app application array auth base buffer build cache change check
    class client code config connection content context controller count create data database
    default delete dummy element enter env error event example factory fake field file filter find
    form format from function get handler header here host http image index info input insert item
    json key length list load local log main manager map max message method model module name new
    node null number object option output page param parse pass password path placeholder port
    private process project provider public query read replace request resource response result
    sample secret server service session set size source start state status store stream string
    system table test text the this time token type update url user util value version view with
    write your
""".split()

TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
MIXED_TOKEN_PATTERN = (
    rf"(?<!{TOKEN_CHARACTER})(?={TOKEN_CHARACTER}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)"
    rf"(?!{TOKEN_CHARACTER})){TOKEN_CHARACTER}++(?:={{1,2}}(?![\w=\"']))?"
)
ASSIGNED_VALUE_PATTERN = (
    rf"(?<=[:=\"']|[:=] )(?<=(?i:{SECRET_WORDS})[\"']? ?[:=] ?[\"']?)[^\s\"',;]{{6,}}+"
)
CANDIDATE_PATTERN = f"{ASSIGNED_VALUE_PATTERN}|{MIXED_TOKEN_PATTERN}"


class SecretForest(NamedTuple):
    """A trained random forest. ``votes`` is a SQL string, so it is easy to store and inspect."""

    votes: str

    def scored(self, findings: DataFrame, keep_cols: list[str]) -> DataFrame:
        """Return ``keep_cols`` and a ``score`` in [0, 1] for findings in the training format."""
        features_df = findings.select(struct(*keep_cols).alias("kept"), *_features())
        return features_df.select(
            "kept.*", expr(self.votes).cast("double").alias("score")
        )


def train_secret_forest(
    findings: DataFrame,
    *,
    trees: int = 30,
    depth: int = 8,
    max_examples: int = 20_000,
    seed: int = 0,
) -> SecretForest:
    """Train on rows of ``path``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    Training uses at most ``max_examples`` distinct findings, sampled by hash. Unlabelled findings
    are ignored. If there are no labels, the model scores every candidate as 1.
    """
    labelled = findings.select("path", "before", "candidate", "after", "is_secret")
    sample = bounded_sample(labelled.filter("is_secret IS NOT NULL"), max_examples)
    label = col("is_secret").cast("boolean").cast("double").alias("label")
    with cached(sample.select(label, *_features())) as examples:
        if examples.isEmpty():
            return SecretForest("1")
        feature_cols = examples.drop("label").columns
        return SecretForest(
            train_forest(examples, feature_cols, "label", trees, depth, seed)
        )


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Extract candidate secrets with their offsets and surrounding context.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``before``, ``candidate`` and ``after``.
    Offsets are zero-based code point positions, and ``end`` is exclusive. Once labelled, the rows
    can be used as training data.
    """
    text, tokens, gaps, pos = map(col, ("text", "tokens", "gaps", "at"))
    texts = docs.select(
        "doc_id", sanitize_text(path).alias("path"), sanitize_text().alias("text")
    )
    # Using explode evaluates the regex only once, unlike a plain select followed by a filter.
    matches = explode(array(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)))
    left_context = concat_ws("", get(gaps, pos - 1), get(tokens, pos - 1), gaps[pos])
    candidates = (
        texts.withColumn("tokens", matches)
        .filter(size(tokens) > 0)
        .withColumns(
            {"text_hash": xxhash64(text), "gaps": split(text, CANDIDATE_PATTERN)}
        )
        .select("*", posexplode(tokens).alias("at", "candidate"))
        .select(
            "doc_id",
            "path",
            "text_hash",
            "at",
            (F.length(gaps[pos]) + F.length("candidate")).alias("advance"),
            right(left_context, lit(CHARS_BEFORE)).alias("before"),
            "candidate",
            left(gaps[pos + 1], lit(CHARS_AFTER)).alias("after"),
        )
        .distinct()
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "text_hash").orderBy(pos)
    )
    start = end - F.length("candidate")
    return candidates.select(
        "doc_id",
        "path",
        start.alias("start"),
        end.alias("end"),
        "before",
        "candidate",
        "after",
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan documents for secrets and return one scored row per candidate.

    Returns ``doc_id``, ``start``, ``end``, ``value_sha256``, ``score`` and ``is_secret``. Values
    are hashed so that the report does not leak the detected secrets.
    """
    scored = forest.scored(
        find_candidates(docs, path), ["doc_id", "start", "end", "candidate"]
    )
    return scored.select(
        "doc_id",
        "start",
        "end",
        sha2("candidate", 256).alias("value_sha256"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def _features() -> list[Column]:
    candidate = sanitize_text("candidate")
    path, before, after = (
        lower(sanitize_text(name)) for name in ("path", "before", "after")
    )
    length = greatest(F.length(candidate), lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    unmatched_length = F.length(
        regexp_replace(lower(candidate), dictionary_pattern, "")
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = {
        "n_characters": length,
        "digit_share": match_ratio("[0-9]"),
        "upper_share": match_ratio("[A-Z]"),
        "symbol_share": match_ratio("[^A-Za-z0-9]"),
        "class_transitions": match_ratio("[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"),
        "digit_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - unmatched_length / length,
        "in_settings": path.rlike(CONFIG_PATH_PATTERN),
        "in_harmless_path": path.rlike(BENIGN_PATH_PATTERN),
        "is_assigned": before.rlike(r"[:=]\s*[\"']?$"),
        "named_secret": before.rlike(rf"(?:{SECRET_WORDS})s?\W*$"),
        "named_harmless": before.rlike(rf"(?<![a-z])(?:{BENIGN_WORDS})\W*$"),
        "near_secret_word": concat_ws(" ", before, after).rlike(SECRET_WORDS),
        "near_placeholder": concat_ws(" ", before, lower(candidate), after).rlike(
            PLACEHOLDER_WORDS
        ),
    }
    return [value.cast("double").alias(name) for name, value in features.items()]
