"""Detect credentials in text using only DataFrame operations.

A high-recall regex extracts every long token and assigned value as a candidate. Most are false positives, such as long
words, commit hashes and placeholders, and are filtered out by a random forest trained on manually labelled findings.
Its features include candidate length, character class transitions, dictionary coverage, the document path and the
surrounding words. The trained forest is compiled into one SQL expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.expressions import cut_at, let, text_or_empty
from tillage.llm.trees import bounded_sample, train_forest, materialize_sorted, tree_sql

# Columns shared by scan candidates and labelled findings.
FINDING_COLUMNS = ("candidate", "path", "before", "after")

_CONTEXT_CHARS = 40
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_QUOTED_VALUE = r"""(?<=["'])(?<=[=:>] ?["'])[^\s"']{8,}+"""
_PLAIN_VALUE = r"""(?<=[=:] ?)(?![/=>])[!#-&*+\--?A-~]{8,}+"""
_LONG_TOKEN = r"(?=[\w+/.~-]{16})[\w+/~-]++(?:\.[\w+/~-]++)*+(?:={1,2}+(?![\w\"']))?"
CANDIDATE_PATTERN = (
    rf"(?<![\w+/~-])(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_PLAIN_VALUE}|{_LONG_TOKEN})"
)

# Words and subwords that are common in identifiers, placeholders and prose, but not in random keys.
_DICTIONARY = """able access account admin and api application auth base change class client code config content create
    data default dummy enter env error example fake false field file for from function get handler header here host http
    index ing insert item key list local main manager ment message method name ness new null number object pass
    placeholder private public redacted replace request response sample secret server service session set string system
    test the this tion todo token true type update user value version with word xxx your""".split()

# Keywords in a candidate's context or path that make it more or less likely to be a credential.
_CUES = {
    "secret_word": "secret|token|key|passw|passphrase|pwd|credential|bearer|auth",
    "digest_word": r"sha\d|md5|hash|checksum|digest|commit|revision|etag|integrity|uuid|guid|(?<![a-z])id\b",
    "example_word": "example|sample|dummy|fake|placeholder|mock",
}
_PATH_CUES = {
    "sample_path": r"test|example|sample|fixture|mock|\bdocs?/|readme",
    "generated_path": r"lock|vendor|node_modules|\.min\.|\.sum$|\.svg$",
    "config_path": r"\.env|config|settings|credential|secret|\.ya?ml$|\.ini$|\.properties$|\.pem$",
}


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest, stored as SQL over the `finding_features` columns. Save `sql` to reuse the model."""

    sql: str

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the `probability` that each finding is a real credential, replacing any existing column of that name."""
        # Generator output is computed once. A later filter would inline plain projections into every tree node.
        features_df = findings.select(
            F.struct("*").alias("finding"), F.inline(F.array(finding_features()))
        )
        scored = features_df.select(
            F.col("finding").withField("probability", F.expr(self.sql)).alias("finding")
        )
        return scored.select("finding.*")


def train_secret_forest(
    findings: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 24,
    max_depth: int = 8,
    seed: int = 42,
) -> SecretForest:
    """Train a forest to predict boolean `is_secret` from at most `max_examples` labelled rows with `FINDING_COLUMNS`.

    Unlabelled rows are ignored, rows are deduplicated, and other nulls are treated as empty strings. With no training
    examples, no candidate can be ruled out, so every candidate gets probability 1.
    """
    labelled_df = (
        findings.filter("is_secret IS NOT NULL")
        .select(*FINDING_COLUMNS, "is_secret")
        .distinct()
    )
    sample = bounded_sample(labelled_df, max_examples, seed)
    label = F.col("is_secret").cast("double").alias("label")
    examples = materialize_sorted(
        sample.select(F.inline(F.array(finding_features())), label)
    )
    if examples.isEmpty():
        return SecretForest("1.0D")
    forest = train_forest(examples, examples.columns[:-1], num_trees, max_depth, seed)
    # Spark codegen emits a separate method for each array element, which keeps each method small enough to optimise.
    votes = f"array({', '.join(map(tree_sql, forest))})"
    return SecretForest(
        f"aggregate({votes}, 0D, (total, vote) -> total + vote) / {num_trees}"
    )


def find_secret_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return all candidates for labelling, with `doc_id`, the `start` character offset and the `FINDING_COLUMNS`."""

    def build_findings(segments: Column) -> Column:
        matches = segments["found"]
        gaps = segments["gaps"]
        context_chars = F.lit(_CONTEXT_CHARS)

        def build_finding(candidate: Column, i: Column) -> Column:
            # A long variable name is itself a candidate, so include adjacent candidates in the context.
            before = F.right(
                F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i]),
                context_chars,
            )
            after = F.left(
                F.concat_ws("", gaps[i + 1], F.get(matches, i + 1), F.get(gaps, i + 2)),
                context_chars,
            )
            start = segments["starts"][i].alias("start")
            return F.struct(
                start,
                candidate.alias("candidate"),
                before.alias("before"),
                after.alias("after"),
            )

        return F.transform(matches, build_finding)

    findings = let(
        cut_at(text_or_empty("text"), F.lit(CANDIDATE_PATTERN)), build_findings
    )
    texts = docs.select("doc_id", "text", F.col(path_col).alias("path"))
    return texts.select("doc_id", "path", F.inline(findings)).select(
        "doc_id", "start", *FINDING_COLUMNS
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate whose `probability` is at least `threshold`, with `doc_id`, `start` and `length`.

    The credential is redacted: `hint` contains only its first three characters. `path_col` names the column with the
    document's source path. A null path or text is treated as empty. Duplicate rows produce duplicate findings, and null
    ids are preserved. The scan requires no shuffle.
    """
    secrets_df = forest.score(find_secret_candidates(docs, path_col)).filter(
        F.col("probability") >= threshold
    )
    masked_exprs = "length(candidate) AS length", "left(candidate, 3) AS hint"
    return secrets_df.selectExpr("doc_id", "start", *masked_exprs, "probability")


def finding_features() -> Column:
    """Return a struct of numeric features computed from the `FINDING_COLUMNS`."""
    candidate, path, before, after = map(text_or_empty, FINDING_COLUMNS)
    safe_length = F.greatest(F.length(candidate), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / safe_length

    word_pattern = "|".join(sorted(_DICTIONARY, key=len, reverse=True))
    preceding_words = F.lower(F.regexp_extract(before, r"(?:\w++\W{1,5}+){1,2}$", 0))
    context = F.lower(F.concat_ws(" ", before, after))
    features = {
        "candidate_length": F.length(candidate),
        "digit_share": match_ratio(r"\d"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio(r"\p{XDigit}"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])"),
        "digit_transitions": match_ratio(r"[a-zA-Z](?=\d)|\d(?=[a-zA-Z])"),
        "sign_transitions": match_ratio(
            r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})"
        ),
        "standstills": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": (
            F.length(candidate)
            - F.length(F.regexp_replace(candidate, f"(?i){word_pattern}", ""))
        )
        / safe_length,
        "is_assigned": before.rlike(r"""[=:>] ?["']?$"""),
        "is_quoted": before.rlike("""["']$"""),
        "is_in_address": before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        **{
            f"{cue}_before": preceding_words.rlike(pattern)
            for cue, pattern in _CUES.items()
        },
        **{f"{cue}_nearby": context.rlike(pattern) for cue, pattern in _CUES.items()},
        **{cue: F.lower(path).rlike(pattern) for cue, pattern in _PATH_CUES.items()},
    }
    return F.struct(
        *(value.cast("double").alias(feature) for feature, value in features.items())
    )
