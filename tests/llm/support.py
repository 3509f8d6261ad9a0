"""Helpers for building and inspecting small test corpora. All texts defined here are synthetic."""

import random

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillage.session import create_local_df

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"digest member leader size kept key shard batch fingerprint root score predicted statistics label".split(),
    *"token_ids findings licenses row pieces kind surrogates candidate path before start probability".split(),
    *"tree n_tokens edits item_id similarity share piece range turns formatted count".split(),
    "odd.name",
)

# Texts built from characters and sequences that the split pattern treats specially.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\x0b\x1c\x85\xa0　'’strevmldA7٣½é́中。,!😀\0",
            "'re",
            "'ll",
            "  ",
            " the",
        ]
    ),
    max_size=40,
).map("".join)

_SYLLABLES = "ba che di fo gu ha ki lo mu ne or pa qui ré si tu va wo xi zü".split()


def generate_text(seed, num_words=60):
    """Generate sentences of random pseudo-words. Texts from different seeds have almost no phrases in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame from (id, text) rows, adding `source` and all conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id bigint, text string").withColumn(
            "source", F.lit("web")
        )
    )


def make_documents_from_texts(spark, texts):
    return make_documents_df(spark, enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("untouched") for name in CONFLICTING_COLUMNS})


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def collect_ids_and_texts(df):
    return sorted(map(tuple, df.select("doc_id", "text").collect()), key=repr)


def read_texts(data_dir, table="documents"):
    ids, texts = (
        pq.read_table(f"{data_dir}/{table}.parquet").select([0, 1]).to_pydict().values()
    )
    return dict(zip(ids, texts))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
