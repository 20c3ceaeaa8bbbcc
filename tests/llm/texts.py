"""Synthetic test texts and helpers for building document DataFrames."""

import random
import re

from pyspark.sql.functions import lit

from docsink.session import create_summary_table

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "block bucket certain chat component_id copies count fingerprint first hash ids kept label "
    "lang_pred n n_words node original part partition priority rule score slot start stratum "
    "target template word words"
).split()


def generate_prose(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "nu", "pe", "ra", "so", "ti", "vu", "ze"),
):
    """Generate ``n_words`` synthetic words, grouped into eight-word sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "three words here",
    generate_prose(1, 120),
    generate_prose(1, 120),
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße 日本語のテキスト 😀😀 𝒳𝒴 𝟗𝟗 é  no break\x1c\x85\x00end",
    "it's we'll I'M  they've\n\n\n  x  \n 12345 3.14 <|endoftext|> a࢏b \U00011de0\U00011de1 ",
    "same line\nsame line\n\n \nsame line\r\nother #*$%&|<> line\n \n",
    "a b c a b c a b d " * 30,
    "12345 !!! ...",
    "a" * 30_000,
    generate_prose(2, 30_000),
]


def words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = create_summary_table(spark, rows, schema).coalesce(3)
    null_columns = [lit(None).cast("date").alias(name) for name in CLASHING_COLUMNS]
    return df.select("*", *null_columns, lit(1).alias("odd.`name"))


def make_numbered_documents(spark, texts):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))
