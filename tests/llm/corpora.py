"""Small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni ta to".split(),
    "bb": "sch ung ver ei lich ber tz ö st en".split(),
    "cc": "при ве ло да ко ни ст ра ту же".split(),
}

# Names of all output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = """
fingerprint component_id text_hash root salt first identity row document firsts cleaned n_lines n_removed removed
number window spans toxicity clauses toxic paths length turn shard ids starts ends decoded decoded_bytes start offset
closest confidence margin language slot word count n_words log_ratio kept base_failed training score original
""".split()


def generate_text(seed, num_words=60, lang="aa", line_words=10):
    """Generate sentences of random words with a skewed frequency distribution."""
    rng = np.random.default_rng(seed)
    syllables = SYLLABLES[lang]
    words = [
        "".join(rng.choice(syllables, size)) for size in rng.integers(1, 5, num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]).capitalize() + "."
        for i in range(0, num_words, line_words)
    )


def split_words(text, lower=False):
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text) if lower else text,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c\n\n\n"),
    (4, "One"),
    (5, "ÄB İ ab\xa0cd\u2003 😀 \x00 x\x1cy it's 'll 42"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(6)),
    (8, generate_text(8)),
    (8, generate_text(9, lang="cc")),
    (None, generate_text(10)),
    (None, None),
    (-5, generate_text(11, 70_000)),
    (2**62, "x" * 20_000),
]


def create_docs_df(spark, rows, *extra_cols, partitions=3):
    """Create a DataFrame with `doc_id`, `text` and the string columns named in `extra_cols`."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            **dict.fromkeys(extra_cols, pa.string()),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def create_docs_from_texts(spark, texts):
    return create_docs_df(spark, enumerate(texts))


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def column(df, name):
    """Collect the values of one column, ordered by `doc_id`."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", name).collect(), key=lambda row: row[0])
    ]
