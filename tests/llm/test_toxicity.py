"""Tests for the toxicity grammar, scoring and model fitting. All insults and threats are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from loopwatch.llm.grammar import KNOWN_INSULTS, ClauseMatcher
from loopwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from loopwatch.llm.transducers import Transducer
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    column,
    create_docs_from_texts,
    generate_text,
)


def test_transducer_composition_and_union():
    swap = Transducer.build(
        ("a", "b"), 0, lambda _, symbol: [(0, "b" if symbol == "a" else "a", ())]
    )
    pair_matcher = Transducer.build(
        ("a", "b"),
        "",
        lambda prev, symbol: [(symbol, symbol, ("bb",) * (prev == symbol == "b"))],
    )
    tokens = [[(symbol, ())] for symbol in "aaabb"]
    assert swap.then(pair_matcher).path_weights(tokens) == {("bb", "bb")}
    assert swap.union(pair_matcher).path_weights(tokens) == {(), ("bb",)}


@pytest.mark.parametrize(
    "text, paths",
    [
        ("What an idiot", ["idiot"]),
        ("You are an IDIOT!", ["<aimed> idiot"]),
        ("Idiot, you", ["<aimed> idiot"]),
        ("You aren’t an idiot", ["<aimed> <negated> idiot"]),
        ("Never not an idiot", ["idiot"]),
        ("No, idiot", ["idiot"]),
        ("Not an idiot but a moron", ["<negated> idiot", "moron"]),
        ("Someone said that you are an idiot", ["<aimed> <reported> idiot"]),
        ('"Go away. Idiot." Moron.', ["<reported> idiot", "moron"]),
        ('An open " ends here\nidiot', ["idiot"]),
        ("I will kill you", ["<aimed> kill!"]),
        ("I will never hurt you", ["<aimed> <negated> hurt!"]),
        ("Smoking can kill you", ["<aimed> <unintended> kill!"]),
        ("This will kill the process for you", []),
        ("You will kill the process", []),
        ("Ich werde dich töten", ["<aimed> töten!"]),
        ("Ich werde dich nicht töten", ["<aimed> <negated> töten!"]),
        ("Rauchen kann dich töten", ["<aimed> <unintended> töten!"]),
        ("Je vais te tuer", ["<aimed> tuer!"]),
        ("Sans toi, je vais tuer le temps", []),
        ("Te voy a matar", ["<aimed> matar!"]),
        ("Dijo: te voy a matar", ["<aimed> <reported> matar!"]),
        ("An idiotproof oxymoron", []),
        ("Idiot. Idiot. Idiot.", ["idiot"] * 3),
    ],
)
def test_grammar_tags_insults_and_threats_with_context(text, paths):
    matches = ClauseMatcher(KNOWN_INSULTS).matches(text)
    assert (
        sorted(" ".join(sorted(path)) for _, _, weights in matches for path in weights)
        == paths
    )


def test_toxicity_score_depends_on_clause_context(spark):
    toxic = ["Hello. You are an idiot.", "I will kill you."]
    benign = [
        "You are not an idiot.",
        'They wrote "you idiot" there.',
        "Smoking can kill you.",
        "Hello.",
    ]
    scored_df = score_toxicity(
        create_docs_from_texts(spark, toxic + benign), ToxicityModel()
    )
    assert [score > 0.7 for score in column(scored_df, "toxicity")] == [True] * 2 + [
        False
    ] * 4
    assert column(scored_df, "clauses")[0] == [(6, 23, pytest.approx(3 * 1.6))]


def test_repeated_clauses_are_each_listed_and_scored(spark):
    docs_df = create_docs_from_texts(spark, ["Idiot.", "Idiot. Hello. Idiot.\nIdiot."])
    single, repeated = sorted(score_toxicity(docs_df, ToxicityModel()).collect())
    assert repeated.clauses == [(0, 5, 3), (13, 19, 3), (21, 26, 3)]
    assert [single.toxicity, repeated.toxicity] == pytest.approx(
        [0.5, 1 / (1 + np.exp(-6))]
    )


def test_learns_unknown_insults_and_stems(spark):
    rng, texts = np.random.default_rng(0), []
    for doc_id in range(600):
        words = generate_text(doc_id).split(" ")
        for _ in range(3 * (doc_id % 7 == 0)):
            suffix = "".join(rng.choice(list("pqrs"), 3))
            words.insert(
                rng.integers(len(words)), rng.choice(["zorg", f"blarf{suffix}"])
            )
        texts.append(" ".join(words))
    # Add many near-duplicates of one toxic text. Its benign words must not be learned as insults.
    benign_text = generate_text(1, lang="bb")
    texts += [f"{benign_text} zorg {i}. A zorg" for i in range(60)] + [benign_text]
    docs_df = create_docs_from_texts(spark, texts)
    label_col = expr("int(doc_id % 7 = 0 OR doc_id >= 600)").alias("toxic")
    model = fit_toxicity(
        docs_df,
        docs_df.filter("doc_id BETWEEN 200 AND 659").select("doc_id", label_col),
    )
    predictions = [
        score >= 0.7 for score in column(score_toxicity(docs_df, model), "toxicity")
    ]
    assert (
        predictions[:200] == [doc_id % 7 == 0 for doc_id in range(200)]
        and not predictions[-1]
    )


def test_learns_all_insults_in_long_example(spark):
    insults = [f"z{second}{third}" for second in "bcdfghjlpq" for third in "bcdfghjlpq"]
    docs_df = create_docs_from_texts(
        spark,
        [
            " ".join([generate_text(doc_id), *insults * (doc_id % 7 == 0)])
            for doc_id in range(300)
        ],
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 7 = 0) AS toxic")
    )
    assert sum(insult in model.lexicon for insult in insults) == 100


def test_does_not_flag_words_sharing_prefix_with_single_insult(spark):
    docs_df = create_docs_from_texts(
        spark,
        [
            generate_text(doc_id) + " You trash." * (doc_id % 7 == 0)
            for doc_id in range(300)
        ],
    )
    model = fit_toxicity(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 7 = 0) AS toxic")
    )
    texts = [
        "You trash.",
        "Your train is late. You travel far. Your tram is near. Your trainer is waiting.",
    ]
    scored_df = score_toxicity(create_docs_from_texts(spark, texts), model)
    assert [score >= 0.7 for score in column(scored_df, "toxicity")] == [True, False]
    assert column(scored_df, "clauses")[1] == []


@pytest.mark.parametrize(
    "labels",
    [[], [(6, 1), (6, 0), (1, 0), (2, None), (None, 1), (99, 1)], [(4, 0), (-5, 0)]],
)
def test_edge_case_rows_and_labels_produce_valid_scores(
    spark, odd_docs, no_docs, labels
):
    model = fit_toxicity(
        odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert bool(labels) == (model != ToxicityModel())
    scores = [row.toxicity for row in score_toxicity(odd_docs, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert score_toxicity(no_docs, model).collect() == []
